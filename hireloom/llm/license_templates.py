"""Built-in licence templates: full texts, file headers and one-line notices."""

from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that grants a licence. A match must contain every word in ``key_words``."""

    license: str
    category: str
    text: str
    key_words: str = ""


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
UNKNOWN = "unknown"

# Ordered from most permissive to most restrictive.
CATEGORIES = ("public domain", "permissive", "copyleft", UNKNOWN, "restricted")

# Maps each SPDX identifier to its category and the names used for it in notices.
_LICENSES = {
    "MIT": ("permissive", "MIT License"),
    "ISC": ("permissive", "ISC License"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache 2.0 License"),
    "Unlicense": ("public domain", "Unlicense"),
    "CC0-1.0": ("public domain", "CC0 1.0"),
    "Artistic-1.0-Perl": ("copyleft", "Artistic License 1.0"),
    "MPL-1.1": ("copyleft", "Mozilla Public License 1.1"),
    "MPL-2.0": ("copyleft", "Mozilla Public License 2.0"),
    "EPL-2.0": ("copyleft", "Eclipse Public License 2.0"),
    "GPL-1.0": ("copyleft", "GNU General Public License, version 1"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GPLv3"),
    "LGPL-2.0": ("copyleft", "GNU Library General Public License, version 2"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3"),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License, version 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, version 1.3"),
}

# Conditions that a Creative Commons licence may add to attribution, with their category.
_CREATIVE_COMMONS = {
    "": ("permissive", ""),
    "-SA": ("copyleft", "-ShareAlike"),
    "-ND": ("restricted", "-NoDerivatives"),
    "-NC": ("restricted", "-NonCommercial"),
    "-NC-SA": ("restricted", "-NonCommercial-ShareAlike"),
    "-NC-ND": ("restricted", "-NonCommercial-NoDerivatives"),
}

# Maps each Creative Commons version to the edition that follows it in the licence name.
_CC_EDITIONS = {
    "1.0": "Generic",
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Common prefixes of one-line notices.
_NOTICES = (
    "Licensed under",
    "Released under",
    "Available under",
    "Distributed under the terms of",
    "This work is licensed under",
    "This project is licensed under",
)

# The header that the GNU licences recommend for source files.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either {version} of the License,
or (at your option) any later version."""


def _iter_licenses() -> Iterator[tuple[str, ...]]:
    yield from ((spdx, *metadata) for spdx, metadata in _LICENSES.items())
    for suffix, (category, conditions) in _CREATIVE_COMMONS.items():
        for version in _CC_EDITIONS:
            name = f"Creative Commons Attribution{conditions} {version}"
            name = name if version == "4.0" else name.replace("Derivatives", "Derivs")
            yield f"CC-BY{suffix}-{version}", category, f"CC BY{suffix} {version}", name


def builtin_templates() -> list[LicenseTemplate]:
    templates = [
        LicenseTemplate(ALL_RIGHTS_RESERVED, "restricted", "All rights reserved")
    ]
    for spdx, category, *names in _iter_licenses():
        variants = [(f"SPDX-License-Identifier: {spdx}", spdx)]
        for name in names:
            name_forms = [name, f"the {name}"]
            if name.startswith("Creative Commons"):
                name_forms.append(f"a {name} {_CC_EDITIONS[name[-3:]]} License")
            variants += [
                (f"{notice} {form}", name) for notice in _NOTICES for form in name_forms
            ]
            if "General Public" in name:
                title, version = name.split(", ")
                variants.append((_GNU_HEADER.format(name=title, version=version), name))
        for extension in (".txt", ".header.txt"):
            resource = files(__package__) / "license_texts" / f"{spdx}{extension}"
            if resource.is_file():
                variants.append((resource.read_text(encoding="utf-8"), ""))
        templates += [LicenseTemplate(spdx, category, *variant) for variant in variants]
    return templates
