import textwrap
from itertools import combinations, pairwise

import pytest

from hireloom.llm.license_templates import LicenseTemplate, builtin_templates
from hireloom.llm.licenses import LicenseMatcher, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_tuples

TEMPLATES = builtin_templates()
MATCHER = LicenseMatcher(TEMPLATES, 0.8)
FULL_TEXTS = [template for template in TEMPLATES if not template.key_words]


def find_licenses(text):
    return [finding[0] for finding in MATCHER.findings(text)]


def test_each_template_matches_its_own_license():
    for template in TEMPLATES:
        (finding,) = MATCHER.findings(
            f"Some words first.\n{template.text}\nAnd some after."
        )
        assert finding[:3] == (template.license, template.category, 1.0)


@pytest.mark.parametrize("template", FULL_TEXTS, ids=lambda template: template.license)
def test_detects_rewrapped_and_edited_license_in_comment(template):
    edited_text = template.text.replace("the copyright holder", "Example Ltd").upper()
    comment = textwrap.fill(
        edited_text, 37, initial_indent=" * ", subsequent_indent=" * "
    )
    assert find_licenses(f"/*\n{comment}\n */\nint main() {{}}") == [template.license]


def test_detects_multiple_full_texts_and_ignores_referenced_licenses():
    def get_license_text(license_id):
        return next(
            template.text for template in FULL_TEXTS if template.license == license_id
        )

    for license_id in ("MPL-2.0", "LGPL-2.0", "CC0-1.0"):
        assert find_licenses(get_license_text(license_id)) == [license_id]
    license_ids = [
        "MIT",
        "GPL-2.0",
        "BSD-3-Clause",
        "LGPL-2.1",
        "BSD-2-Clause",
        "Apache-2.0",
        "ISC",
    ]
    generator = TextGenerator(3)
    combined_text = "".join(
        f"{get_license_text(license_id)}\n{generator.text(20)}\n"
        for license_id in 3 * license_ids
    )
    assert sorted(find_licenses(combined_text)) == sorted(license_ids)


def test_full_license_texts_need_only_one_template_search_each(monkeypatch):
    calls, original_matches = [], MATCHER._matches
    monkeypatch.setattr(
        MATCHER, "_matches", lambda *args: calls.append(1) or original_matches(*args)
    )
    for template in FULL_TEXTS:
        find_licenses(template.text)
    assert len(calls) == len(FULL_TEXTS)


def test_strictest_category_considers_all_spdx_operands(spark):
    suffixes = "\nAll rights reserved.", " AND MPL-2.0", " OR Made-Up-1.0"
    lines = [f"SPDX-License-Identifier: BSD-3-Clause{suffix}" for suffix in suffixes]
    actual = collect_tuples(
        scan_licenses(make_documents_df(spark, [*lines, None])).orderBy("doc_id"),
        "strictest",
    )
    assert actual == [("permissive",), ("copyleft",), ("unknown",), (None,)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licenced under the MIT licence!", ["MIT"]),
        ("This work is licensed under the\nFrobnicator Terms.", []),
        ("She studied at MIT and lost her license.", []),
        ("All rights and seats are reserved.", []),
        (
            "Released under GPLv2. Licensed under CC BY-NC 4.0",
            ["CC-BY-NC-4.0", "GPL-2.0"],
        ),
        ("// SPDX-License-Identifier: MIT AND GPL-3.0", ["GPL-3.0", "MIT"]),
        (
            "SPDX-License-Identifier: (GPL-2.0-or-later WITH Linux-syscall-note) OR MIT-0 */",
            ["GPL-2.0", "MIT-0"],
        ),
        ("Licensed under CC BY-NC-ND 4.0.", ["CC-BY-NC-ND-4.0"]),
        (
            "This work is licensed under a Creative Commons "
            "Attribution-NonCommercial-NoDerivatives 4.0 International License.",
            ["CC-BY-NC-ND-4.0"],
        ),
        (
            "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 License.",
            ["CC-BY-NC-3.0"],
        ),
    ],
)
def test_detects_notices_and_ignores_near_misses(text, expected):
    assert find_licenses(text) == expected


@pytest.mark.parametrize(
    ("sentence", "notice", "name"),
    [
        ("This library is {}", "released under the MIT License.", "MIT"),
        (
            "Copyright 2024 Acme Inc, {}",
            "all rights reserved.",
            "LicenseRef-All-Rights-Reserved",
        ),
        ("The café's 😀 is {} for now", "licenced under CC BY-NC 4.0", "CC-BY-NC-4.0"),
    ],
)
def test_detects_notice_inside_sentence(sentence, notice, name):
    ((license_id, _, dice, start, length),) = MATCHER.findings(sentence.format(notice))
    assert (license_id, dice, start, length) == (
        name,
        1.0,
        sentence.index("{") + 1,
        len(notice),
    )


def test_detects_each_template_embedded_in_text():
    for template in TEMPLATES:
        text = (
            f"As far as we know it comes {template.text.strip()} and that suits us well"
        )
        assert find_licenses(text) == [template.license]


def test_size_bound_pruning_has_no_false_negatives():
    generator, match_count = TextGenerator(1), 0
    for _ in range(300):
        template = generator.text(generator.randint(4, 30))
        words = f"{generator.text(4)} {generator.edited(template, generator.randrange(3))} end".split()
        line_bounds = sorted(
            {0, len(words), *generator.choices(range(len(words)), k=len(words) // 2)}
        )
        text = "\n".join(
            " ".join(words[start:stop]) for start, stop in pairwise(line_bounds)
        )
        template_bigrams = set(pairwise(template.split()))
        spans = combinations(range(len(words) + 1), 2)
        span_bigrams = (set(pairwise(words[start:stop])) for start, stop in spans)
        best_dice = max(
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
            for bigrams in span_bigrams
        )
        findings = LicenseMatcher(
            [LicenseTemplate("made-up", "", template)], 0.8
        ).findings(text)
        assert [finding[2] for finding in findings] == [best_dice] * (best_dice >= 0.8)
        match_count += len(findings)
    assert 50 < match_count < 280


def test_scan_handles_edge_cases_duplicates_and_long_texts(spark):
    notice = "Released under the MIT License."
    long_text = TextGenerator(2).text(100_000).replace("a ", "a.\n")
    docs_df = make_documents_df(
        spark,
        [f"{long_text}\n{notice}", "All rights reserved.\n" * 5_000, *EDGE_CASE_TEXTS],
    )
    scanned_df = scan_licenses(with_conflicting_columns(docs_df.union(docs_df)))
    expected = [(0, "MIT", [len(long_text) + 2], [len(notice)])]
    expected += [(1, "LicenseRef-All-Rights-Reserved", [1], [20])]
    expected += [(2 + n, None, [], []) for n in range(len(EDGE_CASE_TEXTS))]
    actual = collect_tuples(
        scanned_df, "doc_id", "license", "findings.start", "findings.chars"
    )
    assert sorted(actual) == sorted(2 * expected)
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
