"""License detection in documents using the Dice coefficient over word bigrams.

A passage is any contiguous word sequence, so notices are detected inside long documents or
sentences, regardless of line wrapping. Two sets can reach a coefficient ``t`` only if each is at
least ``t / (2 - t)`` times the size of the other. This size bound prunes most templates up front
and limits the passage length for the rest.

Adding a template bigram never lowers the coefficient, and adding any other bigram never raises it.
Only passages that start and end with a complete run of template bigrams therefore need scoring.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise, repeat
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.expressions import constant
from hireloom.llm.batches import TextTransform, map_texts
from hireloom.llm.license_templates import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    UNKNOWN,
    LicenseTemplate,
    builtin_templates,
)

_ASCII_WORD_TABLE = bytes(
    byte if bytes([byte]).isalnum() else 32 for byte in range(256)
)
_SENTENCE_END_PATTERN = re.compile(r"""["')\]]*+[.!?](?!\S)|""")
_EPSILON = 1e-9

_SPDX_LABEL = "SPDX-License-Identifier:"
_LICENSE_ID_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?"
_SPDX_LINE_PATTERN = re.compile(
    rf"(?ai){_SPDX_LABEL}((?:[ \t(]*+{_LICENSE_ID_PATTERN}[ \t)]++(?:AND|OR|WITH)\b)*[ \t(]*+{_LICENSE_ID_PATTERN})"
)
# A WITH exception only adds permissions to the preceding license, so it is not a separate operand.
_SPDX_OPERAND_PATTERN = re.compile(
    rf"(?i)\b(?:AND|OR|WITH\s+{_LICENSE_ID_PATTERN})\b|({_LICENSE_ID_PATTERN})"
)
_VERSION_RANGE_PATTERN = re.compile(r"(?i)(?:-only|-or-later|\+)\Z")

_FINDING_DDL = (
    "struct<license: string, category: string, dice: double, start: int, chars: int>"
)


def normalised_words(text: str) -> list[bytes]:
    """Split text into lowercase ASCII alphanumeric tokens, replacing "licence" with "license"."""
    return (
        text.encode()
        .lower()
        .translate(_ASCII_WORD_TABLE)
        .replace(b"licence", b"license")
        .split()
    )


def _find_word_boundaries(text: str) -> np.ndarray:
    """Return the start and end character offsets of the words in ``text``."""
    padded = f" {text} ".encode("ascii", "replace").translate(_ASCII_WORD_TABLE)
    return (
        np.flatnonzero(np.diff(np.frombuffer(padded, np.uint8) != 32)).reshape(-1, 2).T
    )


class _Match(NamedTuple):
    """A license match spanning word indices ``first`` to ``last``, inclusive.

    ``evidence`` is shared minus differing bigrams, so a full text outranks a notice inside it.
    """

    evidence: int
    dice: float
    license: str
    category: str
    first: int
    last: int

    def rank(self) -> tuple:
        return -self.evidence, -self.dice, self.license, self.first


class _UnmatchedText:
    """The words and bigrams of a text, with the bigrams of accepted matches masked out.

    Bigrams that occur in a template are encoded as integer IDs. All others are -1 in ``codes``.
    """

    def __init__(self, words: list[bytes], numbers: dict[tuple, int]):
        pairs = list(pairwise(words))
        self.words = words
        self.bigrams = list(map(numbers.get, pairs, pairs))
        self.codes = np.fromiter(
            map(numbers.get, pairs, repeat(-1)), np.intp, len(pairs)
        )

    def most_shared(
        self, template_bigrams: set, starts: list, max_span: int, max_extra: float
    ) -> Iterator[int]:
        """Yield an upper bound on the overlap with ``template_bigrams`` for each start position.

        Uses a sliding window that grows until it exceeds ``max_extra`` non-template bigrams.
        """
        counts, left, right, shared = {}, 0, 0, 0
        for start in starts:
            if start >= right:
                counts, left, right, shared = {}, start, start, 0
            for bigram in self.bigrams[left:start]:
                counts[bigram] -= 1
                if not counts[bigram]:
                    del counts[bigram]
                    shared -= bigram in template_bigrams
            left = start
            limit = min(start + max_span, len(self.bigrams))
            while right < limit and len(counts) - shared <= max_extra:
                bigram, right = self.bigrams[right], right + 1
                count = counts[bigram] = counts.get(bigram, 0) + 1
                shared += count == 1 and bigram in template_bigrams
            yield shared

    def holds(self, match: _Match) -> bool:
        return None not in self.bigrams[match.first : match.last]

    def withdraw(self, match: _Match) -> None:
        start = max(match.first - 1, 0)
        stop = min(match.last + 1, len(self.bigrams))
        self.bigrams[start:stop], self.codes[start:stop] = [None] * (stop - start), -1


class LicenseMatcher:
    """Matches text against template bigram sets, indexed by their required keywords."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        self.templates = templates
        self.threshold = threshold
        self.size_ratio = threshold / (2 - threshold) - _EPSILON
        self.codes: dict[tuple, int] = {}
        self.wordings: dict[tuple, int] = {}
        self.by_key_words: dict[frozenset, list[int]] = {}
        self.bigrams = []
        self.key_words = []
        self.reach = []
        for template_id, template in enumerate(templates):
            words = normalised_words(template.text)
            codes = (
                self.codes.setdefault(bigram, len(self.codes))
                for bigram in pairwise(words)
            )
            self.bigrams.append(set(codes))
            self.key_words.append(frozenset(normalised_words(template.key_words)))
            # Cap the passage length: duplicate bigrams don't count towards the set size bound.
            self.reach.append(int(2 * len(words) / self.size_ratio))
            self.wordings.setdefault(tuple(words), template_id)
            self.by_key_words.setdefault(self.key_words[-1], []).append(template_id)
        self.arrays = [np.fromiter(codes, np.intp) for codes in self.bigrams]
        self.known = frozenset(self.codes)
        self.all_key_words = frozenset().union(*self.by_key_words)

    def _candidates(
        self, template_ids: list[int], text_bigrams: set
    ) -> list[tuple[int, int]]:
        """Return templates with enough bigram overlap, sorted by their maximum possible evidence."""
        candidates = []
        for template_id in template_ids:
            template_bigrams = self.bigrams[template_id]
            min_shared = max(self.size_ratio * len(template_bigrams), 1)
            if (
                len(text_bigrams) >= min_shared
                and (shared := len(template_bigrams & text_bigrams)) >= min_shared
            ):
                candidates.append((2 * shared - len(template_bigrams), template_id))
        return sorted(candidates)

    def _matches(self, text: _UnmatchedText, template_id: int) -> Iterator[_Match]:
        """Yield the best match starting at each run of the template's bigrams."""
        template_bigrams = self.bigrams[template_id]
        key_words = self.key_words[template_id]
        max_span = self.reach[template_id]
        min_shared = ceil(self.size_ratio * len(template_bigrams))
        max_size = len(template_bigrams) / self.size_ratio
        words = text.words
        bigrams = text.bigrams
        in_template = np.zeros(len(self.codes) + 1, bool)
        in_template[self.arrays[template_id]] = True
        hits = in_template[text.codes].nonzero()[0]
        if len(hits) < min_shared:
            return
        breaks = (hits[1:] - hits[:-1] > 1).nonzero()[0]
        run_offsets = np.concatenate([[0], breaks + 1])
        starts = hits[run_offsets].tolist()
        stops = [*(hits[breaks] + 1).tolist(), int(hits[-1]) + 1]
        hits_in_span = hits.searchsorted(hits[run_offsets] + max_span) - run_offsets
        candidate_runs = (hits_in_span >= min_shared).nonzero()[0].tolist()
        best_overlapping = None
        candidate_starts = [starts[first_run] for first_run in candidate_runs]
        bounds = text.most_shared(
            template_bigrams,
            candidate_starts[1:],
            max_span,
            max_size - len(template_bigrams),
        )
        for first_run, first, bound in zip(
            candidate_runs, candidate_starts, chain([len(template_bigrams)], bounds)
        ):
            # Skip a passage that starts inside an earlier match unless it could outrank that match.
            overlaps = best_overlapping and first <= best_overlapping.last
            if bound < min_shared or (
                overlaps
                and 2 * bound - len(template_bigrams) < best_overlapping.evidence
            ):
                continue
            shared = set()
            extra = set()
            prev_stop = first
            limit = first + max_span
            best = None
            for run in range(first_run, len(starts)):
                start = min(starts[run], limit)
                stop = min(stops[run], limit)
                extra.update(bigrams[prev_stop:start])
                if (
                    start == limit
                    or None in extra
                    or len(extra) + len(template_bigrams) > max_size
                ):
                    break
                shared.update(bigrams[start:stop])
                prev_stop = stop
                size = len(shared) + len(extra) + len(template_bigrams)
                dice = 2 * len(shared) / size
                is_better = dice > best.dice if best else dice >= self.threshold
                if is_better and (
                    not key_words or key_words.issubset(words[first : stop + 1])
                ):
                    license_info = self.templates[template_id][:2]
                    best = _Match(
                        3 * len(shared) - size, dice, *license_info, first, stop
                    )
                if len(shared) == len(template_bigrams):
                    break
            if best:
                best_overlapping = max(best_overlapping, best) if overlaps else best
                yield best

    def _declared(self, text: str) -> Iterator[_Match]:
        """Yield a match spanning the whole SPDX declaration for each of its operands.

        Identifiers are matched exactly, and unknown ones are reported verbatim with a Dice score
        of 0. An unknown word of only lowercase letters is treated as prose and skipped.
        """
        starts, _ = _find_word_boundaries(text)
        for line in _SPDX_LINE_PATTERN.finditer(text):
            first, stop = starts.searchsorted(line.span()).tolist()
            for operand in filter(None, _SPDX_OPERAND_PATTERN.findall(line[1])):
                words = normalised_words(
                    _SPDX_LABEL + _VERSION_RANGE_PATTERN.sub("", operand)
                )
                if (template_id := self.wordings.get(tuple(words))) is not None:
                    yield _Match(
                        len(words) - 1,
                        1.0,
                        *self.templates[template_id][:2],
                        first,
                        stop - 1,
                    )
                elif not (operand.isalpha() and operand.islower()):
                    yield _Match(0, 0.0, operand, UNKNOWN, first, stop - 1)

    def _take_matches(
        self, text: _UnmatchedText, candidates: list[tuple], accepted: list[_Match]
    ) -> None:
        """Greedily append non-overlapping matches for ``candidates`` to ``accepted``, best first.

        A template is evaluated only if it could outrank the pending matches, so matching a full
        license text avoids searching for the many similar templates.
        """
        for match in accepted:
            text.withdraw(match)
        pending: list[_Match] = []
        while candidates:
            pending += self._matches(text, candidates.pop()[1])
            pending.sort(key=_Match.rank, reverse=True)
            prev_count = len(accepted)
            while pending and (
                not candidates or pending[-1].evidence > candidates[-1][0]
            ):
                if text.holds(match := pending.pop()):
                    accepted.append(match)
                    text.withdraw(match)
            if candidates and len(accepted) > prev_count:
                candidates = self._candidates(
                    [template_id for _, template_id in candidates], set(text.bigrams)
                )

    def findings(self, text: str) -> list[tuple]:
        """Return the best passage per license, resolving overlaps by match rank."""
        words = normalised_words(text)
        known_bigrams = self.known.intersection(pairwise(words))
        if not known_bigrams:
            return []
        accepted = (
            list(self._declared(text)) if (b"spdx", b"license") in known_bigrams else []
        )
        key_words = self.all_key_words.intersection(words)
        template_ids = [
            i
            for required, ids in self.by_key_words.items()
            if required <= key_words
            for i in ids
        ]
        if candidates := self._candidates(
            template_ids, set(map(self.codes.get, known_bigrams))
        ):
            self._take_matches(_UnmatchedText(words, self.codes), candidates, accepted)
        if not accepted:
            return []
        (starts, stops), best_by_license = _find_word_boundaries(text), {}
        for match in sorted(accepted, key=_Match.rank):
            start = int(starts[match.first])
            stop = _SENTENCE_END_PATTERN.match(text, stops[match.last]).end()
            finding = match.license, match.category, match.dice, start + 1, stop - start
            best_by_license.setdefault(match.license, finding)
        return list(best_by_license.values())


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, top ``license``, ``category`` and ``dice``, and ``findings``.

    Each finding locates a license's best passage by 1-based ``start`` and length in ``chars``.
    Findings are ordered by evidence, Dice score, then name. ``strictest`` is their most restrictive
    category and is the column to filter on. It considers "All rights reserved" only if no license
    is granted.

    The full text is scanned. Null, empty or unmatched texts produce nulls and no findings.
    Duplicate rows are preserved, empty input returns no rows, and other columns are dropped.
    """
    active_templates = builtin_templates() if templates is None else templates
    broadcast_templates = docs.sparkSession.sparkContext.broadcast(
        [tuple(template) for template in active_templates]
    )

    def make_transform() -> TextTransform:
        matcher = LicenseMatcher(
            [LicenseTemplate(*fields) for fields in broadcast_templates.value],
            threshold,
        )
        return lambda texts: ((matcher.findings(text),) for text in texts)

    scanned = map_texts(
        docs.select("doc_id", "text"), make_transform, f"findings array<{_FINDING_DDL}>"
    )
    best_match_cols = [
        F.get("findings", 0)[name].alias(name)
        for name in ("license", "category", "dice")
    ]
    grants = F.filter(
        "findings", lambda finding: finding["license"] != ALL_RIGHTS_RESERVED
    )
    ranked_categories = F.array_intersect(
        constant(CATEGORIES[::-1], "array<string>"), grants["category"]
    )
    strictest = F.get(F.concat(ranked_categories, "findings.category"), 0).alias(
        "strictest"
    )
    return scanned.select("doc_id", *best_match_cols, strictest, "findings")
