"""Single-pass, whole-word matching of multiple keywords."""

import math
import re
from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.expressions import constant

# A keyword matches only if it is not adjacent to a letter, digit or underscore.
WORD_CHARACTERS = r"\p{L}\p{N}_"

_MAX_FLAT_ALTERNATIVES = 8


def _escape_regex(text: str) -> str:
    return "".join(
        c if c.isascii() and c.isalnum() else rf"\x{{{ord(c):x}}}" for c in text
    )


def _build_longest_match_pattern(words: list[str]) -> str:
    """Build a trie regex for the longest match among ``words``, which must be sorted and distinct.

    Common prefixes are factored out and large alternations are bucketed by first-character range,
    so the matching cost at each position barely grows with the number of words.
    """
    branches = {}
    for first_char, group in groupby(filter(None, words), key=lambda word: word[0]):
        group = list(group)
        prefix = commonprefix(group)
        branches[first_char] = _escape_regex(prefix) + _build_longest_match_pattern(
            [word[len(prefix) :] for word in group]
        )
    if not branches:
        return ""
    alternatives = list(branches.values())
    if len(alternatives) > _MAX_FLAT_ALTERNATIVES:
        first_chars = list(branches)
        bucket_size = math.isqrt(len(alternatives)) + 1
        buckets = (
            first_chars[i : i + bucket_size]
            for i in range(0, len(first_chars), bucket_size)
        )
        alternatives = [
            f"(?=[{_escape_regex(bucket[0])}-{_escape_regex(bucket[-1])}])(?:{'|'.join(map(branches.get, bucket))})"
            for bucket in buckets
        ]
    return f"(?:{'|'.join(alternatives)}){'?' if '' in words else ''}"


def _pad_text(text: Column | str) -> Column:
    """Prepend a space so that patterns can consume a delimiter before the first word.

    A lookbehind would need no padding, but it sees only half of the surrogate pair for letters
    outside the Basic Multilingual Plane.
    """
    return F.concat(F.lit(" "), text)


def extract_at_word_starts(text: Column | str, pattern: str) -> Column:
    """Extract all matches not preceded by a word character, including overlapping matches."""
    return F.regexp_extract_all(
        _pad_text(text), F.lit(f"(?s)[^{WORD_CHARACTERS}](?=({pattern}))")
    )


def _build_whole_word_pattern(keywords: set[str]) -> str:
    return f"{_build_longest_match_pattern(sorted(keywords))}(?![{WORD_CHARACTERS}])"


def remove_keywords(text: Column, keywords: set[str]) -> Column:
    """Replace each whole-word keyword match with a newline. Expects lowercase text."""
    return F.regexp_replace(
        _pad_text(text),
        f"[^{WORD_CHARACTERS}]{_build_whole_word_pattern(keywords)}",
        "\n",
    )


def remove_matched_keywords(text: Column, matches: Column | str) -> Column:
    """Like ``remove_keywords``, but for a small per-row keyword array instead of a taxonomy."""
    # Sort descending so that each keyword is tried before any keyword that is a prefix of it.
    escaped = F.transform(
        F.sort_array(matches, asc=False),
        lambda kw: F.regexp_replace(kw, r"\p{Punct}", r"\\$0"),
    )
    alternation = F.concat_ws("|", escaped, F.lit("(?!)"))
    pattern = F.format_string(
        f"[^{WORD_CHARACTERS}](?:%s)(?![{WORD_CHARACTERS}])", alternation
    )
    return F.regexp_replace(_pad_text(text), pattern, "\n")


def find_keywords(text: Column | str, keywords: Iterable[str]) -> Column:
    """Return the distinct ``keywords`` that occur in the text as whole words, ignoring its case.

    Keywords must be lowercase. Matches may overlap: 'ansi-sql' matches both 'ansi-sql' and 'sql'.
    """
    vocabulary = set(keywords)
    if not vocabulary:
        return constant([], "array<string>")
    lower_text = F.lower(F.coalesce(text, F.lit("")))
    matches = F.array_distinct(
        extract_at_word_starts(lower_text, _build_whole_word_pattern(vocabulary))
    )

    # The regex finds only the longest match at each position, so add back its prefix keywords.
    expansions = {}
    for keyword in sorted(vocabulary):
        prefixes = {
            keyword[: sep.start()] for sep in re.finditer(r"\W", keyword)
        } & vocabulary
        if prefixes:
            expansions[keyword] = [keyword, *sorted(prefixes)]
    if not expansions:
        return matches
    expansion_map = constant(expansions, "map<string, array<string>>")
    expanded = F.transform(
        matches, lambda kw: F.coalesce(expansion_map[kw], F.array(kw))
    )
    return F.array_distinct(F.flatten(expanded))
