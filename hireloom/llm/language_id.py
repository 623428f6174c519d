"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's sample. The better the
language fits, the fewer phrases are needed, and their cost in bits estimates the cross-entropy. The
sample's suffix automaton finds each longest match with one table lookup per byte.
"""

import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.batches import TextTransform, map_batches, map_texts, extract_texts
from hireloom.operators.joins import broadcast_if_small
from hireloom.operators.keyed import top_per_group
from hireloom.sources.scratch import checkpointed

UNDETERMINED = "und"

# Lower bound for every language's threshold: random letters yield phrases of about two bytes.
MIN_PHRASE_BYTES = 2.0

# Text that reaches this fraction of a language's own phrase length counts as related, not foreign.
_RELATED_LANGUAGE_THRESHOLD = 0.75

# A snippet sharing this many consecutive bytes with a sample is a duplicate and adds no information.
_COPIED_BYTES = 32

# An automaton has up to two states per byte, so at this sample size a state id fits in 16 bits.
SAMPLE_BYTES = 32_000

_SNIPPETS, _SNIPPET_CHARS = 256, 200

# Texts are split into fixed-size strips, so parsing is vectorised over thousands at a time.
STRIP_BYTES = 256

# Phrases are counted per segment of a strip, because a text may switch language partway through.
_SEGMENT_BYTES = 64

_ALPHANUMERIC_CODE_PATTERN = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def normalise(text: str) -> bytes:
    """Return lowercase UTF-8, with each run of non-letter ASCII collapsed to one space."""
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


def _build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 are exactly the sample's substrings."""
    transitions = [{}]
    link = [-1]
    length = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte], state = last, link[state]
        if state < 0:
            continue
        target = link[last] = transitions[state][byte]
        if length[target] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            link.append(link[target])
            length.append(length[state] + 1)
            link[target] = link[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte], state = clone, link[state]
    return transitions


class Parser(NamedTuple):
    """A suffix automaton as a dense transition table, where a mismatch starts the next phrase.

    Symbol 0 represents all bytes absent from the sample. The first rows, one per symbol, are the
    phrase-start states; the automaton's own states follow. ``min_phrase_bytes`` is the threshold:
    the mean phrase length that separates this language from others.
    """

    lang: str
    symbols: bytes
    table: np.ndarray
    phrase_bits: float
    min_phrase_bytes: float

    @classmethod
    def of(
        cls, lang: str, sample: bytes, min_phrase_bytes: float = MIN_PHRASE_BYTES
    ) -> "Parser":
        alphabet = bytes(sorted(set(sample)))
        symbols = bytes(alphabet.find(byte) + 1 for byte in range(256))
        transitions = _build_suffix_automaton(sample.translate(symbols))
        width = len(alphabet) + 1
        phrase_starts = [
            {},
            *(transitions[transitions[0][symbol]] for symbol in range(1, width)),
        ]
        n_states = width + len(transitions)
        table = np.tile(
            np.arange(width, dtype=np.min_scalar_type(n_states)), (n_states, 1)
        )
        for row, state_transitions in zip(table, phrase_starts + transitions):
            for symbol, target in state_transitions.items():
                row[symbol] = width + target
        # A phrase is encoded as an offset into the sample plus one byte for its length.
        return cls(lang, symbols, table, np.log2(len(sample)) + 8, min_phrase_bytes)

    def phrases(self, strips: bytes) -> np.ndarray:
        """Count phrases per segment. ``strips`` is transposed: all first bytes, then all second, etc.

        Each strip starts in the previous strip's final state. That state is predicted from the last
        segment alone, since parses converge quickly. Mispredicted strips are parsed again.
        """
        width = np.intp(self.table.shape[1])
        transitions = self.table.ravel()
        symbol_matrix = np.frombuffer(strips.translate(self.symbols), np.uint8).reshape(
            STRIP_BYTES, -1
        )
        states = np.zeros(symbol_matrix.shape[1], self.table.dtype)
        for symbols in symbol_matrix[-_SEGMENT_BYTES:]:
            states = transitions.take(states * width + symbols)
        start_states = states = np.concatenate([np.zeros(1, states.dtype), states[:-1]])
        counts = np.zeros((STRIP_BYTES // _SEGMENT_BYTES, len(states)), np.uint16)
        for offset, symbols in enumerate(symbol_matrix):
            states = transitions.take(states * width + symbols)
            counts[offset // _SEGMENT_BYTES] += states < self.table.shape[1]
        for strip in np.flatnonzero(start_states[1:] != states[:-1]) + 1:
            while strip < len(states) and start_states[strip] != states[strip - 1]:
                start_states[strip] = start_state = int(states[strip - 1])
                _, *visited = accumulate(
                    symbol_matrix[:, strip].tolist(),
                    self.table.item,
                    initial=start_state,
                )
                counts[:, strip] = (np.reshape(visited, (len(counts), -1)) < width).sum(
                    axis=1
                )
                states[strip], strip = visited[-1], strip + 1
        return counts.T.ravel()


def _parse_segments(
    parsers: list[Parser], texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return phrase counts by language and segment, segment sizes, and each text's first segment."""
    lengths = np.array([len(text) for text in texts])
    padding = STRIP_BYTES - lengths % STRIP_BYTES
    padded = b"".join(
        text + bytes(pad_bytes) for text, pad_bytes in zip(texts, padding.tolist())
    )
    segments = np.frombuffer(padded, np.uint8).reshape(-1, _SEGMENT_BYTES)
    strips = segments.reshape(-1, STRIP_BYTES).T.tobytes()
    sizes = np.count_nonzero(segments, 1)
    n_segments = (lengths + padding) // _SEGMENT_BYTES
    # No sample contains a zero byte, so padding separates texts and adds one phrase per byte.
    phrase_counts = np.array([parser.phrases(strips) for parser in parsers]) - (
        _SEGMENT_BYTES - sizes
    )
    return phrase_counts, sizes, np.cumsum(n_segments) - n_segments


def count_phrases(parsers: list[Parser], texts: list[bytes]) -> np.ndarray:
    """Return phrase counts by text and language. Texts must be normalised and non-empty."""
    phrase_counts, _, offsets = _parse_segments(parsers, texts)
    return np.add.reduceat(phrase_counts, offsets, axis=1).T


def _normalise_alphabetic_texts(texts: list[str]) -> dict[int, bytes]:
    return {
        i: normalise(text)
        for i, text in enumerate(texts)
        if any(map(str.isalpha, text))
    }


def _meet_thresholds(parsers: list[Parser], texts: list[str]) -> np.ndarray:
    normalised = _normalise_alphabetic_texts(texts)
    is_known = np.zeros(len(texts), bool)
    if parsers and normalised:
        phrase_counts, sizes, offsets = _parse_segments(
            parsers, list(normalised.values())
        )
        max_phrases = sizes / np.array(
            [[parser.min_phrase_bytes] for parser in parsers]
        )
        excess = np.add.reduceat((phrase_counts - max_phrases).min(axis=0), offsets)
        # Allow half a phrase for the truncated last one, plus noise that grows with sqrt(length).
        is_known[list(normalised)] = (
            excess <= (1 + np.sqrt(np.add.reduceat(sizes, offsets))) / 2
        )
    return is_known


def _known_language_mask(parsers: list[Parser], texts: list[str]) -> np.ndarray:
    is_known = _meet_thresholds(parsers, texts)
    # Keys and checksums belong to no language, so retry failed texts with those removed.
    failed = np.flatnonzero(~is_known)
    is_known[failed] = _meet_thresholds(
        parsers, [_ALPHANUMERIC_CODE_PATTERN.sub(" ", texts[i]) for i in failed]
    )
    return is_known


def _identify_batch(parsers: list[Parser], texts: list[str]) -> Iterator[tuple]:
    normalised = _normalise_alphabetic_texts(texts)
    results = {}
    if parsers and normalised:
        lengths = np.array([len(text) for text in normalised.values()])
        phrase_counts = count_phrases(parsers, list(normalised.values()))
        bits = phrase_counts * [parser.phrase_bits for parser in parsers]
        best_indices = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        best_counts = phrase_counts[np.arange(len(best_indices)), best_indices]
        # Each additional phrase that a language needs halves its odds.
        odds = np.exp2((min_bits[:, None] - bits) * (best_counts / min_bits)[:, None])
        langs = [parsers[best_index].lang for best_index in best_indices]
        rows = zip(
            langs, 1 / odds.sum(axis=1), min_bits / lengths, lengths / best_counts
        )
        results = dict(zip(normalised, rows))
    return (results.get(i, (UNDETERMINED, 0.0, None, 0.0)) for i in range(len(texts)))


def _calibrate_threshold(
    lang: str, snippets: dict[str, list[str]], sample_size: int
) -> float:
    """Return the geometric mean of the phrase lengths of in-language and closest foreign text.

    Every fourth snippet is held out for this measurement. The language's own snippets, reversed,
    simulate an unknown language with the same alphabet, so a language that is the only one in its
    script still gets a threshold.
    """
    held_out = {name: texts[::4] for name, texts in snippets.items()}
    sample = normalise(
        " ".join(text for i, text in enumerate(snippets[lang]) if i % 4)
    )[:sample_size]
    if not sample:
        return MIN_PHRASE_BYTES
    parser = Parser.of(lang, sample)

    def is_unseen(text: bytes) -> bool:
        starts = range(0, max(len(text) - _COPIED_BYTES, 0) + 1, _COPIED_BYTES // 2)
        return not any(
            text[start : start + _COPIED_BYTES] in sample for start in starts
        )

    def median_phrase_length(texts: list[str]) -> float:
        unseen = list(filter(is_unseen, map(normalise, texts)))
        if not unseen:
            return 0.0
        return np.median(
            [len(text) for text in unseen] / count_phrases([parser], unseen)[:, 0]
        )

    own_texts = held_out.pop(lang)
    own_length = median_phrase_length(own_texts)
    other_lengths = map(
        median_phrase_length, [[text[::-1] for text in own_texts], *held_out.values()]
    )
    foreign_length = max(
        (
            length
            for length in other_lengths
            if length < _RELATED_LANGUAGE_THRESHOLD * own_length
        ),
        default=0.0,
    )
    return max(float(np.sqrt(own_length * foreign_length)), MIN_PHRASE_BYTES)


def train_parsers(
    labelled: DataFrame,
    total_sample_bytes: int = 512_000,
    sample_bytes: int = SAMPLE_BYTES,
) -> list[Parser]:
    """Train a parser for each ``lang`` that has a ``text`` containing a letter, sorted by language.

    A language's sample consists of snippets from random offsets in random documents.
    ``total_sample_bytes`` is split evenly across languages, up to ``sample_bytes`` each, which
    bounds the data collected and broadcast. Rows with a null language or text are ignored.
    """
    labelled = labelled.filter(F.isnotnull("lang")).select("doc_id", "lang", "text")
    counts = checkpointed(labelled.groupBy("lang").agg(F.count("*").alias("n_rows")))
    sample_size = max(
        min(sample_bytes, total_sample_bytes // max(counts.count(), 1)), 1
    )
    n_snippets = _SNIPPETS * sample_size // SAMPLE_BYTES + 1
    # Downsample by hash before ranking, so a high-volume language doesn't overload one task.
    doc_hash = F.xxhash64("doc_id")
    candidates = labelled.join(broadcast_if_small(counts), "lang").filter(
        (doc_hash / 2.0**64 + 0.5) * F.col("n_rows")
        <= 8 * max(n_snippets - 1, _SNIPPETS)
    )
    first_letter = F.regexp_instr("text", F.lit(r"\p{L}"))
    start = (
        F.pmod(doc_hash, F.greatest(F.length("text") - _SNIPPET_CHARS, F.lit(1))) + 1
    )
    random_snippet = F.substring("text", start.cast("int"), _SNIPPET_CHARS)
    snippet = F.when(random_snippet.rlike(r"\p{L}"), random_snippet).otherwise(
        F.substring("text", first_letter, _SNIPPET_CHARS)
    )
    # Extract snippets before ranking to avoid sorting full texts.
    snippets = candidates.filter(first_letter > 0).select("lang", doc_hash, snippet)
    selected = top_per_group(
        snippets.toDF("lang", "luck", "text"), ["lang"], ["luck", "text"], n_snippets
    )
    snippets_by_lang: dict[str, list[str]] = {}
    for lang, _, text in sorted(selected.select("lang", "rank", "text").collect()):
        snippets_by_lang.setdefault(lang, []).append(text)
    sample_by_lang = {
        lang: normalise(" ".join(texts))[:sample_size]
        for lang, texts in snippets_by_lang.items()
    }
    return [
        Parser.of(
            lang, sample, _calibrate_threshold(lang, snippets_by_lang, sample_size)
        )
        for lang, sample in sample_by_lang.items()
        if sample
    ]


def identify_languages(docs: DataFrame, parsers: list[Parser]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``bits_per_byte`` and ``phrase_bytes`` per row.

    The whole text is parsed. The prediction is the language with the fewest phrases, normalised by
    its sample size, with ties broken by name. ``score``, from 0 to 1, is the confidence relative to
    the other trained languages. ``phrase_bytes`` is the predicted language's mean phrase length,
    which is near 1 if the text resembles no trained language. A text that is null or has no letters
    is ``und`` with score 0, as is every text if there are no parsers. Duplicate rows are preserved,
    empty input produces no rows, and other columns are dropped.
    """
    broadcast_parsers = docs.sparkSession.sparkContext.broadcast(
        [tuple(parser) for parser in parsers]
    )

    def make_transform() -> TextTransform:
        task_parsers = [Parser(*fields) for fields in broadcast_parsers.value]
        return lambda texts: _identify_batch(task_parsers, texts)

    schema = "lang_pred string, score double, bits_per_byte double, phrase_bytes double"
    return map_texts(docs.select("doc_id", "text"), make_transform, schema)


def filter_known_languages(docs: DataFrame, parsers: list[Parser]) -> DataFrame:
    """Keep the rows that meet the trained languages' phrase-length thresholds, with all columns.

    Each segment is checked against its best-fitting language, so a text that mixes trained
    languages is kept. A text is dropped if, in total, it misses the thresholds by more than chance
    explains; this tolerance is lenient for texts of only a few words.

    Each row is filtered on its own text within its partition, so there is no shuffle however many
    rows are dropped, and null or duplicate ids have no effect. ``und`` texts are dropped.
    """
    broadcast_parsers = docs.sparkSession.sparkContext.broadcast(
        [tuple(parser) for parser in parsers]
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_parsers = [Parser(*fields) for fields in broadcast_parsers.value]
        for batch in batches:
            yield batch.filter(_known_language_mask(task_parsers, extract_texts(batch)))

    return map_batches(docs, filter_batches, docs.schema)
