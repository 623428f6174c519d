"""Count unigram-model tokens without materialising them.

The best segmentation of a prefix doesn't depend on what follows it. So the distinct pre-tokens of a
batch are inserted into a trie, the Viterbi forward score of each node is computed once for all
pre-tokens that share it, and the token count is stored at each terminal node. A document's count is
the sum of its pre-tokens' counts. No shuffle is required.
"""

import json
import math
from collections import deque
from collections.abc import Iterable
from operator import add
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from hireloom.llm.batches import TextTransform, map_texts

# Represents a space in vocabulary pieces.
SPACE_MARKER = "▁"

# Conventional penalty for an unknown character, subtracted from the lowest piece score.
_UNKNOWN_PENALTY = 10.0

_NUM_CODE_POINTS = 0x110000
_MAX_CACHED_TRANSITIONS = 500_000

# Vectorisation isn't worth the overhead for a trie level with this many branches or fewer.
_BRANCH_COUNT_THRESHOLD = 12


class UnigramModel(NamedTuple):
    """Log-probabilities by piece. ``byte_fallback`` encodes unknown characters as byte tokens."""

    scores: dict[str, float]
    byte_fallback: bool = False


def load_unigram_model(path: str) -> UnigramModel:
    """Load a Unigram ``tokenizer.json`` or a SentencePiece model; only the driver needs the file.

    A SentencePiece BPE model stores ranks, which are converted to probabilities using Zipf's law.
    Its token counts therefore reflect a unigram model with the same pieces, not the BPE merges.
    """
    if path.endswith(".json"):
        model = json.loads(Path(path).read_bytes())["model"]
        if model["type"] != "Unigram":
            raise ValueError(f"{path} holds a {model['type']} model, not a Unigram one")
        return UnigramModel(dict(model["vocab"]), model.get("byte_fallback", False))
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        i
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    scores = [model.get_score(i) for i in piece_ids]
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(piece_ids) + 1))
        scores = [
            -math.log(rank * harmonic_sum) for rank in range(1, len(piece_ids) + 1)
        ]
    byte_fallback = any(map(model.is_byte, range(len(model))))
    return UnigramModel(dict(zip(model.id_to_piece(piece_ids), scores)), byte_fallback)


class _VocabularyAutomaton(dict):
    """An automaton whose state is the longest suffix of the input that is a prefix of some piece.

    Maps ``state * 0x110000 + code_point`` to the next state. ``scores`` has one row per state with
    the scores of the pieces that end there, ordered from the longest possible piece to the shortest.
    """

    def __init__(self, model: UnigramModel):
        piece_scores = {
            text.replace(SPACE_MARKER, " "): score
            for text, score in model.scores.items()
            if text
        }
        prefixes = {piece[: i + 1] for piece in piece_scores for i in range(len(piece))}
        self.stems = ["", *sorted(prefixes, key=len)]
        self.states = {prefix: state for state, prefix in enumerate(self.stems)}
        self.scores = np.full((len(self.stems), max(len(self.stems[-1]), 1)), -np.inf)
        for state, prefix in enumerate(self.stems):
            self.scores[state] = self.scores[self._state_of(prefix[1:])]
            self.scores[state, -len(prefix)] = piece_scores.get(prefix, -np.inf)
        is_unknown = np.isinf(self.scores[:, -1])
        self.scores[is_unknown, -1] = (
            min(piece_scores.values(), default=0.0) - _UNKNOWN_PENALTY
        )
        self.spelled_in_bytes = is_unknown & model.byte_fallback

    def _state_of(self, suffix: str) -> int:
        while suffix not in self.states:
            suffix = suffix[1:]
        return self.states[suffix]

    def __missing__(self, transition_key: int) -> int:
        if len(self) > _MAX_CACHED_TRANSITIONS:
            self.clear()
        state, code_point = divmod(transition_key, _NUM_CODE_POINTS)
        next_state = self[transition_key] = self._state_of(
            self.stems[state] + chr(code_point)
        )
        return next_state

    def last_tokens(self, state, code_point, is_single_char):
        """Return the last piece's token count: one, or its UTF-8 length under byte fallback."""
        extra_bytes = (
            1 * (code_point > 0x7F) + (code_point > 0x7FF) + (code_point > 0xFFFF)
        )
        return 1 + extra_bytes * (is_single_char & self.spelled_in_bytes[state])


class _Level(NamedTuple):
    """Trie nodes at one depth. Each row of ``forward`` and ``tokens`` holds the best scores and their
    token counts for a node's ancestors and then the node, limited to the maximum piece length.
    """

    states: np.ndarray
    forward: np.ndarray
    tokens: np.ndarray

    def children(
        self,
        vocabulary: _VocabularyAutomaton,
        parents: np.ndarray,
        code_points: np.ndarray,
    ) -> "_Level":
        transition_keys = (
            self.states[parents] * _NUM_CODE_POINTS + code_points
        ).tolist()
        states = np.fromiter(
            map(vocabulary.__getitem__, transition_keys), np.int64, len(transition_keys)
        )
        forward = self.forward[parents]
        token_counts = self.tokens[parents]
        window_size = self.tokens.shape[1]
        path_scores = forward + vocabulary.scores[states, -window_size:]
        best_index = np.arange(len(states)), path_scores.argmax(axis=1)
        child_counts = token_counts[best_index] + vocabulary.last_tokens(
            states, code_points, best_index[1] == window_size - 1
        )
        max_piece_length = vocabulary.scores.shape[1]
        return _Level(
            states,
            np.column_stack([forward, path_scores[best_index]])[:, -max_piece_length:],
            np.column_stack([token_counts, child_counts])[:, -max_piece_length:],
        )

    def follow(
        self, vocabulary: _VocabularyAutomaton, node: int, code_points: list[int]
    ) -> int:
        """Traverse a single branch from ``node`` and return the token count at its end."""
        state = int(self.states[node])
        max_piece_length = vocabulary.scores.shape[1]
        forward, token_counts = (
            deque(rows[node].tolist(), max_piece_length) for rows in self[1:]
        )
        for code_point in code_points:
            state = vocabulary[state * _NUM_CODE_POINTS + code_point]
            path_scores = list(
                map(add, forward, vocabulary.scores[state, -len(forward) :].tolist())
            )
            best_index = path_scores.index(max(path_scores))
            last_piece_count = vocabulary.last_tokens(
                state, code_point, best_index == len(path_scores) - 1
            )
            token_counts.append(token_counts[best_index] + last_piece_count)
            forward.append(path_scores[best_index])
        return token_counts[-1]


def _count_tokens_per_word(
    vocabulary: _VocabularyAutomaton, words: pa.Array
) -> np.ndarray:
    """Return token counts for sorted, distinct pre-tokens by building a trie level by level."""
    concatenated = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
        0
    ].as_py()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
    end_offsets = np.cumsum(pc.utf8_length(words))
    counts = np.zeros(len(words), np.int64)
    active_words = np.arange(len(words))
    offsets = np.concatenate([[0], end_offsets[:-1]])
    nodes = np.zeros(len(words), np.int64)
    level = _Level(np.zeros(1, np.int64), np.zeros((1, 1)), np.zeros((1, 1), np.int64))
    while len(active_words) > _BRANCH_COUNT_THRESHOLD:
        next_code_points = code_points[offsets]
        # The words are sorted, so those with a common prefix are adjacent.
        is_new_node = (
            np.diff(nodes * _NUM_CODE_POINTS + next_code_points, prepend=-1) != 0
        )
        level = level.children(
            vocabulary, nodes[is_new_node], next_code_points[is_new_node]
        )
        nodes = np.cumsum(is_new_node) - 1
        offsets = offsets + 1
        is_terminal = offsets == end_offsets[active_words]
        counts[active_words[is_terminal]] = level.tokens[nodes[is_terminal], -1]
        active_words = active_words[~is_terminal]
        nodes = nodes[~is_terminal]
        offsets = offsets[~is_terminal]
    for word_index, node, offset in zip(active_words, nodes, offsets):
        counts[word_index] = level.follow(
            vocabulary, node, code_points[offset : end_offsets[word_index]].tolist()
        )
    return counts


def _count_batch_tokens(
    vocabulary: _VocabularyAutomaton, texts: list[str]
) -> Iterable[tuple[int, int]]:
    """Return the pre-token count and token count of each text.

    A pre-token is a word with its leading space; a space is prepended to the first word. Extra
    spaces and line breaks are separate pre-tokens.
    """
    encoded = [
        f" {text}".replace(SPACE_MARKER, " ").encode() if text else b""
        for text in texts
    ]
    text_offsets = np.cumsum([0, *map(len, encoded)])
    data = b"".join(encoded)
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.append(
        (byte_values == ord(" ")) | (byte_values == ord("\n")), True
    )
    is_boundary[1:] |= byte_values == ord("\n")
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, *buffers
    ).dictionary_encode()

    sort_order = pc.sort_indices(words.dictionary)
    counts = np.empty(len(sort_order), np.int64)
    counts[sort_order.to_numpy()] = _count_tokens_per_word(
        vocabulary, words.dictionary.take(sort_order)
    )
    cumulative_counts = np.concatenate(
        [[0], np.cumsum(counts[words.indices.to_numpy()])]
    )
    first_word_indices = np.searchsorted(word_offsets, text_offsets)
    return zip(
        np.diff(first_word_indices).tolist(),
        np.diff(cumulative_counts[first_word_indices]).tolist(),
    )


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens`` and ``n_tokens`` for each row's most likely segmentation.

    Texts are counted in full, without normalisation. Null and empty texts have zero tokens. Ties
    between segmentations are broken by the longest last piece. Duplicate rows are preserved, empty
    input returns no rows, and other columns are dropped.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def init_task() -> TextTransform:
        vocabulary = _VocabularyAutomaton(UnigramModel(*broadcast_model.value))
        return lambda texts: _count_batch_tokens(vocabulary, texts)

    output_schema = "n_pre_tokens bigint, n_tokens bigint"
    return map_texts(docs.select("doc_id", "text"), init_task, output_schema)
