"""SentencePiece encoding and decoding, with the same ids as the ``sentencepiece`` library.

An Aho-Corasick automaton over the pieces drives a single Viterbi pass: at each position its output links give the
pieces that end there, and each of them relaxes the best score of that position.

A unigram model scores a path by its pieces' log probabilities. A BPE model has merge ranks instead, and summing them
would produce different ids from those used in training. The BPE encoding is the unique path where every adjacent pair
of pieces is reproduced by running BPE on its concatenated text. The same Viterbi pass therefore scores those
transitions as zero and disallows all others.

Encoding and decoding are both map-only. Each task splits its texts into words at boundaries that no piece can span,
encodes each distinct word once, and reassembles the documents with Arrow.
"""

import math
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from zonetrail.llm.batches import (
    MEMO_ENTRIES,
    WordCache,
    from_byte_buffer,
    to_byte_buffer,
    share,
    sliced_udf,
    slice_text_batches,
    values_of,
)
from zonetrail.llm.corpus import text_column
from zonetrail.llm.vocabulary import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNIGRAM,
    UNKNOWN,
    Vocabulary,
    build_automaton,
)

_ID_BYTES = 4


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column. Null text yields null and empty text yields an empty array.

    Out-of-vocabulary characters use byte fallback. Control piece names in the input are treated as plain text. Ties
    between paths are broken by the longest final piece. Texts are never truncated, and each row is encoded
    independently of its id. An existing ``token_ids`` column is overwritten, and empty input yields empty output.
    """
    tokenizer = share(docs.sparkSession, Tokenizer(vocabulary))
    encode_udf = sliced_udf(lambda texts: tokenizer.value.encode(texts), "array<int>")
    return docs.withColumn("token_ids", encode_udf(text_column()))


def decode(df: DataFrame, vocabulary: Vocabulary, into: str = "text") -> DataFrame:
    """Decode ``token_ids`` to text in the column named by ``into``. A null array yields null.

    This is the inverse of ``encode``, except that the format cannot distinguish the space marker U+2581 from a space.
    Control ids are skipped, null or out-of-range ids decode as the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer = share(df.sparkSession, Tokenizer(vocabulary))
    decode_udf = sliced_udf(
        lambda lists: tokenizer.value.decode(lists), "string", size=_list_byte_sizes
    )
    return df.withColumn(into, decode_udf(col("token_ids")))


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text and check that it decodes back to the original.

    Returns only ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``. Both steps run in one task, so the ids are
    serialized from Python only once. Null text has null ids and zero tokens, and passes the round-trip check.
    """
    tokenizer = share(docs.sparkSession, Tokenizer(vocabulary))
    schema = StructType.fromDDL(
        "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"
    )

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids = tokenizer.value.encode(batch["text"])
            token_counts = pc.list_value_length(ids).fill_null(0).cast(pa.int64())
            is_lossless = pc.equal(
                tokenizer.value.decode(ids), batch["text"]
            ).fill_null(True)
            yield pa.record_batch(
                [batch["doc_id"], ids, token_counts, is_lossless], schema.names
            )

    texts = docs.select(col("doc_id").cast("long"), text_column())
    return texts.mapInArrow(round_trip_batches, schema)


class Tokenizer:
    """Encodes and decodes Arrow batches of texts or token id lists within a task."""

    def __init__(self, vocabulary: Vocabulary):
        kinds = [piece.kind for piece in vocabulary.pieces]
        if vocabulary.model_type not in (UNIGRAM, BPE) or not set(kinds) <= {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "Only unigram and byte-pair models without user-defined or unused pieces are supported"
            )
        if vocabulary.rewrites_text or kinds.count(BYTE) != 256:
            raise ValueError(
                "Only lossless models are supported: with byte fallback and without normalization"
            )
        self._vocabulary = vocabulary
        self._kinds = np.array(kinds, np.int8)
        self._unknown = kinds.index(UNKNOWN)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        normalized = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), SPACE_MARK, " "
        )
        if self._vocabulary.adds_leading_space:
            normalized = pc.if_else(
                pc.equal(normalized, ""),
                normalized,
                pc.binary_join_element_wise(" ", normalized, ""),
            )
        data, text_starts = to_byte_buffer(normalized)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = self._is_seam.take(_byte_pairs(data))
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)

        words = from_byte_buffer(data, word_starts).dictionary_encode()
        packed = pa.array(
            self._packed_ids(values_of(words.dictionary.cast(pa.large_string()))),
            pa.large_binary(),
        )
        ids, id_starts = to_byte_buffer(packed.take(words.indices))
        offsets = pa.array(
            id_starts[np.searchsorted(word_starts, text_starts)] // _ID_BYTES,
            pa.int32(),
        )
        return pa.ListArray.from_arrays(
            offsets, ids.view(np.int32), mask=texts.is_null()
        )

    def decode(self, lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown)
        list_starts = np.cumulative_sum(
            pc.list_value_length(lists).fill_null(0).to_numpy(), include_initial=True
        )
        data, piece_starts = to_byte_buffer(self._surfaces.take(ids))
        texts = []
        for (start, stop), text in zip(
            pairwise(list_starts),
            values_of(from_byte_buffer(data, piece_starts[list_starts])),
        ):
            first_kind = next(
                (
                    kind
                    for token_id in ids[start:stop]
                    if (kind := self._kinds[token_id]) != CONTROL
                ),
                None,
            )
            has_dummy_prefix = (
                self._vocabulary.adds_leading_space and first_kind == NORMAL
            )
            texts.append(
                text.removeprefix(b" " if has_dummy_prefix else b"").decode(
                    errors="replace"
                )
            )
        return pa.array(
            texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False)
        )

    @cached_property
    def _is_seam(self) -> np.ndarray:
        """Lookup table of safe split points: byte pairs that lie on a character boundary and occur in no piece."""
        is_split_point = np.arange(2**16) & 0xC0 != 0x80
        # Delimit the pieces with 0xFF, which never occurs in valid UTF-8.
        joined = b"\xff".join(
            piece.surface for piece in self._vocabulary.pieces if piece.kind == NORMAL
        )
        is_split_point[_byte_pairs(np.frombuffer(joined, np.uint8))] = False
        return is_split_point

    @cached_property
    def _packed_ids(self) -> WordCache:
        segmenter = _ViterbiSegmenter(self._vocabulary)
        return WordCache(lambda words: list(map(segmenter.packed_ids, words)))

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(
            [piece.surface for piece in self._vocabulary.pieces], pa.large_binary()
        )


class _ViterbiSegmenter:
    """Segments a single word into pieces using Viterbi search."""

    def __init__(self, vocabulary: Vocabulary):
        entries = [
            (piece, np.int32(token_id).tobytes())
            for token_id, piece in enumerate(vocabulary.pieces)
        ]
        self._byte_ids = {
            piece.surface[0]: packed for piece, packed in entries if piece.kind == BYTE
        }
        self._ids = {
            piece.surface.decode(): packed
            for piece, packed in entries
            if piece.kind == NORMAL
        }
        self._scores = {
            piece.surface.decode(): piece.score
            for piece, _ in entries
            if piece.kind == NORMAL
        }
        self._alphabet = frozenset("".join(self._ids))
        self._ids |= {
            character: self._spelled(character)
            for character in self._alphabet - self._ids.keys()
        }

        if vocabulary.model_type == BPE:
            path_scores = dict.fromkeys(self._ids, 0.0)
            self._may_follow = lru_cache(MEMO_ENTRIES // 2)(self._merging_gives)
        else:
            # SentencePiece scores an out-of-vocabulary character as the minimum piece score minus a penalty of 10.
            path_scores = (
                dict.fromkeys(self._ids, min(self._scores.values()) - 10) | self._scores
            )
            self._may_follow = lambda previous, piece: True
        self._automaton = build_automaton(
            (piece, (piece, len(piece), score)) for piece, score in path_scores.items()
        )

    def packed_ids(self, word: str) -> bytes:
        """Return the word's token ids, packed as four bytes each."""
        if self._alphabet.issuperset(word):
            return self._best_path(word)
        runs = groupby(word, self._alphabet.__contains__)
        return b"".join(
            (self._best_path if in_alphabet else self._spelled)("".join(run))
            for in_alphabet, run in runs
        )

    def _best_path(self, word: str) -> bytes:
        # Entry i describes the best path ending at character i. The sentinel at index -1 is the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        last_piece = [""] * (len(word) + 1)
        is_valid_transition = self._may_follow
        for end, (piece, length, score) in self._automaton.iter(word):
            score += best_scores[end - length]
            if score > best_scores[end] and is_valid_transition(
                last_piece[end - length], piece
            ):
                best_scores[end], last_piece[end] = score, piece

        path, end = [], len(word) - 1
        while end >= 0:
            path.append(self._ids[last_piece[end]])
            end -= len(last_piece[end])
        return b"".join(reversed(path))

    def _merging_gives(self, previous: str, piece: str) -> bool:
        """Check whether running BPE on ``previous + piece`` reproduces those pieces. ``previous`` may be empty."""
        parts = list(previous + piece)
        scores = self._scores
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in scores
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([previous, piece] if previous else [piece])

    def _spelled(self, text: str) -> bytes:
        return b"".join(map(self._byte_ids.__getitem__, text.encode()))


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _list_byte_sizes(lists: pa.Array) -> pa.Array:
    return pc.multiply(pc.list_value_length(lists), _ID_BYTES)
