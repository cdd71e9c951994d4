"""Language identification using subword unigram models, marginalized over all segmentations.

Each language has its own distribution over the pieces of one fixed, published vocabulary. A word's likelihood is the
sum over all its segmentations, computed with the forward algorithm. Expectation maximization (EM) learns the
probabilities from labelled words without selecting a single segmentation. Words are lowercased runs of letters encoded
as UTF-8, so the byte pieces cover any script. A uniform distribution over the pieces models unknown languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, struct

from zonetrail.llm.batches import WordCache, share, sliced_udf, slice_by_size, values_of
from zonetrail.llm.corpus import stratified_sample, text_column
from zonetrail.llm.vocabulary import NORMAL, Vocabulary, build_automaton
from zonetrail.operators.rows import compute_once, sum_columns
from zonetrail.session import get_shuffle_partitions
from zonetrail.sinks.scratch import materialize

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 2_000
EM_STEPS = 3
MIN_SCORE = 0.5
# Longer words are scored in chunks of this size to bound the lattice depth.
LATTICE_BYTES = 512

_SMOOTHING = 0.01
_OTHER_LANGUAGE_ODDS = 0.01
_FOREIGN_WORD_RATE = 0.01
_SEPARATOR = "\xff"
_LATTICE_CELLS = 2**20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has one row per piece and one column per language.

    Any extra columns, with their ``log_priors``, model unknown languages and can only lower a prediction's score.
    """

    languages: list[str]
    log_priors: np.ndarray
    pieces: list[bytes]
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            words, text_indices = _extract_words(texts)
            word_log_probs = np.frombuffer(
                b"".join(self._packed_likelihoods(values_of(words.dictionary)))
            )
            columns = word_log_probs.reshape(-1, len(self.log_priors)).T
            word_indices = words.indices.to_numpy()
            text_log_probs = np.column_stack(
                [
                    np.bincount(text_indices, column[word_indices], len(texts))
                    for column in columns
                ]
            )
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            log_joint = text_log_probs[has_letter] + self.log_priors
            known_log_joint = log_joint[:, : len(self.languages)]
            labels[has_letter] = np.array(self.languages, object)[
                known_log_joint.argmax(axis=1)
            ]
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            scores[has_letter] = odds[:, : len(self.languages)].max(axis=1) / odds.sum(
                axis=1
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def log_likelihoods(self, words: list[str]) -> np.ndarray:
        """Return the log-likelihood of each word in each language, marginalized over all segmentations."""
        totals = np.zeros((len(words), len(self.log_priors)))
        for batch_slice, lattice in self._lattices(words):
            np.add.at(
                totals[batch_slice],
                lattice.word,
                lattice.forward(self.log_probabilities)[lattice.last_node],
            )
        return totals

    def expected_uses(
        self, language_idx: int, words: list[str], word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected piece counts for one language's words, weighting each segmentation by its probability."""
        weights = self.log_probabilities[:, [language_idx]]
        piece_counts = np.zeros(len(self.pieces))
        for batch_slice, lattice in self._lattices(words):
            log_alpha = lattice.forward(weights)[:, 0]
            log_beta = lattice.backward(weights)[:, 0]
            edge_log_probs = (
                log_alpha[lattice.start]
                + weights[lattice.piece, 0]
                + log_beta[lattice.end]
            )
            posteriors = np.exp(
                edge_log_probs - log_alpha[lattice.last_node][lattice.run]
            )
            piece_counts += np.bincount(
                lattice.piece,
                posteriors * word_counts[batch_slice][lattice.word][lattice.run],
                len(piece_counts),
            )
        return piece_counts

    def _lattices(self, words: list[str]) -> Iterator[tuple[slice, "_Lattice"]]:
        for batch_slice in slice_by_size(
            pa.array(map(len, words), pa.int64()),
            _LATTICE_CELLS // (8 + len(self.languages)),
        ):
            yield batch_slice, _Lattice(
                words[batch_slice], self._automaton, self._lengths
            )

    @cached_property
    def _packed_likelihoods(self) -> WordCache:
        row_dtype = np.dtype((np.void, 8 * len(self.log_priors)))
        # Capture a copy to avoid a reference cycle, so the cache is freed with the model rather than by a later GC pass.
        model = replace(self)
        return WordCache(
            lambda words: _smooth_foreign_words(model.log_likelihoods(words))
            .view(row_dtype)
            .ravel()
            .tolist()
        )

    @cached_property
    def _automaton(self):
        return build_automaton(
            (piece.decode("latin-1"), piece_id)
            for piece_id, piece in enumerate(self.pieces)
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.array([len(piece) for piece in self.pieces])


def fit_language_model(
    labelled: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    steps: int = EM_STEPS,
) -> LanguageModel:
    """Fit a model on up to ``documents_per_language`` distinct, untruncated texts per ``lang``.

    Rows with a null ``lang`` or no letters in ``text`` are ignored; if no rows remain, the model has no languages.
    EM runs for ``steps`` iterations from a uniform distribution. Using few iterations preserves probability mass for
    short pieces, which helps with unseen words.
    """
    examples = labelled.select(col("lang").cast("string"), text_column()).filter(
        col("text").rlike(r"\p{L}")
    )
    sample, doc_counts = stratified_sample(examples, "lang", documents_per_language)
    languages = sorted(doc_counts)
    single_bytes = {bytes([byte]) for byte in range(256) if chr(byte) != _SEPARATOR}
    pieces = sorted(
        single_bytes
        | {piece.surface for piece in vocabulary.pieces if piece.kind == NORMAL}
    )
    log_priors = _to_log_probabilities(
        np.array([doc_counts[language] for language in languages], float)
    )
    model = LanguageModel(
        languages,
        log_priors,
        pieces,
        _to_log_probabilities(np.ones((len(pieces), len(languages)))),
    )

    extract_words_udf = sliced_udf(_extract_word_lists, "array<string>")
    word_counts = (
        sample.select("lang", explode(extract_words_udf("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    word_counts = materialize(
        word_counts.repartition(
            get_shuffle_partitions(word_counts.sparkSession), "word"
        ),
        "language-words",
    )
    for _ in range(steps):
        model = replace(
            model,
            log_probabilities=_to_log_probabilities(
                _expected_piece_counts(word_counts, model) + _SMOOTHING
            ),
        )
    with_unknown = np.column_stack(
        [model.log_probabilities, _to_log_probabilities(np.ones(len(pieces)))]
    )
    return replace(
        model,
        log_priors=np.append(log_priors, np.log(_OTHER_LANGUAGE_ODDS)),
        log_probabilities=with_unknown,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its posterior probability ``score`` to ``docs`` without a shuffle.

    Ties go to the language that sorts first. A text unlike any known language gets the closest one, with a score near 0.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.

    Long texts are not truncated, and each row is scored independently of other rows and columns. Existing output
    columns are overwritten, and empty input gives empty output.
    """
    shared_model = share(docs.sparkSession, model)
    predict_udf = sliced_udf(
        lambda texts: shared_model.value.predict(texts),
        "struct<lang_pred: string, score: double>",
    )
    predictions = compute_once(docs, "lang_pred", predict_udf(text_column()))
    return predictions.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the unmodified rows for which ``identify_languages`` predicts a language scoring at least ``min_score``."""
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


class _Lattice:
    """Segmentation lattice for a batch of words. Each piece occurrence is an edge from a ``start`` to an ``end`` node.

    The bytes of each ``word`` are split into one or more chunks, indexed by ``run`` and concatenated with a separator.
    Nodes are byte boundaries. All chunks are processed together, one position at a time.
    """

    def __init__(self, words: list[str], automaton, piece_lengths: np.ndarray):
        encoded_words = [f" {word}".encode().decode("latin-1") for word in words]
        chunks = [
            text[offset : offset + LATTICE_BYTES]
            for text in encoded_words
            for offset in range(0, len(text), LATTICE_BYTES)
        ]
        self.word = np.repeat(
            np.arange(len(words)),
            [-(-len(text) // LATTICE_BYTES) for text in encoded_words],
        )
        chunk_sizes = np.fromiter(map(len, chunks), np.int64)
        self.last_node = np.cumsum(chunk_sizes + 1) - 1
        self._first_node = self.last_node - chunk_sizes
        matches = np.fromiter(
            chain.from_iterable(automaton.iter(_SEPARATOR.join(chunks))), np.int64
        )
        self.end = matches[::2] + 1
        self.piece = matches[1::2]
        self.start = self.end - piece_lengths[self.piece]
        self.run = np.repeat(np.arange(len(chunks)), chunk_sizes + 1)[self.end]

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp over all paths from the chunk start to each node, per column of piece ``weights``."""
        return self._sweep(
            weights, self.start, self.end, self.end - self._first_node[self.run]
        )

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp over all paths from each node to the chunk end, per column of piece ``weights``."""
        return self._sweep(
            weights, self.end, self.start, self.last_node[self.run] - self.start
        )

    def _sweep(
        self,
        weights: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        depth: np.ndarray,
    ) -> np.ndarray:
        totals = np.zeros((self.last_node[-1] + 1, weights.shape[1]))
        order = np.lexsort([target, depth.astype(np.int16)])
        for start, stop in pairwise(np.cumsum(np.bincount(depth))):
            edges = order[start:stop]
            nodes = target[edges]
            group_starts = np.flatnonzero(np.diff(nodes, prepend=-1))
            totals[nodes[group_starts]] = np.logaddexp.reduceat(
                totals[source[edges]] + weights[self.piece[edges]], group_starts
            )
        return totals


def _expected_piece_counts(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run the E-step of EM. At most one sum per piece and language is collected to the driver."""
    shared_model = share(words.sparkSession, model)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = shared_model.value
        piece_counts = np.zeros_like(local_model.log_probabilities)
        for batch in batches:
            for language in values_of(batch["lang"].unique()):
                group = batch.filter(pc.equal(batch["lang"], language))
                language_idx = local_model.languages.index(language)
                piece_counts[:, language_idx] += local_model.expected_uses(
                    language_idx, values_of(group["word"]), group["count"].to_numpy()
                )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    totals = (
        words.mapInArrow(compute_partial_counts, "cell long, uses double")
        .groupBy("cell")
        .agg(*sum_columns("uses"))
        .toArrow()
    )
    piece_counts = np.zeros_like(model.log_probabilities)
    # Distributed floating-point sums vary slightly between runs. Round them to keep the scores reproducible.
    piece_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy().round(3)
    return piece_counts


def _smooth_foreign_words(log_probs: np.ndarray) -> np.ndarray:
    """Mix in the mean likelihood across languages so that a short quote in another script cannot dominate a text."""
    foreign_log_probs = np.logaddexp.reduce(log_probs, axis=1, keepdims=True) + np.log(
        _FOREIGN_WORD_RATE / log_probs.shape[1]
    )
    return np.logaddexp(log_probs + np.log1p(-_FOREIGN_WORD_RATE), foreign_log_probs)


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=0))


def _extract_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened, dictionary-encoded words of all texts and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    )
    words = word_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_word).dictionary_encode(),
        word_lists.value_parent_indices().filter(is_word).to_numpy(),
    )


def _extract_word_lists(texts: pa.Array) -> pa.Array:
    words, text_indices = _extract_words(texts)
    offsets = pa.array(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, words.dictionary_decode())
