"""Scoring toxicity by the clauses that the grammar of ``hostility`` matches.

Labels teach two things: which further words and stems are insults, and how the weight of a text's matched clauses
turns into a probability. Scoring is map-only.
"""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    greatest,
    left,
    length,
    lit,
    log,
    posexplode,
    when,
)

from zonetrail.llm.batches import expand_texts, share, sliced_udf, values_of
from zonetrail.llm.corpus import bounded_sample, text_column
from zonetrail.llm.hostility import STEM_LENGTHS, TOKEN, Grammar
from zonetrail.operators.rows import compute_once, sums
from zonetrail.sinks.scratch import materialize_measured

DOCUMENTS_PER_LABEL = 5_000
MAX_TERMS = 20_000

# An insult is at least this many times as frequent in toxic texts as in others.
_MIN_LIFT = 15
# The log odds are a weighted sum of these. Without labels, one plain insult makes a text toxic and a denied one not.
_FEATURES = (
    "1d",
    "log1p(aggregate(clauses.weight, 0d, (total, weight) -> total + weight))",
    "log1p(n_tokens)",
)
_PRIOR_WEIGHTS = (-3.0, 6.0, 0.0)
_MATCHES = pa.struct(
    {
        "clauses": pa.list_(pa.struct({"words": pa.string(), "weight": pa.float64()})),
        "n": pa.int64(),
    }
)
_MATCHES_TYPE = "struct<clauses: array<struct<words: string, weight: double>>, n: long>"


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar and the ``weights`` that calibrate it. The defaults need no labels."""

    grammar: Grammar = field(default_factory=Grammar)
    weights: tuple[float, ...] = _PRIOR_WEIGHTS


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_label: int = DOCUMENTS_PER_LABEL,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Learn up to ``max_terms`` insults, and the weights, from up to ``documents_per_label`` whole texts of each label.

    ``labels`` has ``doc_id`` and ``toxic``. Rows whose label is not 0 or 1 or that name no document teach nothing, and
    a document with both labels counts for both. Unless both labels occur, the result is the default model.
    """
    labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    chosen, sizes = bounded_sample(labels, "toxic", documents_per_label)
    examples = (
        docs.select("doc_id", text_column())
        .join(broadcast(chosen), "doc_id")
        .select("toxic", "text")
    )
    examples, seen = materialize_measured(
        examples.distinct(),
        "examples",
        clean=expr("count_if(toxic = 0)"),
        toxic=expr("count_if(toxic = 1)"),
    )
    if not all(seen.values()):
        return ToxicityModel()
    grammar = _learn_insults(examples, max_terms)
    table = np.array(
        sorted(
            _with_clauses(examples, grammar).selectExpr("toxic", *_FEATURES).collect()
        )
    )
    intercept, *slopes = _calibrate(table[:, 1:], table[:, 0])
    # The sample holds the labels in other proportions than the corpus does.
    intercept += math.log(sizes[1] / sizes[0] * seen["clean"] / seen["toxic"])
    return ToxicityModel(grammar, (intercept, *slopes))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """``docs`` with their matched ``clauses`` (``words`` and ``weight``), ``n_tokens``, and a ``score`` from 0 to 1.

    Only the text is read, whole, so equal texts tie. A null text scores as an empty one, which has no clause. Given
    columns of the same names are replaced, and an empty table stays empty.
    """
    log_odds = " + ".join(
        f"{weight}d * {feature}" for weight, feature in zip(model.weights, _FEATURES)
    )
    return _with_clauses(docs, model.grammar).withColumn(
        "score", expr(f"1 / (1 + exp(-({log_odds})))")
    )


def _with_clauses(docs: DataFrame, grammar: Grammar) -> DataFrame:
    shared = share(docs.sparkSession, grammar)

    def match(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shared.value.match(text or "") for text in values_of(texts)], _MATCHES
        )

    matched = compute_once(
        docs, "clauses", sliced_udf(match, _MATCHES_TYPE)(text_column())
    )
    return matched.withColumns(
        {"clauses": col("clauses.clauses"), "n_tokens": col("clauses.n")}
    )


def _learn_insults(examples: DataFrame, max_terms: int) -> Grammar:
    """The words and stems that lean to toxic texts more than any of so many would by chance.

    A word counts once for each distinct pair of neighbours, so copies of one toxic text do not condemn its rare words.
    """
    uses = expand_texts(
        examples, ["toxic"], _words_in_context, "word string, context long"
    ).distinct()
    words, totals = materialize_measured(
        uses.groupBy("word").agg(
            expr("count_if(toxic = 1) AS toxic"), expr("count_if(toxic = 0) AS clean")
        ),
        "labelled-words",
        words=F.count("*"),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
    )
    if not all(totals.values()):
        return Grammar()
    share_toxic = totals["toxic"] / (totals["toxic"] + totals["clean"])
    stems = [
        when(length("word") >= size, left("word", lit(size))) for size in STEM_LENGTHS
    ]
    terms = (
        words.select(
            "toxic", "clean", posexplode(array("word", *stems)).alias("number", "term")
        )
        .dropna()
        .groupBy("term", expr("number > 0 AS is_stem"))
        .agg(*sums("toxic", "clean"), F.max("toxic").alias("commonest"))
    )
    toxic, clean = col("toxic"), col("clean")
    lift = toxic / share_toxic / ((clean + 0.5) / (1 - share_toxic))
    evidence = sum(
        count * log(greatest(count, lit(1)) / ((toxic + clean) * expected))
        for count, expected in ((toxic, share_toxic), (clean, 1 - share_toxic))
    )
    # A stem has to stand for a family of words, not for one.
    is_general = ~col("is_stem") | (3 * col("commonest") <= toxic)
    found = terms.filter(
        is_general
        & (lift >= _MIN_LIFT)
        & (evidence >= math.log(totals["words"] * len(STEM_LENGTHS)))
    )
    best = (
        found.orderBy(evidence.desc(), "term", "is_stem")
        .limit(max_terms)
        .select("term", "is_stem")
        .collect()
    )
    return Grammar(
        *(
            frozenset(term for term, is_stem in best if is_stem == wanted)
            for wanted in (False, True)
        )
    )


def _words_in_context(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    words = [
        token
        for token in TOKEN.findall(text.decode(errors="replace").lower())
        if token[0].isalpha()
    ]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, ["", *words, ""])), np.uint64
    ).view(np.int64)
    return np.array(words, object), (3 * hashes[:-2] + hashes[2:]) >> 32


def _calibrate(features: np.ndarray, outcomes: np.ndarray) -> list[float]:
    """Logistic regression by Newton's method, with a normal prior around the default weights."""
    prior = np.array(_PRIOR_WEIGHTS)

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - outcomes * log_odds)
            + np.sum((weights - prior) ** 2) / 2
        )

    weights = prior
    while True:
        chances = np.exp(-np.logaddexp(0, -features @ weights))
        curvature = features.T * (chances * (1 - chances)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            curvature, features.T @ (chances - outcomes) + weights - prior
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        if np.abs(step).max() < 1e-6:
            return weights.round(4).tolist()
        weights = weights - step
