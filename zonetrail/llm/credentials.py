"""Secret detection using regex rules and formats learned from labelled credentials.

Rule matches and any caller-supplied credentials are used to train one probabilistic automaton per kind. Every other
token that could be an assigned value is a candidate. A candidate is classified as a secret if it is far more likely
under a learned format than under both the corpus background model and a random-character model. For example, a key
assigned to ``token`` once is enough to detect keys of the same format outside assignments.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    inline,
    least,
    length,
    lit,
    log2,
    pmod,
    shiftright,
    shiftrightunsigned,
    split,
    xxhash64,
)

from zonetrail.llm.automata import (
    END,
    Automaton,
    infer_automaton,
    build_bigram_automaton,
)
from zonetrail.llm.batches import share, sliced_udf, values_of
from zonetrail.llm.corpus import DOC_KEY, stratified_sample
from zonetrail.llm.spans import CANDIDATE, Rule, find_mentions, with_spans
from zonetrail.operators.rows import compute_once, skew_join, union_all
from zonetrail.sinks.scratch import materialize

EXAMPLES_PER_KIND = 1_000
CHARACTERS_PER_KIND = 256_000
MIN_BITS = 16.0

_MIN_VALUE_LENGTH = 8
_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
)
_ASSIGNED_VALUE_SQL = r"""regexp_replace(value, '^[^:=]*[:=] *["\']?', '')"""

RULES = (
    Rule(
        "assign",
        f"(?=[pstaPSTA]){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        f"length({_ASSIGNED_VALUE_SQL}) >= {_MIN_VALUE_LENGTH}",
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}", hint="AKIA"),
    Rule("hex", "[0-9a-f]{32,}"),
)

_TOKEN_CHARACTERS = r"A-Za-z0-9+/_\-"
# A dot or equals sign can be part of a key or a delimiter, so extract candidates for each interpretation.
_TOKEN_RULES = tuple(
    Rule(CANDIDATE, pattern, f"length(value) >= {_MIN_VALUE_LENGTH}", hint)
    for pattern, hint in (
        (
            f"(?<![{_TOKEN_CHARACTERS}])[{_TOKEN_CHARACTERS}]{{{_MIN_VALUE_LENGTH},}}+={{0,2}}",
            "",
        ),
        (
            f"(?<![{_TOKEN_CHARACTERS}])[{_TOKEN_CHARACTERS}]++(?:[.]++[{_TOKEN_CHARACTERS}]++)++={{0,2}}",
            ".",
        ),
        (
            f"(?<![{_TOKEN_CHARACTERS}.=])(?=[{_TOKEN_CHARACTERS}.]*+=)[{_TOKEN_CHARACTERS}.=]*[{_TOKEN_CHARACTERS}=]",
            "=",
        ),
    )
)
_CLASS_SIZES = {"[0-9]": 10, "[a-z]": 26, "[A-Z]": 26, "[+/_=-]": 5, "[.]": 1}
_BLOOM_FILTER_WORDS = 2**20


def find_secrets(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    examples_per_kind: int = EXAMPLES_PER_KIND,
    min_bits: float = MIN_BITS,
    characters_per_kind: int = CHARACTERS_PER_KIND,
) -> DataFrame:
    """Return ``docs`` with a ``spans`` column of detected secrets, which ``spans.redact`` can mask.

    Every match of ``RULES`` produces a span. Other tokens of at least 8 characters produce a span if a learned format
    outscores both baselines by ``min_bits``. ``labelled`` can supply additional credentials with ``value`` and ``kind``.
    Each format is trained on up to ``examples_per_kind`` distinct values of any length, capped at
    ``characters_per_kind`` in total. All tokens are scored both whole and split on dots and equals signs; only the
    outermost of nested matches is kept. No formats are learned without examples. Null and empty texts have no spans.

    Long texts are not truncated, and ties between formats are broken by name. Duplicate rows get the same spans, null
    ids are treated like any other id, an existing ``spans`` column is overwritten, and empty input gives empty output.
    """
    mentions = materialize(
        find_mentions(docs, [*RULES, *_TOKEN_RULES], context=0).drop("before", "after"),
        "mentions",
    )
    candidates = mentions.filter(col("kind") == CANDIDATE)
    examples = mentions.filter(col("kind") != CANDIDATE)
    examples = examples.selectExpr(
        "kind", f"if(kind = 'assign', {_ASSIGNED_VALUE_SQL}, value) AS value"
    )
    if labelled is not None:
        examples = union_all(examples, labelled.select("kind", "value"))
    formats = _learn_formats(
        _sample_training_examples(examples, examples_per_kind, characters_per_kind)
    )
    tokens = materialize(
        _match_best_formats(candidates.select("value").distinct(), formats), "tokens"
    )
    secrets = materialize(_find_likely_secrets(tokens, min_bits), "secrets")
    learned_spans = skew_join(
        _bloom_filter_candidates(candidates.drop("kind"), secrets), secrets, "value"
    )
    return with_spans(docs, mentions, _drop_nested_spans(learned_spans))


def _bloom_filter_candidates(candidates: DataFrame, secrets: DataFrame) -> DataFrame:
    """Prefilter candidates with a Bloom filter of secret values to avoid shuffling every long word in the join.

    All secrets pass, along with a few false positives. Each secret sets one bit. The filter has at most
    ``_BLOOM_FILTER_WORDS`` rows, so it can always be broadcast.
    """
    bit_index = pmod(xxhash64("value"), lit(64 * _BLOOM_FILTER_WORDS)).cast("int")
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bloom_filter = secrets.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    joined = candidates.withColumn("word", word_index).join(
        broadcast(bloom_filter), "word"
    )
    return joined.filter(col("bits").bitwiseAND(bit_mask) != 0).drop("word", "bits")


def _drop_nested_spans(spans: DataFrame) -> DataFrame:
    preceding_rows = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("start", desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("reach", F.max("end").over(preceding_rows))
        .filter("reach IS NULL OR end > reach")
        .drop("reach")
    )


def _sample_training_examples(
    examples: DataFrame, examples_per_kind: int, characters_per_kind: int
) -> DataFrame:
    """Sample examples up to each kind's character budget, truncating the last example to fit."""
    sample, _ = stratified_sample(
        examples.dropna().distinct(), "kind", examples_per_kind
    )
    # Weight by length so that one huge value does not exhaust the budget before the others are sampled.
    sort_key = shiftrightunsigned(xxhash64("value"), 11) / 2**53 * length("value")
    characters_used = F.sum(length("value")).over(
        Window.partitionBy("kind").orderBy(sort_key, "value")
    ) - length("value")
    within_budget = sample.withColumn(
        "room", characters_per_kind - characters_used
    ).filter("room > 0")
    return within_budget.selectExpr("kind", "left(value, int(room)) AS value")


def _learn_formats(sample: DataFrame) -> dict[str, Automaton]:
    by_kind = sample.groupBy("kind").agg(collect_list("value"))
    return {kind: infer_automaton(values) for kind, values in by_kind.collect()}


def _match_best_formats(
    tokens: DataFrame, formats: Mapping[str, Automaton]
) -> DataFrame:
    """Return each ``value`` with its most likely ``kind`` and code length in ``bits``, breaking ties by kind name."""
    shared_formats = share(tokens.sparkSession, formats)

    def find_best_format(token: str) -> tuple[float, str | None]:
        return min(
            ((model.bits(token), kind) for kind, model in shared_formats.value.items()),
            default=(math.inf, None),
        )

    def score_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            map(find_best_format, values_of(values)),
            pa.struct({"bits": pa.float64(), "kind": pa.string()}),
        )

    scored = tokens.withColumn(
        "best", sliced_udf(score_batch, "struct<bits: double, kind: string>")("value")
    )
    return scored.select("value", "best.*")


def _find_likely_secrets(tokens: DataFrame, min_bits: float) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for tokens whose format outscores both baselines by ``min_bits``."""
    alphabet_size = sum(
        col("value").rlike(pattern).cast("int") * size
        for pattern, size in _CLASS_SIZES.items()
    )
    random_bits = length("value") * log2(alphabet_size) + log2(math.e * length("value"))
    is_suspect = random_bits - col("bits") >= min_bits
    # Exclude suspected secrets from the background model, or a corpus full of leaked keys would make them look normal.
    background_model = _fit_background_model(tokens.filter(~is_suspect))
    background_bits = sliced_udf(
        lambda values: pa.array(
            map(background_model.bits, values_of(values)), pa.float64()
        ),
        "double",
    )
    margin = least(random_bits, background_bits("value")) - col("bits") - min_bits
    secrets = compute_once(tokens.filter(is_suspect), "margin", margin).filter(
        "margin >= 0"
    )
    return secrets.selectExpr(
        "value", "kind", "1 / (1 + pow(2, -margin)) AS confidence"
    )


def _fit_background_model(tokens: DataFrame) -> Automaton:
    """Fit a character bigram model on all tokens. The alphabet size bounds the rows collected to the driver."""
    characters = split("value", "")
    end_marker = array(lit(END))
    bigrams = arrays_zip(
        concat(end_marker, characters).alias("previous"),
        concat(characters, end_marker).alias("symbol"),
    )
    counts = tokens.select(inline(bigrams)).groupBy("previous", "symbol").count()
    return build_bigram_automaton(
        {(previous, symbol): count for previous, symbol, count in counts.collect()}
    )
