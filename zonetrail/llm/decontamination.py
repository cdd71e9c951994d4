"""Finding benchmark items in training documents by winnowing. Built-in functions only.

Both sides keep the lowest hash of k words in each w consecutive ones as a fingerprint. Any k + w - 1 shared words
choose the same fingerprint at the same offset, so joining fingerprints misses no shared window (Schleimer, Wilkerson
and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003). Each hit is then extended in both
directions on the words themselves, which also rules out collisions.

A benchmark of up to ``MAX_BROADCAST_FINGERPRINTS`` is broadcast, and only the few words around each hit are shuffled.
A larger one is joined by a shuffle, and the hits are brought back to their texts. Items shorter than a window need a
finer winnowing, which is run only for the size classes that the benchmark has.

A stock phrase gives many items and many documents the same fingerprint. Hits on such a crowded fingerprint are
extended to whole windows before the join, so that a document meets only the items that it does share a window with.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    inline_outer,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    sort_array,
    translate,
)

from zonetrail.llm.corpus import (
    DOC_KEY,
    join_annotation_lists,
    with_doc_key,
    listed,
    merge_overlaps,
    text_column,
    exclude_documents,
)
from zonetrail.operators.rows import skew_join, union_all
from zonetrail.sinks.scratch import materialize, materialize_with_count

WINDOW_WORDS = 10
MAX_BROADCAST_FINGERPRINTS = 2_000_000
# A fingerprint that the items have in more places than this is crowded.
CROWDED_ABOVE = 8

# ASCII letters and digits, and all that is not ASCII.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_POSITION_MASK = 2**32 - 1
# Fingerprints of fewer words would hit nearly every text, so they are used only for items that are shorter still.
_SELECTIVE_WORDS = 4


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` with their ``n_words`` and ``leaks``: the disjoint spans of words that lie in windows of items.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window`` consecutive words of an item, or all of a shorter
    one. Words end at ASCII characters other than letters and digits, and only A to Z are lower-cased. A leak goes from
    word ``start`` to before word ``end`` and lists its distinct ``item_ids``; an item whose id is null leaks without
    being listed. Null and empty texts have no words, and items without words match nothing.

    Long texts count whole. Repeated documents get the same leaks, repeated items count once, and null ids count like
    any other. Given columns of the same names are replaced. No documents give no rows, and no items no leaks.
    """
    n_words = coalesce(regexp_count(text_column(), lit(_WORD_PATTERN)), lit(0)).cast(
        "long"
    )
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    leaks = merge_overlaps(_find_shared_spans(docs, benchmark, window), item_ids)
    return join_annotation_lists(docs.withColumn("n_words", n_words), leaks, "leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """The rows, unchanged, in which ``find_contamination`` finds no leak."""
    # Without their ids, the items that share a passage fold into one.
    spans = _find_shared_spans(
        docs, benchmark.select(lit(0).alias("item_id"), "text"), window
    )
    return exclude_documents(
        docs, materialize(spans.select(*DOC_KEY).distinct(), "leaking")
    )


def winnow(rows: DataFrame, guarantees: Sequence[int]) -> DataFrame:
    """``rows`` with the ``marks`` of their ``words``: each ``fingerprint`` with the word ``at`` which it starts.

    For each of the ``guarantees``, two lists that share so many consecutive words share a mark within them.
    """
    marks, helpers = [], []
    for guarantee in guarantees:
        k = max((guarantee + 1) // 2, min(guarantee, _SELECTIVE_WORDS))
        w = guarantee - k + 1
        hashes = f"hashes_{guarantee}"
        keys = f"keys_{guarantee}"
        rows = rows.withColumn(
            hashes,
            expr(_sliding_window_sql("words", k, f"xxhash64({guarantee}, {{}})")),
        )
        # The low half of a key is its place, so the least key is the leftmost of the lowest hashes.
        rows = rows.withColumn(
            keys,
            expr(f"transform({hashes}, (hash, at) -> hash & {~_POSITION_MASK} | at)"),
        )
        lowest = _sliding_window_sql(
            keys, w, f"int({'least' if w > 1 else ''}({{}}) & {_POSITION_MASK})"
        )
        mark = f"struct(at AS at, {hashes}[at] AS fingerprint)"
        marks.append(expr(f"transform(array_distinct({lowest}), at -> {mark})"))
        helpers += [hashes, keys]
    return rows.withColumn("marks", concat(*marks)).drop(*helpers)


def _find_shared_spans(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Overlapping spans of words that a ``DOC`` shares with an ``item_id``, each at least one window long."""
    anchors, count, guarantees = _build_item_anchors(benchmark, window)
    wanted = anchors.select("fingerprint").distinct()
    texts = with_doc_key(docs)
    marked = winnow(texts.select(*DOC_KEY, _extract_words()), guarantees)
    if count <= MAX_BROADCAST_FINGERPRINTS:
        hits = _explode_fingerprints(marked).join(
            broadcast(wanted), "fingerprint", "left_semi"
        )
    else:
        found = skew_join(
            _explode_fingerprints(marked.drop("words")),
            wanted,
            "fingerprint",
            how="left_semi",
        )
        sources = texts.join(
            materialize(listed(found, "marks"), "fingerprint-hits"), DOC_KEY
        )
        hits = _explode_fingerprints(
            sources.select(*DOC_KEY, "marks", _extract_words())
        )
    return (
        _with_items(materialize(_with_context(hits, window), "hit-contexts"), anchors)
        .withColumn("start", col("at") - _common_prefix_length("before", "item_before"))
        .withColumn("end", col("at") + _common_prefix_length("onward", "item_onward"))
        .filter("end - start >= needed")
        .select(*DOC_KEY, "start", "end", "item_id")
    )


def _with_items(places: DataFrame, anchors: DataFrame) -> DataFrame:
    """Each hit with the item contexts that it may extend into, of which at most ``CROWDED_ABOVE`` are in vain."""
    sizes = anchors.groupBy("fingerprint").agg(
        F.count("*").alias("uses"), collect_set("needed").alias("sizes")
    )
    crowded = sizes.filter(col("uses") > CROWDED_ABOVE).select(
        "fingerprint", explode("sizes").alias("size")
    )
    crowded, count = materialize_with_count(crowded, "crowded-fingerprints")
    keys = ["fingerprint"]
    if count:
        places, anchors = (
            skew_join(side, crowded, "fingerprint", how="left")
            for side in (places, anchors)
        )
        places, anchors = (
            _explode_windows(places),
            _explode_windows(
                anchors.filter("size IS NULL OR size = needed")
            ).distinct(),
        )
        keys.append("window_hash")
    return skew_join(
        places,
        anchors.withColumnsRenamed({"before": "item_before", "onward": "item_onward"}),
        *keys,
    )


def _explode_windows(contexts: DataFrame) -> DataFrame:
    """Narrow a context that has a ``size`` to each window of so many words around its mark. Others stay whole."""
    reaches = "if(size IS NULL, NULL, sequence(0, least(size(before), size - 1)))"
    narrowed = {
        "before": expr("if(size IS NULL, before, slice(before, 1, reach))"),
        "onward": expr("if(size IS NULL, onward, slice(onward, 1, size - reach))"),
    }
    return (
        contexts.withColumn("reach", explode_outer(expr(reaches)))
        .filter("size IS NULL OR reach + size(onward) >= size")
        .withColumns(narrowed)
        .withColumn(
            "window_hash", expr("if(size IS NULL, 0, xxhash64(reach, before, onward))")
        )
        .drop("size", "reach")
    )


def _build_item_anchors(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, int, list[int]]:
    """The distinct fingerprints of each item with their contexts, their number, and the guarantees that are in use."""
    items = benchmark.select("item_id", _extract_words()).withColumn(
        "needed", least(F.size("words"), lit(window))
    )
    guarantee = expr(
        f"if(needed = {window}, needed, shiftleft(1, length(bin(needed)) - 1))"
    )
    items = materialize(
        items.filter("size(words) > 0").withColumn("guarantee", guarantee), "items"
    )
    guarantees = sorted(
        size for (size,) in items.select("guarantee").distinct().collect()
    ) or [window]
    marked = union_all(
        *(winnow(items.filter(col("guarantee") == size), [size]) for size in guarantees)
    )
    anchors = (
        _with_context(_explode_fingerprints(marked), window)
        .drop("at", "guarantee")
        .distinct()
    )
    return *materialize_with_count(anchors, "item-fingerprints"), guarantees


def _explode_fingerprints(marked: DataFrame) -> DataFrame:
    """One row per mark. Within one generated stage these rows share their ``words``; they must go before a shuffle."""
    # An outer generator gets no inferred filter, which would compute the marks a second time.
    return marked.select("*", inline_outer("marks")).drop("marks")


def _with_context(marks: DataFrame, window: int) -> DataFrame:
    """Trade all ``words`` for those ``before`` a mark, nearest first, and ``onward`` from it within a window."""
    reach = least("at", lit(window // 2))
    before = F.slice("words", col("at") + 1 - reach, reach)
    onward = F.slice("words", col("at") + 1, window)
    return marks.withColumns({"before": reverse(before), "onward": onward}).drop(
        "words"
    )


def _extract_words() -> Column:
    lowered = translate(text_column(), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0).alias("words")


def _sliding_window_sql(values: str, size: int, summary: str) -> str:
    """SQL for the ``summary``, a template for a list of arguments, of each ``size`` consecutive ``values``."""
    members = ", ".join(
        ["head", *(f"{values}[i + {offset}]" for offset in range(1, size))]
    )
    heads = f"slice({values}, 1, greatest(size({values}) - {size - 1}, 0))"
    return f"transform({heads}, (head, i) -> {summary.format(members)})"


def _common_prefix_length(first: str, second: str) -> Column:
    return expr(
        f"int(array_position(zip_with({first}, {second}, (a, b) -> a <=> b) || array(false), false)) - 1"
    )
