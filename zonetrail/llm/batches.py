"""Helpers for running NumPy and Arrow code in Spark tasks on text batches of a few megabytes."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**21
MEMO_ENTRIES = 400_000


def slice_by_size(sizes: pa.Array, target_size: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices whose ``sizes`` sum to roughly ``target_size``. Rows are never split."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes.fill_null(0).to_numpy()) // target_size))
        + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices based on the byte size of the ``text`` column."""
    return (
        batch[row_slice]
        for batch in filter(len, batches)
        for row_slice in slice_by_size(pc.binary_length(batch["text"]))
    )


def values_of(array: pa.Array) -> list:
    """Convert a string or binary array to a list, many times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and their start offsets, followed by the final end offset."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliced_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    size: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of its input, split by the ``size`` of the first argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in slice_by_size(size(columns[0]))
            ]
        )

    return arrow_udf(apply, return_type)


def flat_map_texts(
    rows: DataFrame,
    keep: Sequence[str],
    func: Callable[..., Sequence],
    output_ddl: str,
    *array_cols: str,
) -> DataFrame:
    """Flat-map ``func`` over the ``text`` column, copying the ``keep`` columns to each output row.

    ``func`` takes the text as UTF-8 bytes (empty if null) and the ``array_cols`` values as NumPy arrays. It returns
    one array for each column declared in ``output_ddl``.
    """
    keep = list(keep)
    schema = StructType([*rows.select(*keep).schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            results = list(
                map(func, *(values_of(batch[name]) for name in ("text", *array_cols)))
            )
            parent_indices = np.repeat(
                np.arange(len(batch)), [len(result[0]) for result in results]
            )
            output_arrays = [np.concatenate(column) for column in zip(*results)]
            yield pa.record_batch(
                [*(batch[name].take(parent_indices) for name in keep), *output_arrays],
                schema=arrow_schema,
            )

    text = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    return rows.select(*keep, text, *array_cols).mapInArrow(flat_map_batches, schema)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its code. Each worker reuses its copy, including caches, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class WordCache:
    """Memoize an expensive per-word function. The cache is cleared when full, which does not affect results."""

    def __init__(self, compute: Callable[[list[str]], Sequence]):
        self._compute = compute
        self._known = {}
        self._characters = 0

    def __call__(self, words: list[str]) -> list:
        if len(self._known) > MEMO_ENTRIES or self._characters > 20 * MEMO_ENTRIES:
            self._known, self._characters = {}, 0
        cache = self._known
        if misses := [word for word in words if word not in cache]:
            cache.update(zip(misses, self._compute(misses)))
            self._characters += sum(map(len, misses))
        return list(map(cache.__getitem__, words))


class _PickleByValue:
    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
