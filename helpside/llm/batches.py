"""Run vectorized code over texts in Spark tasks, processing each Arrow batch in small chunks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

# Intermediate arrays are about 30x the chunk size and should fit in the CPU cache.
CHUNK_BYTES = 1 << 19
BATCH_BYTES = 8 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit.

    A batch has several off-heap copies, in the JVM and in the Python worker, and both retain that
    memory after the task. A text that exceeds the limit is still delivered intact.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory to the OS so idle workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Return slices of ``texts`` of about ``CHUNK_BYTES`` each, without splitting any text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(byte_offsets // CHUNK_BYTES, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(texts)]))


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: pa.Schema
) -> DataFrame:
    """Map each chunk of ``df`` to the columns returned by ``func``. ``text`` must be non-null."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                yield pa.RecordBatch.from_pydict(func(batch[chunk]), schema)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, from_arrow_schema(schema))


def chunked_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of non-null texts and other columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in iter_chunks(columns[0])
        ]
        return pa.chunked_array(results, return_type).combine_chunks()

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_chunks, from_arrow_type(return_type))
