"""Helpers for running Python functions on size-limited Arrow batches.

Spark's default batch size suits short rows. Byte-level text processing needs many times the input
size in memory, so these helpers lower the session's batch size unless it is already configured.
They also release unused Arrow memory after each batch, because NumPy cannot reuse it.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MAX_BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def _set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], output_schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing rows with ``output_schema``."""
    _set_default_batch_limit(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        for batch in func(batches):
            pa.default_memory_pool().release_unused()
            yield batch

    return df.mapInArrow(process_partition, output_schema)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a UDF with the given SQL return type."""
    _set_default_batch_limit(SparkSession.active())

    def process_batch(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(process_batch, return_type)


def make_scalar_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise function as an Arrow UDF with the given SQL return type."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_row_wise(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return make_arrow_udf(apply_row_wise, return_type)
