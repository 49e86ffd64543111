"""Helpers for running vectorized code on size-limited batches inside Spark tasks."""

from __future__ import annotations

import io
import re
import threading
import typing
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.llm.arrays import flatten_bytes
from patronage.sources.files import HadoopPath
from patronage.sources.scratch import create_scratch_dir

Columns = Sequence[pa.Array | np.ndarray | list]
"""The column arrays of an output batch, in schema order."""

SLICE_BYTES = 2**20

_SHIP_LOCK = threading.Lock()
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def clean_text(column: str = "text") -> Column:
    """Cast a column to string, filling nulls with empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def deterministic_rand(*columns: str) -> Column:
    """Hash ``columns`` to a pseudorandom value in [0, 1] that is stable across task retries."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def iter_slices(
    array: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 2**14
) -> Iterator[slice]:
    """Yield consecutive slices of ``array``, limited by ``max_bytes`` and ``max_rows``.

    An oversized value gets its own slice and is never split. Lists are sized by element count.
    """
    is_list = isinstance(array, (pa.ListArray, pa.LargeListArray))
    offsets = (
        array.offsets.to_numpy().astype(np.int64)
        if is_list
        else flatten_bytes(array)[1]
    )
    start = 0
    while start < len(array):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def add_batch_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    func_factory: Callable[[], Callable[..., Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns declared in ``schema`` using an Arrow UDF, without a shuffle.

    ``func_factory`` runs once per task and returns the function to apply to each slice of
    ``input_cols``. Slices are sized by the first input column. Other columns stay in the JVM.
    """
    spark_schema, arrow_schema = _prepare_task(df, schema)

    # Spark infers the UDF type from these hints and only recognizes the legacy typing aliases.
    def run(
        batches: typing.Iterator[typing.Tuple[pa.Array, ...]],
    ) -> typing.Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(arrays[0], slice_bytes):
                yield _to_record_batch(
                    func(*(array[row_slice] for array in arrays)), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so a filter on its output does not inline and re-evaluate it.
    batch_udf = F.arrow_udf(run, spark_schema).asNondeterministic()
    result_col = make_temp_column_name(df, "found")
    output_cols = {name: F.col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, batch_udf(*input_cols))
        .withColumns(output_cols)
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields columns matching ``schema``."""
    spark_schema, arrow_schema = _prepare_task(df, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in func(batches)
        ),
        spark_schema,
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as one table. The caller must ensure groups fit in memory."""
    spark_schema, arrow_schema = _prepare_task(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches(
            [_to_record_batch(func(group), arrow_schema)]
        ),
        spark_schema,
    )


def make_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a shared storage URI to a PyArrow filesystem and path for use inside a task."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return FileSystem.from_uri("/" + path.lstrip("/"))
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _prepare_task(df: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    spark = df.sparkSession
    with _SHIP_LOCK:
        if spark.sparkContext not in _SHIPPED_CONTEXTS:
            _ship_library(spark)
            _SHIPPED_CONTEXTS.add(spark.sparkContext)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _ship_library(spark: SparkSession) -> None:
    """Distribute the package source to the executors so it does not need to be installed there."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that the application has already submitted.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    scratch_dir = HadoopPath(spark, create_scratch_dir(spark, "sources"))
    scratch_dir.publish("patronage-sources.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile((scratch_dir / "patronage-sources.zip").uri())
