"""Read warehouse tables from Parquet files or from a catalog."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.sources.files import HadoopPath
from patronage.sources.schemas import SCHEMAS

Source = str | os.PathLike | Mapping[str, str | DataFrame]
"""A directory of ``NAME.parquet`` tables, or a map of names to paths, catalog names or DataFrames."""

MICRO_BATCH_BYTES = 64 * 2**30
# By default, a file stream ignores files over a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def validate_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise :class:`SchemaError` listing every expected column that is missing or mistyped."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table_name}: " + "; ".join(errors))


def read_table(
    spark: SparkSession,
    name_or_path: str,
    schema: str | None = None,
    verify: bool = False,
) -> DataFrame:
    """Read a catalog table by qualified or unqualified name, or a Parquet path.

    Catalog tables are always validated against ``schema``. Files are validated only if ``verify``
    is set, which triggers a Spark job to read a footer; otherwise missing columns are read as null.
    """
    if not _is_path(name_or_path):
        return _conform_to_schema(spark.table(name_or_path), schema, name_or_path)
    if schema is None:
        return spark.read.parquet(name_or_path)
    expected = StructType.fromDDL(schema)
    if verify:
        validate_schema(
            _stored_schema(spark, name_or_path, expected), expected, name_or_path
        )
    df = spark.read.schema(schema).parquet(name_or_path)
    # Spark moves partition columns to the end.
    return df if df.columns == expected.names else df.select(*expected.names)


def qualify_table_names(database: str) -> dict[str, str]:
    """Return a warehouse source that maps each table to its qualified name in ``database``."""
    return {name: f"{database}.{name}" for name in SCHEMAS}


class Warehouse:
    """Reads the tables of a loyalty warehouse using their declared schemas."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def table(
        self, name: str, kind: str | None = None, verify: bool = False
    ) -> DataFrame:
        """Read a table, optionally filtered to the record type ``kind``.

        A table's files are listed once, so all parts of a job see the same rows.
        """
        if verify or name not in self._opened:
            location = self._location(name)
            if isinstance(location, DataFrame):
                self._opened[name] = _conform_to_schema(location, SCHEMAS[name], name)
            else:
                self._opened[name] = read_table(
                    self.spark, location, SCHEMAS[name], verify
                )
        df = self._opened[name]
        return df if kind is None else df.filter(F.col("kind") == kind)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of incoming files.

        A backlog is processed in micro-batches capped by size, or by ``files_per_batch`` if given.
        """
        location = self._location(name)
        if isinstance(location, DataFrame):
            return _conform_to_schema(location, SCHEMAS[name], name)
        reader = self.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if files_per_batch is None:
            reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
        else:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if _is_path(location):
            return reader.schema(SCHEMAS[name]).parquet(
                _as_stream_path(self.spark, location)
            )
        return _conform_to_schema(reader.table(location), SCHEMAS[name], name)

    def _location(self, name: str) -> str | DataFrame:
        if isinstance(self._source, Mapping):
            return self._source[name]
        return f"{os.fspath(self._source).rstrip('/')}/{name}.parquet"


def _is_path(name_or_path: str) -> bool:
    return "/" in name_or_path or name_or_path.endswith(".parquet")


def _conform_to_schema(df: DataFrame, schema: str | None, table_name: str) -> DataFrame:
    if schema is None:
        return df
    expected = StructType.fromDDL(schema)
    validate_schema(df.schema, expected, table_name)
    return df.select(*expected.names)


def _stored_schema(spark: SparkSession, path: str, expected: StructType) -> StructType:
    """Return the on-disk schema. Partition columns have no stored type, so use the expected one."""
    partition_cols, current_dir = [], HadoopPath(spark, path)
    while partition_dir := next(
        (name for name in current_dir.names() if "=" in name), None
    ):
        partition_cols.append(partition_dir.partition("=")[0])
        current_dir /= partition_dir
    data_fields = [
        field
        for field in spark.read.parquet(path).schema
        if field.name not in partition_cols
    ]
    return StructType(
        data_fields + [field for field in expected if field.name in partition_cols]
    )


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or a glob."""
    parent, slash, name = path.rpartition("/")
    return f"{parent}{slash}{{{name}}}" if HadoopPath(spark, path).is_file() else path
