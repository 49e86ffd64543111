"""Partitioned Parquet tables updated by overwriting entire partitions.

This works like Spark's dynamic partition overwrite, except that replaced files are backed up and a
failure at any point is recoverable. Spark first writes the new partitions to a staging directory.
A single rename marks them as pending, and they are then moved into the table one at a time. An
interrupted commit is completed the next time the table is accessed. The layout is Hive-style
(``ym=202101``), so any tool can read the table.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.sources.files import BACKUP_DIR, HadoopPath
from patronage.sources.scratch import reused

Partition = tuple[str, ...]
"""Partition column values as strings. Nulls and empty strings both map to the empty string."""

NUM_BUCKETS = 16

_PENDING, _APPLIED = "_pending", "_applied"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Hash the ``key`` column into one of ``num_buckets`` buckets."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with a nullable version of ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).drop("id").to(schema.toNullable()).limit(0)


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType, by: str
) -> None:
    """Register the table at ``path`` in the catalog and sync its partitions."""
    location = HadoopPath(spark, path)
    location.make()

    def run_sql(statement: str) -> DataFrame:
        return spark.sql(statement, args={"name": name, "path": location.uri()})

    run_sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toNullable().toDDL()}) "
        f"USING parquet PARTITIONED BY (`{by}`) LOCATION :path"
    )
    metadata = json.loads(
        run_sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON").first()[0]
    )
    if HadoopPath(spark, metadata.get("location", "/")).uri() != location.uri():
        raise ValueError(
            f"the catalog already has a table {name} that is stored elsewhere"
        )
    run_sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS")


class PartitionedTable:
    """A Parquet table with ``schema`` at ``path``. ``by`` maps partition columns to expressions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        by: Mapping[str, Column],
    ) -> None:
        self._spark, self._by = spark, dict(by)
        self._empty = create_empty_df(spark, schema)
        self._stored_schema = self._empty.withColumns(self._by).schema
        self._root = HadoopPath(spark, path)
        self._moving = threading.Lock()
        for name in (_PENDING, _APPLIED):
            (self._root / name).make()

    def partitions(
        self, leading_values: Collection[str] | None = None
    ) -> list[Partition]:
        """List stored partitions, optionally those whose first value is in ``leading_values``."""
        self._move_in()
        return list(self._folders(self._root, leading_values))

    def partitions_of(self, df: DataFrame, *group_cols: str) -> list[tuple]:
        """Collect the distinct partition values of ``df``. This triggers a small Spark job.

        With ``group_cols``, partitions are listed per group, with the group values first.
        """
        partition_exprs = (
            F.coalesce(expr.cast("string"), F.lit("")) for expr in self._by.values()
        )
        return [
            tuple(row)
            for row in df.select(*group_cols, *partition_exprs).distinct().collect()
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read ``partitions`` (all by default). Overwriting any of them invalidates the result."""
        self._move_in()
        paths = [self._root.path]
        if partitions is not None:
            partition_paths = self._folders(
                self._root, {partition[0] for partition in partitions}
            )
            paths = [
                f"{self._root.path}/{partition_paths[p]}"
                for p in partition_paths.keys() & set(partitions)
            ]
        if not paths:
            return self._empty
        reader = self._spark.read.schema(self._stored_schema).option(
            "basePath", self._root.path
        )
        return (
            reader.parquet(*paths)
            .fillna("", list(self._by))
            .select(self._empty.columns)
        )

    def batches(self) -> list[str]:
        """List the IDs of the applied batches."""
        self._move_in()
        return (self._root / _APPLIED).names()

    def has(self, batch: int | str) -> bool:
        """Return whether ``batch`` has already been applied."""
        self._move_in()
        return self._root.has(f"{_APPLIED}/{batch}")

    def replace(
        self,
        df: DataFrame,
        batch: int | str | None = None,
        clearing: Iterable[Partition] = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``clearing``.

        This is a no-op if ``batch`` has already been applied.
        """
        if batch is None or not self.has(batch):
            self.commit(self.stage(df), batch, clearing)

    def accumulate(
        self,
        df: DataFrame,
        batch: int | str,
        merge_fn: Callable[[DataFrame], DataFrame],
        affected_partitions: Collection[Partition] | None = None,
    ) -> None:
        """Merge ``df`` into the table, reading and rewriting only the affected partitions.

        Idempotent per ``batch``. ``merge_fn`` reduces the union of existing and new rows to the rows
        to store. Unless ``affected_partitions`` is given, ``df`` is cached and scanned twice.
        """
        if self.has(batch):
            return
        if not self.partitions():
            self.replace(merge_fn(df), batch)
        elif affected_partitions is not None:
            self.replace(
                merge_fn(self.read(affected_partitions).unionByName(df)), batch
            )
        else:
            with reused(df):
                self.replace(
                    merge_fn(self.read(self.partitions_of(df)).unionByName(df)), batch
                )

    def stage(self, df: DataFrame, gather: bool = True) -> HadoopPath:
        """Write ``df`` to a staging directory and return its path.

        ``gather`` rebalances by the partition columns first; otherwise each task writes its own rows.
        """
        df = df.select(self._empty.columns).to(self._empty.schema).withColumns(self._by)
        staging_dir = self._root.staging()
        output_df = df.hint("rebalance", *self._by) if gather else df
        output_df.write.partitionBy(*self._by).parquet(staging_dir.path)
        return staging_dir

    def staged_partitions(self, staging_dir: HadoopPath) -> list[Partition]:
        """List the partitions written by :meth:`stage`."""
        return list(self._folders(staging_dir))

    def commit(
        self,
        staging_dir: HadoopPath,
        batch: int | str | None = None,
        clearing: Iterable[Partition] = (),
    ) -> None:
        """Move the staged partitions into the table and drop any others listed in ``clearing``."""
        self._move_in()
        clearing = set(clearing)
        partition_paths = self._folders(
            self._root, {partition[0] for partition in clearing}
        )
        for partition in partition_paths.keys() & clearing:
            (staging_dir / partition_paths[partition]).make()
        batch_id = uuid.uuid4().hex if batch is None else str(batch)
        staging_dir.rename(self._root / f"{_PENDING}/{batch_id}")
        self._move_in()

    def _move_in(self) -> None:
        with self._moving:
            for batch_id in (self._root / _PENDING).names():
                pending_dir = self._root / f"{_PENDING}/{batch_id}"
                for path in self._folders(pending_dir).values():
                    if self._root.has(path):
                        (self._root / path).rename(
                            self._root / f"{BACKUP_DIR}/{batch_id}/{path}"
                        )
                    if (pending_dir / path).names():
                        (pending_dir / path).rename(self._root / path)
                pending_dir.rename(self._root / f"{_APPLIED}/{batch_id}")

    def _folders(
        self, base_dir: HadoopPath, leading_values: Collection[str] | None = None
    ) -> dict[Partition, str]:
        """Map each partition under ``base_dir`` to its relative path."""
        partition_paths: dict[Partition, str] = {(): ""}
        for column in self._by:
            partition_paths = {
                (
                    *values,
                    unquote(name.partition("=")[2]).replace(
                        _HIVE_DEFAULT_PARTITION, ""
                    ),
                ): f"{path}{name}/"
                for values, path in partition_paths.items()
                for name in (base_dir / path).names()
                if name.startswith(f"{column}=")
            }
            partition_paths = {
                p: path
                for p, path in partition_paths.items()
                if leading_values is None or p[0] in leading_values
            }
        return partition_paths
