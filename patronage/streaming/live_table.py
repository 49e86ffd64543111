"""Start streaming queries that merge into stored tables.

Each micro-batch runs through the batch operators, which pre-aggregate before shuffling and can split
skewed keys, and then overwrites the affected table partitions. Spark's checkpoint tracks which files
have been processed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.sources.scratch import reused

MergeFn = Callable[[DataFrame, int], None]

# State is unbounded without watermarks, so store it on disk rather than on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs an extra lookup per new row.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_ADAPTIVE = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class LiveTable:
    """A running streaming ``query`` and a function that reads its current output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def settle(self) -> DataFrame:
        """Process all available input, stop the query, and return the table."""
        try:
            self.query.processAllAvailable()
        finally:
            self.query.stop()
        return self.read()


def make_sum_combiner(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a function that groups by ``keys`` and sums the other columns, which must be additive."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in df.columns if c not in keys)
        )

    return combine


def start_merge_stream(
    stream: DataFrame, merge_fn: MergeFn, state_dir: str, every: str | None
) -> StreamingQuery:
    """Call ``merge_fn`` with each micro-batch and its ID. A batch may be replayed after a restart.

    ``every`` is the trigger interval, such as ``"1 minute"``. If None, the query processes the
    available files and stops. The checkpoint is stored under ``state_dir``.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(merge_fn)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{state_dir}/checkpoint").start()


def start_deduplicated_merge_stream(
    stream: DataFrame,
    merge_fn: MergeFn,
    state_dir: str,
    every: str | None,
    project_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Like :func:`start_merge_stream`, but drop duplicate rows, however late they arrive.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas an aggregation combines
    duplicates map-side. A row is new if its earliest and latest batch timestamps are equal.

    Rows are compared on all columns. ``project_fn`` then reduces the new rows to what ``merge_fn``
    needs before they are cached.
    """
    flagged_stream = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
    )

    def merge_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        new_df = project_fn(batch_df.filter("_is_new").drop("_is_new"))
        with _inherit_aqe_conf(stream.sparkSession, batch_df.sparkSession), reused(
            new_df
        ):
            # Force evaluation so the state store advances, even if the batch was already committed.
            new_df.count()
            merge_fn(new_df, batch_id)

    with _use_state_store_defaults(stream.sparkSession):
        return start_merge_stream(flagged_stream, merge_new_rows, state_dir, every)


@contextmanager
def _inherit_aqe_conf(owner: SparkSession, streaming: SparkSession) -> Iterator[None]:
    """Temporarily apply the ``owner`` session's AQE setting to the ``streaming`` session.

    Spark disables AQE to keep state partitioning fixed, but a batch is already planned by the time
    it reaches ``foreachBatch``. Without AQE, every task writes a file to every table partition.
    """
    original_value = streaming.conf.get(_ADAPTIVE)
    streaming.conf.set(_ADAPTIVE, owner.conf.get(_ADAPTIVE))
    try:
        yield
    finally:
        streaming.conf.set(_ADAPTIVE, original_value)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them on startup."""
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
