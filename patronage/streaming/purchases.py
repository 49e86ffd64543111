"""Live tables built from purchase lines.

``lines`` is a stream; ``snapshots`` and ``items`` are static. Each micro-batch is aggregated before
the snapshot join and reads the snapshot only for its own booking months.

Lines booked in a month that is missing from the snapshot are deferred. They are processed on the
first restart after that month is available, so load each snapshot month in full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.periods import DateRange, date_literal, to_year_month
from patronage.operators import customers
from patronage.operators.cohorts import (
    COHORT_CELL_KEYS,
    PERIOD_DAYS,
    explode_cohort_cells,
    purchase_dates,
)
from patronage.operators.rfm import (
    STANDARD_THRESHOLDS,
    WINDOW_MONTHS,
    Thresholds,
    rfm_scores,
)
from patronage.operators.scope import Scope, purchase_days, select_lines
from patronage.operators.snapshots import (
    filter_and_partition_by_customer,
    listed_months,
)
from patronage.operators.tiers import STORE_DAY_TIER, daily_tier_spend
from patronage.sources.partitioned import NUM_BUCKETS, PartitionedTable, hash_bucket
from patronage.sources.scratch import reused
from patronage.streaming.live_table import (
    LiveTable,
    make_sum_combiner,
    start_merge_stream,
)

_TIER_SPEND_SCHEMA = (
    "sale_date date, store_cd string, tier string, lines bigint, spend bigint"
)
_RFM_SCHEMA = (
    "cust_id string, dates array<date>, r int, f bigint, m bigint, rfm_code string"
)
_CUSTOMER_DATES_SCHEMA = "cust_id string, first_date date, dates array<date>"
_COHORT_COUNTS_SCHEMA = "cohort string, period_index int, customers bigint"
_STORE_HISTORY_SCHEMA = """
    cust_id string, store_cd string, first_date date, last_date date, cohort string, lines bigint,
    spend bigint
"""


def start_tier_spend_stream(
    lines: DataFrame,
    snapshots: DataFrame,
    items: DataFrame | None,
    scope: Scope,
    state_dir: str,
    every: str | None = None,
) -> LiveTable:
    """Maintain line counts and spend per day, store and tier."""
    partition_by = {"month": to_year_month("sale_date")}
    table = PartitionedTable(
        lines.sparkSession, f"{state_dir}/table", _TIER_SPEND_SCHEMA, partition_by
    )

    def merge_batch(
        batch_df: DataFrame, batch_snapshots: DataFrame, commit_id: str
    ) -> None:
        table.accumulate(
            daily_tier_spend(batch_df, batch_snapshots),
            commit_id,
            make_sum_combiner(STORE_DAY_TIER),
        )

    input_stream = _prepare_input_stream(lines, scope, items, "store_cd", "amount")
    return LiveTable(
        _start_snapshot_aligned_stream(
            input_stream, snapshots, merge_batch, state_dir, every
        ),
        table.read,
    )


def start_rfm_stream(
    lines: DataFrame,
    snapshots: DataFrame,
    items: DataFrame | None,
    scope: Scope,
    as_of: date,
    state_dir: str,
    every: str | None = None,
    months: int = WINDOW_MONTHS,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
    buckets: int = NUM_BUCKETS,
) -> LiveTable:
    """Maintain each customer's RFM metrics and code for the window ending on ``as_of``.

    Each row stores its distinct purchase dates, so a date seen in several batches is counted once.
    """
    table = _get_customer_bucketed_table(
        lines, f"{state_dir}/table", _RFM_SCHEMA, buckets
    )

    def aggregate_and_score(partials_df: DataFrame) -> DataFrame:
        merged_df = partials_df.groupBy("cust_id").agg(
            _collect_distinct_dates(), F.sum("m").alias("m")
        )
        recency = F.datediff(date_literal(as_of), F.array_max("dates"))
        features = merged_df.withColumns(
            {"r": recency, "f": F.size("dates").cast("long")}
        )
        return rfm_scores(features, thresholds).select(*features.columns, "rfm_code")

    def merge_batch(
        batch_df: DataFrame, batch_snapshots: DataFrame, commit_id: str
    ) -> None:
        daily_purchases = purchase_days(batch_df, batch_snapshots)
        partials_df = daily_purchases.withColumns(
            {"dates": F.array("sale_date"), "m": F.col("amount")}
        )
        table.accumulate(
            aggregate_and_score(partials_df), commit_id, aggregate_and_score
        )

    input_stream = _prepare_input_stream(
        lines, replace(scope, dates=DateRange.trailing(as_of, months)), items, "amount"
    )
    query = _start_snapshot_aligned_stream(
        input_stream, snapshots, merge_batch, state_dir, every
    )
    return LiveTable(query, lambda: table.read().drop("dates"))


def start_cohort_counts_stream(
    lines: DataFrame,
    snapshots: DataFrame,
    items: DataFrame | None,
    scope: Scope,
    state_dir: str,
    every: str | None = None,
    period_days: int = PERIOD_DAYS,
    buckets: int = NUM_BUCKETS,
) -> LiveTable:
    """Count customers per cohort and period, updating when late data changes a first purchase date.

    Counts are recomputed for customer buckets with new dates, then summed across all buckets. Both
    steps are idempotent, so a failure between them is safe.
    """
    spark = lines.sparkSession
    bucket = hash_bucket("cust_id", buckets).alias("bucket")
    dates_table = _get_customer_bucketed_table(
        lines, f"{state_dir}/customers", _CUSTOMER_DATES_SCHEMA, buckets
    )
    bucket_counts_table = PartitionedTable(
        spark,
        f"{state_dir}/shares",
        f"{_COHORT_COUNTS_SCHEMA}, bucket bigint",
        {"bucket": F.col("bucket")},
    )
    counts_table = PartitionedTable(
        spark, f"{state_dir}/table", _COHORT_COUNTS_SCHEMA, {"cells": F.lit("all")}
    )

    def merge_dates(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("cust_id").agg(
            F.min("first_date").alias("first_date"), _collect_distinct_dates()
        )

    def merge_batch(
        batch_df: DataFrame, batch_snapshots: DataFrame, commit_id: str
    ) -> None:
        with reused(
            purchase_dates(
                filter_and_partition_by_customer(batch_df.distinct(), batch_snapshots),
                F.col("enters"),
            )
        ) as new_dates:
            affected_partitions = dates_table.partitions_of(new_dates)
            dates_table.replace(
                merge_dates(
                    dates_table.read(affected_partitions).unionByName(new_dates)
                ),
                commit_id,
            )
        cells = explode_cohort_cells(dates_table.read(affected_partitions), period_days)
        bucket_counts_table.replace(
            cells.groupBy(bucket, *COHORT_CELL_KEYS).agg(
                F.count("*").alias("customers")
            )
        )
        counts_table.replace(
            make_sum_combiner(COHORT_CELL_KEYS)(
                bucket_counts_table.read().drop("bucket")
            )
        )

    input_stream = _prepare_input_stream(
        lines, scope, items, scope.enters().alias("enters")
    )
    return LiveTable(
        _start_snapshot_aligned_stream(
            input_stream, snapshots, merge_batch, state_dir, every
        ),
        counts_table.read,
    )


def get_store_history_table(
    lines: DataFrame, state_dir: str, buckets: int = NUM_BUCKETS
) -> PartitionedTable:
    """Return the table that :func:`start_store_history_stream` maintains in ``state_dir``."""
    return _get_customer_bucketed_table(
        lines, f"{state_dir}/table", _STORE_HISTORY_SCHEMA, buckets
    )


def start_store_history_stream(
    lines: DataFrame,
    snapshots: DataFrame,
    state_dir: str,
    every: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> LiveTable:
    """Maintain each customer's first and last purchase per store.

    A backlog is read and joined to the snapshot once. It is then merged one calendar year of
    ``load_date`` at a time, oldest first.
    """
    table = get_store_history_table(lines, state_dir, buckets)

    def pre_aggregate(batch_df: DataFrame) -> DataFrame:
        return customers.monthly_store_metrics(batch_df, by=["load_year"])

    def merge_batch(
        monthly_metrics: DataFrame, batch_snapshots: DataFrame, commit_id: str
    ) -> None:
        with reused(
            customers.store_history(
                monthly_metrics, batch_snapshots, by=["load_year"], summed=True
            )
        ) as updates_df:
            partitions_by_year = defaultdict(list)
            for year, bucket in table.partitions_of(updates_df, "load_year"):
                partitions_by_year[year].append((bucket,))
            for year in sorted(
                partitions_by_year, key=lambda year: (year is not None, year)
            ):
                year_df = updates_df.filter(F.col("load_year").eqNullSafe(year)).drop(
                    "load_year"
                )
                table.accumulate(
                    year_df,
                    f"{commit_id}-{year}",
                    customers.merge_store_history,
                    partitions_by_year[year],
                )

    year = F.year("load_date").alias("load_year")
    input_stream = lines.select(
        "cust_id", "ym", "sale_date", "store_cd", "amount", year
    )
    query = _start_snapshot_aligned_stream(
        input_stream,
        snapshots,
        merge_batch,
        state_dir,
        every,
        pre_aggregate,
        listed_months,
    )
    return LiveTable(query, table.read)


def _start_snapshot_aligned_stream(
    input_stream: DataFrame,
    snapshots: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame, str], None],
    state_dir: str,
    every: str | None,
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    list_months: Callable[[DataFrame], AbstractContextManager[DataFrame]] = nullcontext,
) -> StreamingQuery:
    """Call ``merge_fn`` with each batch of lines, the matching snapshot months and a commit ID.

    ``pre_aggregate`` may aggregate the lines within each ``ym`` before they are cached and merged.
    Deferred lines are stored unaggregated. ``list_months`` yields rows covering each ``ym`` in the
    snapshot, and its context stays open during ``merge_fn`` so that the two can share a scan.
    """
    ym = F.col("ym")
    schema = input_stream.withColumn("batch", F.lit("")).schema
    partition_by = {"ym": ym, "batch": F.col("batch")}
    deferred_table = PartitionedTable(
        input_stream.sparkSession, f"{state_dir}/held", schema, partition_by
    )

    def collect_months(df: DataFrame) -> set[str]:
        return {month for (month,) in df.select("ym").dropna().distinct().collect()}

    def filter_months(df: DataFrame, months: Collection[str]) -> DataFrame:
        return df.filter(ym.isin(sorted(months)))

    def get_release_id(month: str) -> str:
        return f"released-{month.encode().hex()}"

    pending_months = {
        month
        for month, _ in deferred_table.partitions()
        if not deferred_table.has(get_release_id(month))
    }
    for month in sorted(
        collect_months(filter_months(snapshots, pending_months))
        if pending_months
        else ()
    ):
        lines = deferred_table.read(deferred_table.partitions([month]))
        merge_fn(
            pre_aggregate(lines.drop("batch")),
            filter_months(snapshots, [month]),
            get_release_id(month),
        )
        deferred_table.replace(lines.limit(0), get_release_id(month))

    def merge_or_defer(batch_df: DataFrame, batch_id: int) -> None:
        commit_id = str(batch_id)
        with reused(pre_aggregate(batch_df)) as incoming_df:
            batch_months = collect_months(incoming_df)
            batch_snapshots = filter_months(snapshots, batch_months)
            with list_months(batch_snapshots) as snapshot_months_df:
                if missing_months := batch_months - collect_months(snapshot_months_df):
                    deferred_table.replace(
                        filter_months(batch_df, missing_months).withColumn(
                            "batch", F.lit(commit_id)
                        ),
                        commit_id,
                    )
                # Lines deferred by an earlier attempt at this batch are merged on release instead.
                ready_months = batch_months - {
                    month
                    for month, deferred_id in deferred_table.partitions(batch_months)
                    if deferred_id == commit_id
                }
                merge_fn(
                    filter_months(incoming_df, ready_months), batch_snapshots, commit_id
                )

    return start_merge_stream(input_stream, merge_or_defer, state_dir, every)


def _get_customer_bucketed_table(
    lines: DataFrame, path: str, schema: str, buckets: int
) -> PartitionedTable:
    partition_by = {"bucket": hash_bucket("cust_id", buckets)}
    return PartitionedTable(lines.sparkSession, path, schema, partition_by)


def _prepare_input_stream(
    lines: DataFrame, scope: Scope, items: DataFrame | None, *extra_cols: Column | str
) -> DataFrame:
    """Filter and project the stream, since neither is pushed down from inside ``foreachBatch``."""
    return select_lines(lines, scope, items).select(
        "cust_id", "ym", "sale_date", *extra_cols
    )


def _collect_distinct_dates() -> Column:
    return F.array_distinct(F.flatten(F.collect_list("dates"))).alias("dates")
