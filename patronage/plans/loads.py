"""Load jobs: idempotent, resumable table writes for downstream use."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.periods import DateRange, MonthRange
from patronage.operators import customers, tiers
from patronage.operators.audits import LOADED, with_load_status
from patronage.operators.benefits import STANDARD_RULES, BenefitRules
from patronage.operators.scope import IN_STORE
from patronage.operators.snapshots import filter_by_months
from patronage.plans.benefits import BENEFIT_YEAR, benefit_ledger
from patronage.sources.csv_files import export_csv
from patronage.sources.partitioned import NUM_BUCKETS, PartitionedTable, register_table
from patronage.sources.scratch import (
    materialize,
    reused,
    create_scratch_dir,
    resolve_state_dir,
)
from patronage.sources.warehouse import Source, Warehouse
from patronage.streaming import purchases
from patronage.streaming.live_table import LiveTable, start_merge_stream

_LEDGER = """
    cust_id string, tier string, benefit_date date, ym string, category string, cost bigint,
    note string
"""
# Backfill batches are named by end month. The final batch is open-ended, and its name sorts last.
_RUN, _FINAL = "through-", "the-end"


def purchase_month_load(
    spark: SparkSession,
    source: Source,
    *,
    months: MonthRange | None = None,
    table: str = "loaded_purchase_line",
    folder: str | None = None,
) -> DataFrame:
    """Validate raw purchase lines, load them into a catalog table by month, and return totals.

    Rejected lines are quarantined with their ``status``. In both the table and the quarantine, the
    load overwrites the partitions in ``months``, or by default every month present in the input.
    Without ``folder``, a scratch directory is used and the table name gets a unique suffix.
    """
    warehouse = Warehouse(spark, source)
    lines = filter_by_months(warehouse.table("purchase_line", verify=True), months)
    lines_with_status = with_load_status(
        lines, warehouse.table("store_item", verify=True)
    )
    if folder is None:
        folder = create_scratch_dir(spark, "purchase-load")
        table = f"{table}_{uuid.uuid4().hex}"

    route = F.when(F.col("status") == LOADED, "loaded").otherwise("quarantine")
    target = PartitionedTable(
        spark, folder, lines_with_status.schema, {"route": route, "ym": F.col("ym")}
    )
    # Input arrives roughly in time order, so each task writes few months even without a shuffle.
    staged = target.stage(lines_with_status, gather=False)
    staged_months = {ym for _, ym in target.staged_partitions(staged)}

    def should_overwrite(ym: str) -> bool:
        return (
            ym in staged_months if months is None else months.first <= ym <= months.last
        )

    target.commit(
        staged, clearing=[p for p in target.partitions() if should_overwrite(p[1])]
    )
    register_table(spark, table, f"{folder}/route=loaded", lines.schema, "ym")

    quarantined_df = target.read(target.partitions(["quarantine"]))
    stored_df = (
        spark.table(table)
        .withColumn("status", F.lit(LOADED))
        .unionByName(quarantined_df)
    )
    # ym is never null in the input, but Spark reads an empty partition value back as null.
    return (
        stored_df.fillna("", "ym")
        .groupBy("ym", "status")
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    )


def discount_csv_exchange(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Export the discount log as CSV for other tools, and read it back."""
    discounts = Warehouse(spark, source).table("discount_line")
    return export_csv(discounts, folder or create_scratch_dir(spark, "discount-export"))


def first_purchase_upsert(
    spark: SparkSession,
    source: Source,
    *,
    buckets: int = NUM_BUCKETS,
    folder: str | None = None,
) -> DataFrame:
    """Incrementally upsert each customer's first and last in-store purchase per store.

    A checkpoint tracks merged files, so only new files are read, regardless of the dates in them.
    A batch DataFrame source has no files to track and overwrites the entire table.
    """
    warehouse = Warehouse(spark, source)
    lines = warehouse.stream("purchase_line").filter(F.col("channel_cd") == IN_STORE)
    snapshots = warehouse.table("customer_month")
    folder = resolve_state_dir(
        spark, folder, "store-history", buckets=buckets, files=lines.isStreaming
    )
    if lines.isStreaming:
        return purchases.start_store_history_stream(
            lines, snapshots, folder, buckets=buckets
        ).settle()
    history = purchases.get_store_history_table(lines, folder, buckets)
    history.replace(
        customers.store_history(lines, snapshots), clearing=history.partitions()
    )
    return history.read()


def tier_history_merge(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Incrementally merge snapshots into each customer's runs of consecutive months in one tier.

    A checkpoint tracks merged files. New files are merged one calendar year at a time and may hold
    data for any month. Runs are partitioned by last month, so partitions too old to be extended are
    pruned. A batch DataFrame source has no files to track and overwrites the entire table.
    """
    monthly_tiers = tiers.monthly_tiers(
        Warehouse(spark, source).stream("customer_month")
    )
    folder = resolve_state_dir(
        spark, folder, "tier-history", files=monthly_tiers.isStreaming
    )
    month = F.col("first_month")
    partition_by = {"last_month": F.col("last_month")}
    history = PartitionedTable(
        spark, f"{folder}/table", monthly_tiers.schema, partition_by
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            min_month_by_year = batch_df.groupBy(F.floor(month / 12)).agg(F.min(month))
            for year, min_month in sorted(min_month_by_year.collect()):
                affected_partitions = [
                    p for p in history.partitions() if int(p[0]) >= min_month - 1
                ]
                runs = batch_df.filter(F.floor(month / 12) == year).unionByName(
                    history.read(affected_partitions)
                )
                history.replace(
                    tiers.merge_tier_runs(runs),
                    f"{batch_id}-{year}",
                    clearing=affected_partitions,
                )

    if monthly_tiers.isStreaming:
        LiveTable(
            start_merge_stream(monthly_tiers, merge_batch, folder, None), history.read
        ).settle()
    else:
        history.replace(
            tiers.merge_tier_runs(monthly_tiers), clearing=history.partitions()
        )
    latest_month = max(
        (int(last_month) for (last_month,) in history.partitions()), default=None
    )
    return tiers.describe_tier_runs(history.read(), latest_month)


def benefit_ledger_backfill(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = BENEFIT_YEAR,
    rules: BenefitRules = STANDARD_RULES,
    folder: str | None = None,
    months_per_run: int = 6,
    stop_after: str | None = None,
    rewrite: Sequence[str] = (),
) -> DataFrame:
    """Backfill the month-partitioned benefit ledger and return totals by month and category.

    The ledger is computed once and written in batches of ``months_per_run`` months. When rerun on
    the same ``folder``, the job skips completed months unless they are listed in ``rewrite``, and
    does not recompute the ledger if nothing is pending. ``stop_after`` stops the backfill after the
    given month.
    """
    folder = resolve_state_dir(
        spark, folder, "benefit-ledger", period=period, rules=rules
    )
    ym = F.col("ym")
    table = PartitionedTable(spark, folder, _LEDGER, {"ym": ym})
    completed_ends = [
        name.removeprefix(_RUN) for name in table.batches() if name.startswith(_RUN)
    ]
    high_water_mark = max(completed_ends, default=None)
    pending_ends = [
        end
        for end in _batch_end_months(period.months, months_per_run, stop_after)
        if end > (high_water_mark or "")
    ]
    if pending_ends or rewrite:
        ledger = benefit_ledger(
            spark, source, period=period, rules=rules, publish=False
        )
        ledger = materialize(ledger, "ledger")
        if rewrite:
            table.replace(
                ledger.filter(ym.isin(*rewrite)), clearing=[(m,) for m in rewrite]
            )
        for end in pending_ends:
            pending_df = (
                ledger
                if high_water_mark is None
                else ledger.filter(ym > high_water_mark)
            )
            table.replace(
                pending_df if end == _FINAL else pending_df.filter(ym <= end),
                _RUN + end,
            )
            high_water_mark = end

    return (
        table.read()
        .groupBy("ym", "category")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("cust_id").alias("customers"),
            F.sum("cost").alias("cost"),
        )
    )


def _batch_end_months(
    months: MonthRange, batch_size: int, stop_after: str | None
) -> list[str]:
    """Return the end month of each backfill batch.

    Without ``stop_after``, the final batch is open-ended, since a discount can be booked after the
    period.
    """
    final_end = stop_after or _FINAL
    return [
        *(
            end
            for end in list(months)[batch_size - 1 : -1 : batch_size]
            if end < final_end
        ),
        final_end,
    ]
