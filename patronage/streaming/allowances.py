"""Live allowance balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators import allowances
from patronage.operators.allowances import ORDINARY_SALE
from patronage.sources.partitioned import NUM_BUCKETS, PartitionedTable, hash_bucket
from patronage.streaming.live_table import LiveTable, start_deduplicated_merge_stream


def start_balances_stream(
    allowance_log: DataFrame,
    limits: DataFrame,
    coupon: str,
    state_dir: str,
    every: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> LiveTable:
    """Maintain each customer's yearly usage and balance from ordinary sales in ``allowance_log``.

    Redelivered rows are deduplicated. On startup, stored balances are also refreshed if their limit
    has changed, for example after a top-up.
    """
    yearly_limits = allowances.aggregate_yearly_limits(limits, coupon)

    def build_ledger(df: DataFrame) -> DataFrame:
        return allowances.build_allowance_ledger(df, coupon).select(
            "cust_id", "txn_date", "limit_amt"
        )

    def aggregate_usage(ledger: DataFrame) -> DataFrame:
        return allowances.aggregate_yearly_usage(ledger).withColumns(
            dict.fromkeys(["total_amt", "remaining_amt"], F.lit(0).cast("long"))
        )

    def compute_balances(partial_usage: DataFrame) -> DataFrame:
        # If the table is empty, the input is a single batch's usage and is already aggregated.
        usage = (
            allowances.merge_yearly_usage(partial_usage)
            if table.partitions()
            else partial_usage
        )
        return allowances.balances(
            usage.drop("total_amt", "remaining_amt"), yearly_limits
        )

    partition_by = {
        "limit_year": F.col("limit_year"),
        "bucket": hash_bucket("cust_id", buckets),
    }
    table = PartitionedTable(
        allowance_log.sparkSession,
        f"{state_dir}/table",
        aggregate_usage(build_ledger(allowance_log)).schema,
        partition_by,
    )
    if table.partitions():
        recomputed_df = allowances.balances(
            table.read().withColumnRenamed("total_amt", "stored"), yearly_limits
        )
        if stale_partitions := table.partitions_of(
            recomputed_df.filter(~F.equal_null("stored", "total_amt"))
        ):
            table.replace(compute_balances(table.read(stale_partitions)))

    def merge_batch(ledger: DataFrame, batch_id: int) -> None:
        table.accumulate(aggregate_usage(ledger), batch_id, compute_balances)

    ordinary_sales = allowance_log.filter(
        (F.col("coupon_no") == coupon) & (F.col("reason_cd") == ORDINARY_SALE)
    )
    return LiveTable(
        start_deduplicated_merge_stream(
            ordinary_sales, merge_batch, state_dir, every, build_ledger
        ),
        table.read,
    )
