"""Join facts to the monthly customer snapshot, which has one row per customer and month.

A fact is included only if its customer has a row for the same month; there is no forward fill.
The snapshot grows with the customer base, so it is joined like a second fact table.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.codes import as_column
from patronage.functions.periods import MonthRange, index_to_month, month_to_index
from patronage.sources.scratch import materialize_with_metric, reused

SNAPSHOT_KEYS = ["cust_id", "ym"]

# A bitmap page of five years, at one bit per month, fits in one bigint.
_MONTHS_PER_PAGE = 60


def materialize_and_prune_snapshots(
    facts: DataFrame, snapshots: DataFrame, extra_months: Iterable[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Materialize reduced ``facts`` and prune ``snapshots`` to their months plus ``extra_months``.

    Facts filtered by date may be booked in any month. Collecting those months during the write is
    much cheaper than shuffling every snapshot month, and avoids a second scan of the source.
    """
    materialized, months_json = materialize_with_metric(
        facts, "facts", F.to_json(F.collect_set("ym"))
    )
    return materialized, snapshots.filter(
        F.col("ym").isin(sorted({*json.loads(months_json), *extra_months}))
    )


def filter_by_months(df: DataFrame, months: MonthRange | None) -> DataFrame:
    """Return the rows booked in ``months``, or all rows if ``months`` is None."""
    return df if months is None else df.filter(months.contains("ym"))


def attach_snapshot(
    facts: DataFrame,
    snapshots: DataFrame,
    attributes: Sequence[Column | str] = (),
    month: Column | str = "ym",
) -> DataFrame:
    """Join the customer's ``attributes`` as of each fact's ``month``, which is output as ``ym``.

    Facts without a snapshot row are dropped. If facts are skewed by card, Spark can split the join.
    """
    facts_with_month = facts.withColumn("ym", as_column(month))
    return facts_with_month.join(
        snapshots.select(*SNAPSHOT_KEYS, *attributes), SNAPSHOT_KEYS
    )


def filter_and_partition_by_customer(
    summaries: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the rows with a snapshot row for their customer and ``ym``, partitioned by customer.

    Downstream per-customer operations then need no further shuffle. ``summaries`` must be bounded
    per customer, such as one row per day; use :func:`attach_snapshot` for raw lines.

    The snapshot is aggregated into month bitmaps, leaving about one row per customer to join.
    """
    # Compare pages in the filter; as a join key, the page would become a partitioning key too.
    snapshot_bitmap = F.when(
        F.col("_page") == F.col("_listed_page"), F.col("_listed_bits")
    )
    return (
        _with_month_bit(summaries.repartition("cust_id"))
        .join(_aggregate_month_bitmaps(snapshots), "cust_id")
        .filter(snapshot_bitmap.bitwiseAND(F.col("_bit")) != 0)
        .select(summaries.columns)
    )


@contextmanager
def listed_months(snapshots: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame of the distinct ``ym`` values in ``snapshots``, caching the month bitmaps.

    Within the block, :func:`filter_and_partition_by_customer` reuses the cached bitmaps for the
    same ``snapshots``, so they are scanned only once.
    """
    page = F.col("_listed_page")
    bit_position = F.col("_place")
    bit_positions = F.explode(F.sequence(F.lit(0), F.lit(_MONTHS_PER_PAGE - 1)))
    month = index_to_month(page.cast("int") * _MONTHS_PER_PAGE + bit_position)
    ym = (
        F.when(page.startswith("?"), F.substr(page, F.lit(2)))
        .otherwise(month)
        .alias("ym")
    )
    with reused(_aggregate_month_bitmaps(snapshots)) as bitmaps:
        pages = bitmaps.groupBy(page).agg(F.bit_or("_listed_bits").alias("_bits"))
        yield pages.withColumn("_place", bit_positions).filter(
            F.getbit("_bits", bit_position) == 1
        ).select(ym)


def _aggregate_month_bitmaps(snapshots: DataFrame) -> DataFrame:
    return (
        _with_month_bit(snapshots)
        .groupBy("cust_id", F.col("_page").alias("_listed_page"))
        .agg(F.bit_or("_bit").alias("_listed_bits"))
    )


def _with_month_bit(df: DataFrame) -> DataFrame:
    """Encode ``ym`` as a bitmap page and bit mask. Each invalid month string gets its own page."""
    month_index = F.col("_month")
    page = F.floor(month_index / _MONTHS_PER_PAGE).cast("string")
    bit_position = F.coalesce(month_index % _MONTHS_PER_PAGE, F.lit(0))
    return df.withColumn("_month", month_to_index("ym")).withColumns(
        {
            "_page": F.coalesce(page, F.concat(F.lit("?"), "ym")),
            "_bit": F.call_function("shiftleft", F.lit(1).cast("long"), bit_position),
        }
    )
