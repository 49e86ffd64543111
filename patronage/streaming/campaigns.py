"""Live campaign tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.campaigns import (
    REACH_KEYS,
    is_attributable,
    detections,
    hourly_reach,
    filter_experiment_targets,
    match_detections_to_purchases,
    get_attributable_purchases,
)
from patronage.operators.visits import (
    VISIT_GAP_MINUTES,
    VISITOR_KEYS,
    merge_visits,
    build_partial_visits,
)
from patronage.sources.partitioned import NUM_BUCKETS, PartitionedTable, hash_bucket
from patronage.sources.scratch import reused
from patronage.streaming.live_table import (
    LiveTable,
    make_sum_combiner,
    start_merge_stream,
    start_deduplicated_merge_stream,
)


def start_attribution_stream(
    targets: DataFrame, responses: DataFrame, state_dir: str, every: str | None = None
) -> LiveTable:
    """Append each matching detection-purchase pair once both have arrived, in either order.

    A stream-stream join would have unbounded state and could not split skewed keys. Instead, past
    events are stored partitioned by day, and each batch reads only the days it contains.
    """
    attributable_detections = detections(
        filter_experiment_targets(targets).filter(is_attributable())
    ).dropna(subset="detected_at")
    events = attributable_detections.unionByName(
        get_attributable_purchases(responses), allowMissingColumns=True
    )

    def match_events(detections_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
        return match_detections_to_purchases(detections_df, purchases_df).drop(
            "sent_yn"
        )

    def with_batch_id(df: DataFrame, batch_id: int = 0) -> DataFrame:
        return df.withColumn("batch", F.lit(batch_id).cast("long"))

    spark = events.sparkSession
    partition_by_batch = {"batch": F.col("batch")}
    partition_by_day = {"day": F.unix_date("detect_date"), **partition_by_batch}
    events_table = PartitionedTable(
        spark, f"{state_dir}/events", with_batch_id(events).schema, partition_by_day
    )
    schema = with_batch_id(match_events(events, events)).schema
    matches_table = PartitionedTable(
        spark, f"{state_dir}/table", schema, partition_by_batch
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(with_batch_id(batch_df, batch_id)) as new_events:
            past_events = events_table.read(
                events_table.partitions(
                    {day for day, _ in events_table.partitions_of(new_events)}
                )
            )
            # Write the matches first, so that after a failure between the two writes the retry
            # does not find this batch among the past events.
            new_matches = match_events(
                new_events, past_events.unionByName(new_events)
            ).unionByName(match_events(past_events, new_events))
            matches_table.replace(with_batch_id(new_matches, batch_id), batch_id)
            events_table.replace(new_events, batch_id)

    return LiveTable(
        start_merge_stream(events, merge_batch, state_dir, every),
        lambda: matches_table.read().drop("batch"),
    )


def start_reach_stream(
    targets: DataFrame, state_dir: str, every: str | None = None
) -> LiveTable:
    """Count hourly detections and sent messages per store and campaign, ignoring duplicate rows."""
    schema = hourly_reach(targets).schema
    partition_by = {"month": _month(F.col("hour_start"))}
    table = PartitionedTable(
        targets.sparkSession, f"{state_dir}/table", schema, partition_by
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.accumulate(
            hourly_reach(batch_df), batch_id, make_sum_combiner(REACH_KEYS)
        )

    query = start_deduplicated_merge_stream(
        filter_experiment_targets(targets), merge_batch, state_dir, every
    )
    return LiveTable(query, table.read)


def start_visits_stream(
    targets: DataFrame,
    state_dir: str,
    every: str | None = None,
    gap_minutes: int = VISIT_GAP_MINUTES,
    buckets: int = NUM_BUCKETS,
) -> LiveTable:
    """Sessionize detections into store visits. A late detection can extend a visit or merge two.

    Visits are partitioned by customer bucket and end month. Each batch prunes the buckets it does
    not affect and the months whose visits ended too early to merge with it.
    """
    partition_by = {
        "bucket": hash_bucket("cust_id", buckets),
        "month": _month(F.col("last_at")),
    }
    schema = build_partial_visits(targets).schema
    table = PartitionedTable(
        targets.sparkSession, f"{state_dir}/table", schema, partition_by
    )
    earliest_end = F.col("first_at") - F.make_dt_interval(mins=F.lit(gap_minutes))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(build_partial_visits(batch_df, gap_minutes)) as new_visits:
            min_months_df = new_visits.groupBy(
                partition_by["bucket"].cast("string")
            ).agg(_month(F.min(earliest_end)))
            min_month_by_bucket = dict(min_months_df.collect())
            affected_partitions = [
                (bucket, month)
                for bucket, month in table.partitions(min_month_by_bucket)
                if int(month) >= min_month_by_bucket[bucket]
            ]
            merged_visits = merge_visits(
                table.read(affected_partitions).unionByName(new_visits), gap_minutes
            )
            table.replace(merged_visits, batch_id, clearing=affected_partitions)

    input_stream = targets.select(*VISITOR_KEYS, "detected_at", "sent_yn")
    return LiveTable(
        start_merge_stream(input_stream, merge_batch, state_dir, every), table.read
    )


def _month(timestamp: Column) -> Column:
    return F.year(timestamp) * 100 + F.month(timestamp)
