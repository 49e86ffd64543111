"""Register results as temporary views for SQL queries in the same session."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.sources.scratch import materialize_with_metric

log = logging.getLogger(__name__)


def publish_view(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Register ``df`` as a temporary view and return it.

    If ``cache`` is set, the rows are cached from the first read until the view is dropped or replaced.
    """
    df.createOrReplaceTempView(name)
    return df.cache() if cache else df


def publish_customer_list(customers: DataFrame, name: str) -> DataFrame:
    """Materialize a customer list and register it as a view, with its row count in ``NAME_count``.

    Materializing first keeps drill-down queries from rescanning the purchases. The row count is
    collected during the write and is also logged.
    """
    materialized_df, row_count = materialize_with_metric(customers, name, F.count("*"))
    log.info("%s: %d customers", name, row_count)
    publish_view(
        materialized_df.sparkSession.range(row_count, row_count + 1).toDF("customers"),
        f"{name}_count",
    )
    return publish_view(materialized_df, name)
