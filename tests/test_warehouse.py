from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from patronage.plans import rfm
from patronage.sources.schemas import SCHEMAS
from patronage.sources.scratch import materialize, get_checkpoint_root
from patronage.sources.views import publish_view
from patronage.sources.warehouse import (
    SchemaError,
    Warehouse,
    qualify_table_names,
    read_table,
)
from tests.support import collect_multiset, make_df, line, rows


def test_job_returns_same_result_from_catalog_and_files(spark, small):
    spark.sql("CREATE DATABASE retail")
    for name in ("purchase_line", "customer_month"):
        df = Warehouse(spark, small).table(name)
        df.toDF(*map(str.upper, df.columns)).write.saveAsTable(f"retail.{name}")
    catalog_result_df = rfm.rfm_features(spark, qualify_table_names("retail"))
    assert collect_multiset(catalog_result_df) == collect_multiset(
        rfm.rfm_features(spark, small)
    )


def test_schema_validation_reports_all_missing_columns_and_type_mismatches(
    spark, tmp_path
):
    lines_df = make_df(spark, "purchase_line", line("a", "2022-01-05"))
    lines_df.drop("pos_no").withColumn("amount", F.lit(1.5)).write.parquet(
        f"{tmp_path}/lines"
    )
    with pytest.raises(
        SchemaError, match="pos_no is missing.*amount is double, not bigint"
    ):
        read_table(spark, f"{tmp_path}/lines", SCHEMAS["purchase_line"], verify=True)


def test_partition_columns_are_read_with_declared_types(spark, tmp_path):
    lines_df = make_df(spark, "purchase_line", line("a", "2022-01-05"))
    writer = lines_df.write.partitionBy("load_date", "ym", "store_cd")
    writer.parquet(f"{tmp_path}/purchase_line.parquet")
    assert rows(Warehouse(spark, tmp_path).table("purchase_line", verify=True)) == rows(
        lines_df
    )


def test_view_can_be_cached_and_read_by_name(spark):
    view_df = publish_view(make_df(spark, "n int", (1,)), "just_one", cache=True)
    assert spark.catalog.isCached("just_one")
    assert rows(read_table(spark, "just_one")) == rows(view_df) == [(1,)]
    spark.catalog.dropTempView("just_one")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(make_df(spark, "n int", (1,)), "example")
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert materialized_df.inputFiles() and all(
        file.startswith(checkpoint_uri) for file in materialized_df.inputFiles()
    )


def test_checkpoint_root_has_no_local_fallback_on_cluster():
    def make_stub_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_checkpoint_root(make_stub_session("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_stub_session("yarn"))
