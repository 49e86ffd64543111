"""Test helpers to build small tables, run reference SQL, and compare results."""

import importlib
import importlib.util
import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from patronage.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_STRING_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def make_arrow_table(schema: str, records) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    Columns missing from a dict are null. Dates and timestamps may be ISO strings.
    """
    columns = [column.split() for column in schema.split(",")]

    def build_array(index, name, dtype):
        values = [
            row.get(name) if isinstance(row, dict) else row[index] for row in records
        ]
        parse = _STRING_PARSERS.get(dtype, str)
        return pa.array(
            [parse(v) if isinstance(v, str) else v for v in values], _ARROW_TYPES[dtype]
        )

    return pa.table(
        {
            name: build_array(index, name, dtype)
            for index, (name, dtype) in enumerate(columns)
        }
    )


def make_df(spark, schema: str, *records):
    """Create a DataFrame from ``records``; ``schema`` is a DDL string or a warehouse table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def warehouse(spark, **tables):
    """Build an in-memory source from the given rows, keyed by table name.

    If ``customer_month`` is omitted, add a default snapshot for each customer and purchase month.
    """
    if "customer_month" not in tables:
        snapshot_keys = {
            (row["cust_id"], row["ym"]) for row in tables.get("purchase_line", ())
        }
        tables["customer_month"] = [
            make_snapshot_row(*key) for key in snapshot_keys if key[0] is not None
        ]
    return {name: make_df(spark, name, *records) for name, records in tables.items()}


def line(cust_id, day, amount=100, **changes) -> dict:
    """Build an in-store purchase line for the flagship store, booked and loaded on time."""
    day = str(day)
    return {
        "cust_id": cust_id,
        "sale_date": day,
        "ym": day[:4] + day[5:7],
        "store_cd": "0001",
        "pos_no": "1",
        "receipt_no": "1",
        "item_cd": "item",
        "amount": amount,
        "channel_cd": "1",
        "biz_type_cd": "01",
        "load_date": day,
        **changes,
    }


def make_snapshot_row(cust_id, ym, grade_cd=None, **changes) -> dict:
    """Build a monthly snapshot row for a primary cardholder."""
    return {
        "cust_id": cust_id,
        "ym": ym,
        "grade_cd": grade_cd,
        "holder_cd": "1",
        **changes,
    }


_CAMPAIGN_DEFAULTS = {
    "cust_id": "a",
    "store_cd": "0001",
    "campaign_id": "c1",
    "group_id": "g1",
    "arm": "T",
}


def detection(moment: str, **changes) -> dict:
    """Build a detection row for customer ``a`` with a message sent.

    If ``moment`` contains only a time, the date defaults to 2021-06-01.
    """
    moment = moment if "-" in moment else f"2021-06-01 {moment}"
    return {
        **_CAMPAIGN_DEFAULTS,
        "detected_at": moment,
        "sent_yn": "Y",
        "ym": "202106",
        **changes,
    }


def response(moment: str, amount=50, **changes) -> dict:
    """Build a campaign purchase row with the same join keys as :func:`detection`."""
    moment = moment if "-" in moment else f"2021-06-01 {moment}"
    return {**_CAMPAIGN_DEFAULTS, "sold_at": moment, "amount": amount, **changes}


def append_file(folder: Path, table_name: str, table: pa.Table) -> None:
    """Append a Parquet file to a table's directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet")


def append_to_tables(folder: Path, **tables) -> None:
    """Append the given rows to each table as a new Parquet file."""
    for name, records in tables.items():
        append_file(folder, name, make_arrow_table(SCHEMAS[name], records))


def rows(df, *columns) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df, *columns) -> Counter:
    """Collect rows as a multiset for order-independent comparison with ``Counter([...])``."""
    return Counter(rows(df, *columns))


def sorted_rows(df, *columns) -> list[tuple]:
    """Collect rows and sort them in ascending order, nulls first."""
    return sorted(rows(df, *columns), key=_sort_key)


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view named after each table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
            path.stem
        )
    return connection


def get_reference_sql(job) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def assert_matches_sql(
    actual: pa.Table, sql: str, folder, ordered: bool = False
) -> None:
    """Assert that the schema and rows match the result of ``sql`` on the tables in ``folder``."""
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        list(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_same_value, actual_row, expected_row)
        )


@contextmanager
def settings(spark, changes: dict):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df) -> str:
    """Return the physical plan as text; after ``df`` is collected, this is the final plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> list:
    return [(v is not None, round(v, 8) if isinstance(v, float) else v) for v in row]


def _same_value(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12)
    return found == wanted
