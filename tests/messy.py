"""Generate a copy of a warehouse with synthetic data quality issues for testing.

Only the table constraints are preserved: primary keys and the few non-nullable columns.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from patronage.functions.periods import shift_month
from patronage.sources.schemas import SCHEMAS

_KEY_COLUMNS = {
    "customer_month": {"cust_id", "ym"},
    "customer_year_grade": {"cust_id", "select_year"},
    "store_item": {"store_cd", "item_cd"},
    "code_book": {"kind", "code"},
}
_NON_NULL_COLUMNS = {"purchase_line": {"sale_date", "ym", "load_date"}, **_KEY_COLUMNS}
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "0001 ",
    "y",
    "+02",
    "1.0",
    "\\N",
    'a,"b"\r\n',
    "한😀",
    "￿",
    "9" * 30,
]
_INVALID_MONTHS = ["202113", "2022", "202200"]


def write_dirty_copy(source_dir: str, target_dir: Path, seed: int) -> str:
    """Write a corrupted copy of the warehouse to ``target_dir`` and return its path."""
    rng = random.Random(seed)
    clean_tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet") for name in SCHEMAS
    }
    limits = clean_tables["allowance"].to_pylist()
    skewed_cust_id = next(
        row["cust_id"] for row in reversed(limits) if row["home_store_cd"] == "0001"
    )
    for name, table in clean_tables.items():
        records = table.to_pylist()
        if (
            name in ("purchase_line", "benefit_log", "allowance_log")
            or "campaign" in name
        ):
            for record in rng.sample(records, len(records) // 3):
                record["cust_id"] = skewed_cust_id
        for record in records:
            _corrupt_record(record, name, rng)
        if name == "customer_month":
            records += [
                {**records[0], "cust_id": skewed_cust_id, "ym": ym}
                for ym in _INVALID_MONTHS
            ]
        if name not in _KEY_COLUMNS:
            records += (
                rng.choices(records, k=len(records) // 10) + [rng.choice(records)] * 40
            )
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _corrupt_record(record: dict, table_name: str, rng: random.Random) -> None:
    if table_name == "purchase_line" and rng.random() < 0.05:
        shifted_months = [
            shift_month(record["ym"], offset) for offset in (-14, -1, 1, 2, 12, 13, 14)
        ]
        record["ym"] = rng.choice(shifted_months + _INVALID_MONTHS + [""])
        record["load_date"] += timedelta(days=rng.randrange(200))
    for column, value in record.items():
        if column in ("detected_at", "sold_at") and value and rng.random() < 0.3:
            record[column] = value + timedelta(microseconds=rng.randrange(10**6))
        if column in _NON_NULL_COLUMNS.get(table_name, ()) or rng.random() > 0.02:
            continue
        if isinstance(value, str) and (column == "kind" or rng.random() < 0.5):
            record[column] = rng.choice(_EDGE_CASE_STRINGS)
        else:
            record[column] = (
                -value if isinstance(value, int) and rng.random() < 0.5 else None
            )
