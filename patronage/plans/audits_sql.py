"""DuckDB reference queries for the audit jobs with their default arguments."""

from patronage.plans import common_sql as sql
from patronage.sources.schemas import SCHEMAS

_LINE_COLUMNS = [column.split() for column in SCHEMAS["purchase_line"].split(",")]

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
           count({name}) AS non_null, count(*) AS row_count FROM purchase_line"""
    for position, (name, data_type) in enumerate(_LINE_COLUMNS, 1)
)


def _unmatched_count_query(
    join_name: str, fact_table: str, lookup_table: str, join_keys: str
) -> str:
    return f"""
        SELECT '{join_name}' AS link, (SELECT count(*) FROM {fact_table}) AS checked,
               (SELECT count(*) FROM {fact_table} ANTI JOIN {lookup_table} USING ({join_keys})) AS unmatched"""


_BENEFITS = """(
    SELECT *, strftime(log_date, '%Y%m') AS ym FROM benefit_log WHERE kind <> 'lounge_order')"""
_DISCOUNTS = "(SELECT *, txn_date AS sale_date FROM discount_line)"
_RECEIPT_KEYS = "sale_date, store_cd, pos_no, receipt_no"
_TARGET_KEYS = "cust_id, store_cd, campaign_id, group_id, arm"

LOOKUP_LOSS_AUDIT = " UNION ALL ".join(
    [
        _unmatched_count_query(
            "purchase_snapshot", "purchase_line", "customer_month", "cust_id, ym"
        ),
        _unmatched_count_query(
            "purchase_item", "purchase_line", "store_item", "store_cd, item_cd"
        ),
        _unmatched_count_query(
            "benefit_snapshot", _BENEFITS, "customer_month", "cust_id, ym"
        ),
        _unmatched_count_query(
            "discount_receipt", _DISCOUNTS, "purchase_line", _RECEIPT_KEYS
        ),
        _unmatched_count_query(
            "response_target", "campaign_response", "campaign_target", _TARGET_KEYS
        ),
        _unmatched_count_query(
            "move_limit", "allowance_log", "allowance", "cust_id, coupon_no"
        ),
    ]
)

SHARED_RECEIPT_AUDIT = f"""
    SELECT shared.*, coalesce(sum(d.discount_amt), 0)::BIGINT AS discount_amt,
           (coalesce(sum(d.discount_amt), 0) * (customers - 1))::BIGINT AS excess_amt
    FROM (SELECT {_RECEIPT_KEYS}, count(DISTINCT cust_id) AS customers, count(*) AS lines
          FROM purchase_line WHERE store_cd || pos_no || receipt_no IS NOT NULL
          GROUP BY ALL HAVING customers > 1) shared
    LEFT JOIN {_DISCOUNTS} d USING ({_RECEIPT_KEYS})
    GROUP BY shared.sale_date, shared.store_cd, shared.pos_no, shared.receipt_no,
             customers, lines"""

SNAPSHOT_DRIFT_AUDIT = f"""
    SELECT ym, count(*) AS lines,
           count(*) FILTER ({sql.tier("p.grade_cd")} <> {sql.tier("s.grade_cd")}) AS tier_differs,
           count(*) FILTER ({sql.clean_sex("p.sex_cd")}
                            IS DISTINCT FROM {sql.clean_sex("s.sex_cd")}) AS sex_differs,
           count(*) FILTER ({sql.age_band("p.age_cd")} <> {sql.age_band("s.age_cd")}) AS age_differs
    FROM purchase_line p JOIN customer_month s USING (cust_id, ym) GROUP BY ym"""

LATE_BOOKING_AUDIT = """
    SELECT sale_ym, count(*) AS lines, count(*) FILTER (ym <> sale_ym) AS moved_lines,
           coalesce(sum(amount) FILTER (ym <> sale_ym), 0)::BIGINT AS moved_amount,
           list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS days_to_complete,
           max(delay) AS longest_delay
    FROM (SELECT ym, amount, strftime(sale_date, '%Y%m') AS sale_ym,
                 (load_date - sale_date)::INTEGER AS delay FROM purchase_line)
    GROUP BY sale_ym"""
