"""DuckDB reference queries for the load jobs, using their default arguments."""

from patronage.plans import common_sql as sql
from patronage.plans.benefits_sql import BENEFIT_LEDGER

PURCHASE_MONTH_LOAD = """
    SELECT ym,
           CASE WHEN NOT regexp_full_match(coalesce(cust_id, ''), '[0-9]{13}') THEN 'bad_customer'
                WHEN p.amount IS NULL THEN 'no_amount'
                WHEN i.item_cd IS NULL THEN 'unknown_item'
                ELSE 'loaded' END AS status,
           count(*) AS lines, sum(p.amount)::BIGINT AS amount
    FROM purchase_line p LEFT JOIN store_item i USING (store_cd, item_cd) GROUP BY ALL"""

DISCOUNT_CSV_EXCHANGE = "SELECT * FROM discount_line"

FIRST_PURCHASE_UPSERT = f"""
    SELECT cust_id, store_cd, min(sale_date) AS first_date, max(sale_date) AS last_date,
           strftime(first_date, '%Y%m') AS cohort, count(*) AS lines, sum(amount)::BIGINT AS spend
    FROM {sql.HAS_SNAPSHOT} WHERE channel_cd = '1' AND store_cd IS NOT NULL
    GROUP BY cust_id, store_cd"""

TIER_HISTORY_MERGE = f"""
    WITH monthly AS (
        SELECT cust_id, ym, {sql.tier("grade_cd")} AS tier FROM customer_month
        WHERE regexp_full_match(ym, '[0-9]{{4}}(0[1-9]|1[0-2])')),
    runs AS (
        SELECT *, left(ym, 4)::INTEGER * 12 + right(ym, 2)::INTEGER
                  - row_number() OVER (PARTITION BY cust_id, tier ORDER BY ym) AS run
        FROM monthly)
    SELECT cust_id, min(ym) AS from_ym, max(ym) AS to_ym, tier, count(*)::INTEGER AS months,
           to_ym = (SELECT max(ym) FROM monthly) AS is_current
    FROM runs GROUP BY cust_id, tier, run"""

BENEFIT_LEDGER_BACKFILL = f"""
    SELECT ym, category, count(*) AS entries, count(DISTINCT cust_id) AS customers,
           sum(cost)::BIGINT AS cost
    FROM ({BENEFIT_LEDGER}) GROUP BY ym, category"""
