"""DuckDB reference queries for the streaming jobs' tables after all input has been processed."""

from patronage.plans import allowances_sql, campaigns_sql, cohorts_sql, rfm_sql
from patronage.plans import common_sql as sql

STREAM_CAMPAIGN_ATTRIBUTION = f"""
    SELECT t.* EXCLUDE (sent_yn, ym), r.sold_at, r.amount
    FROM campaign_target t JOIN campaign_response r ON {campaigns_sql.ATTRIBUTION_JOIN_CONDITION}
    WHERE t.arm IN ('T', 'C') AND t.store_cd <> '0000'"""

STREAM_CAMPAIGN_REACH = """
    SELECT store_cd, campaign_id, date_trunc('hour', detected_at) AS hour_start,
           count(*) FILTER (arm = 'T') AS t_detections, count(*) FILTER (arm = 'C') AS c_detections,
           count(*) FILTER (arm = 'T' AND sent_yn = 'Y') AS sent
    FROM (SELECT DISTINCT * FROM campaign_target)
    WHERE arm IN ('T', 'C') AND store_cd <> '0000'
      AND detected_at IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY ALL"""

STREAM_VISIT_SESSIONS = """
    WITH seen AS (
        SELECT *, detected_at - lag(detected_at) OVER visitor AS pause
        FROM campaign_target WHERE cust_id || store_cd IS NOT NULL AND detected_at IS NOT NULL
        WINDOW visitor AS (PARTITION BY cust_id, store_cd ORDER BY detected_at)),
    placed AS (
        SELECT *, max(detected_at) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY cust_id, store_cd ORDER BY detected_at) AS first_at
        FROM seen)
    SELECT cust_id, store_cd, first_at, max(detected_at) AS last_at, count(*) AS detections,
           count(*) FILTER (sent_yn = 'Y') AS messages
    FROM placed GROUP BY ALL"""

STREAM_ALLOWANCE_BALANCE = f"""
    WITH used AS (
        SELECT cust_id, year(txn_date)::INTEGER AS limit_year, count(*) AS moves,
               max(txn_date) AS last_date, sum(coalesce(limit_amt, 0))::BIGINT AS used_amt
        FROM (SELECT DISTINCT * FROM {allowances_sql.SIGNED_TRANSACTIONS})
        WHERE reason_cd = '00' AND cust_id IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL),
    granted AS (
        SELECT cust_id, year(start_date)::INTEGER AS limit_year,
               sum(coalesce(base_amt, 0) + coalesce(extra_amt, 0))::BIGINT AS total_amt
        FROM {allowances_sql.LIMITS} GROUP BY ALL)
    SELECT *, total_amt - used_amt AS remaining_amt
    FROM used LEFT JOIN granted USING (cust_id, limit_year)"""

STREAM_TIER_DAILY_SPEND = f"""
    SELECT sale_date, store_cd, {sql.tier("s.grade_cd")} AS tier, count(*) AS lines,
           sum(amount)::BIGINT AS spend
    FROM purchase_line JOIN customer_month s USING (cust_id, ym)
    WHERE biz_type_cd = '01' AND channel_cd = '1' GROUP BY ALL"""

STREAM_RFM_SCORES = f"SELECT cust_id, r, f, m, rfm_code FROM {rfm_sql.SCORED_CUSTOMERS}"

STREAM_COHORT_COUNTS = cohorts_sql.COHORT_COUNTS
