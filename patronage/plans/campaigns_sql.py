"""DuckDB reference queries for the campaign jobs with their default arguments."""

from patronage.plans import common_sql as sql

ATTRIBUTION_JOIN_CONDITION = """
    t.cust_id = r.cust_id AND t.store_cd = r.store_cd AND t.campaign_id = r.campaign_id
    AND t.group_id = r.group_id AND t.arm = r.arm AND (t.arm = 'C' OR t.sent_yn = 'Y')
    AND r.amount > 0 AND r.sold_at > t.detected_at AND r.sold_at::DATE = t.detected_at::DATE"""

_TARGETS = """(
    FROM campaign_target
    WHERE arm IN ('T', 'C') AND ym IN ('202106', '202107') AND store_cd <> '0000'
      AND strftime(detected_at, '%Y%m') IN ('202106', '202107'))"""

CAMPAIGN_ATTRIBUTION = f"""
    SELECT t.* EXCLUDE (ym), r.sold_at, r.amount
    FROM {_TARGETS} t LEFT JOIN campaign_response r ON {ATTRIBUTION_JOIN_CONDITION}"""

CAMPAIGN_LAST_TOUCH = f"""
    SELECT * EXCLUDE (row_no),
           (epoch_us(sold_at) - epoch_us(detected_at)) // 1000000 AS wait_seconds
    FROM (SELECT r.*, max(t.detected_at) AS detected_at, count(DISTINCT t.detected_at) AS touches
          FROM (SELECT *, row_number() OVER () AS row_no FROM campaign_response) r
          JOIN {_TARGETS} t ON {ATTRIBUTION_JOIN_CONDITION}
          GROUP BY ALL)"""


def _customers(condition: str) -> str:
    return f"count(DISTINCT cust_id) FILTER ({condition})"


_T_REACHED = _customers("arm = 'T' AND sent_yn = 'Y'")
_T_BUYERS = _customers("arm = 'T' AND sold_at IS NOT NULL")
_C_BUYERS = _customers("arm = 'C' AND sold_at IS NOT NULL")
_T_TARGETS = _customers("arm = 'T'")
_C_TARGETS = _customers("arm = 'C'")

CAMPAIGN_DAILY_METRICS = f"""
    SELECT store_cd, detected_at::DATE AS detect_date, campaign_id, group_id,
           {_T_TARGETS} AS t_targets, {_T_REACHED} AS t_reached, {_T_BUYERS} AS t_buyers,
           (sum(amount) FILTER (arm = 'T'))::BIGINT AS t_revenue,
           {_C_TARGETS} AS c_targets, {_C_BUYERS} AS c_buyers,
           (sum(amount) FILTER (arm = 'C'))::BIGINT AS c_revenue
    FROM ({CAMPAIGN_ATTRIBUTION}) GROUP BY ALL"""

CAMPAIGN_RESPONSE_REPORT = f"""
    SELECT s.code_name AS store_name, c.start_date, c.end_date, detect_date, campaign_id,
           c.code_name AS campaign_name, group_id, g.code_name AS group_name,
           m.* EXCLUDE (store_cd, detect_date, campaign_id, group_id)
    FROM ({CAMPAIGN_DAILY_METRICS}) m
    JOIN code_book s ON s.kind = 'store' AND s.code = m.store_cd
    JOIN code_book c ON c.kind = 'campaign' AND c.code = campaign_id
    JOIN code_book g ON g.kind = 'campaign_group' AND g.code = campaign_id || '/' || group_id
    ORDER BY m.store_cd, detect_date, campaign_id, group_id"""

CAMPAIGN_RESPONSE_BY_TIER = f"""
    SELECT campaign_id, {sql.tier("grade_cd")} AS tier, arm, count(DISTINCT cust_id) AS targets,
           {_customers("sold_at IS NOT NULL")} AS buyers, sum(amount)::BIGINT AS revenue
    FROM (SELECT *, strftime(detected_at, '%Y%m') AS ym FROM ({CAMPAIGN_ATTRIBUTION}))
    JOIN customer_month USING (cust_id, ym)
    WHERE campaign_id IS NOT NULL GROUP BY ALL"""

CAMPAIGN_UPLIFT = f"""
    WITH counts AS (
        SELECT campaign_id, {_T_REACHED} AS t_reached, {_T_BUYERS} AS t_buyers,
               {_C_TARGETS} AS c_targets, {_C_BUYERS} AS c_buyers
        FROM ({CAMPAIGN_ATTRIBUTION}) WHERE campaign_id IS NOT NULL GROUP BY campaign_id),
    rates AS (
        SELECT *, t_buyers / nullif(t_reached, 0) AS t_rate,
               c_buyers / nullif(c_targets, 0) AS c_rate, t_rate - c_rate AS uplift,
               (t_buyers + c_buyers) / nullif(t_reached + c_targets, 0) AS p
        FROM counts)
    SELECT * EXCLUDE (p),
           uplift / nullif(
               sqrt(p * (1 - p) * (1 / nullif(t_reached, 0) + 1 / nullif(c_targets, 0))), 0)
               AS z_score
    FROM rates"""

CAMPAIGN_FATIGUE = f"""
    WITH days AS (
        SELECT t.cust_id, t.arm, detected_at::DATE AS day, count(sold_at) > 0 AS bought
        FROM campaign_target t LEFT JOIN campaign_response r ON {ATTRIBUTION_JOIN_CONDITION}
        WHERE t.cust_id IS NOT NULL AND (t.arm = 'C' OR t.arm = 'T' AND sent_yn = 'Y')
          AND t.store_cd <> '0000' AND ym IN ('202105', '202106', '202107')
        GROUP BY ALL),
    counted AS (
        SELECT *, (SELECT count(*) FROM days e WHERE e.cust_id = d.cust_id AND e.arm = d.arm
                   AND d.day - e.day BETWEEN 1 AND 14) AS recent_contacts
        FROM days d)
    SELECT arm, recent_contacts, count(*) AS contacts, count(*) FILTER (bought) AS conversions,
           conversions / contacts AS rate
    FROM counted WHERE day BETWEEN '2021-06-01' AND '2021-07-31' GROUP BY arm, recent_contacts"""

CAMPAIGN_ARM_AUDIT = f"""
    SELECT campaign_id, count(*) AS detections,
           count(*) FILTER (coalesce(arm, '') NOT IN ('T', 'C')) AS unknown_arm,
           {_T_TARGETS} AS t_customers, {_C_TARGETS} AS c_customers,
           t_customers + c_customers - {_customers("arm IN ('T', 'C')")} AS both_arms,
           {_customers("arm = 'C' AND sent_yn = 'Y'")} AS messaged_controls
    FROM campaign_target WHERE campaign_id IS NOT NULL GROUP BY campaign_id"""

CAMPAIGN_SPEND_EFFECT = f"""
    WITH customers AS (
        SELECT campaign_id, cust_id, any_value(arm) AS own_arm, min(detected_at)::DATE AS day
        FROM {_TARGETS} WHERE cust_id IS NOT NULL AND campaign_id IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT arm) = 1),
    arms AS (
        SELECT campaign_id, own_arm, count(*) AS n, sum(change) / n AS mean,
               var_samp(change) / n AS spread
        FROM (SELECT *, (SELECT coalesce(sum(if(sale_date < day, -amount, amount)), 0)
                         FROM purchase_line p
                         WHERE p.cust_id = c.cust_id AND sale_date - day BETWEEN -30 AND 29) change
              FROM customers c)
        GROUP BY campaign_id, own_arm)
    SELECT campaign_id, coalesce(t.n, 0) AS t_customers, coalesce(c.n, 0) AS c_customers,
           t.mean AS t_change, c.mean AS c_change, t.mean - c.mean AS effect,
           sqrt(t.spread + c.spread) AS std_error
    FROM (FROM arms WHERE own_arm = 'T') t FULL JOIN (FROM arms WHERE own_arm = 'C') c
    USING (campaign_id)"""
