"""DuckDB reference queries for the RFM jobs, using their default arguments."""

from patronage.plans import common_sql as sql

_SEGMENT = """
    CASE WHEN left(rfm_code, 2) IN ('44', '43', '34') THEN 'best'
         WHEN left(rfm_code, 2) IN ('41', '42') THEN 'new'
         WHEN left(rfm_code, 2) IN ('31', '32') THEN 'at_risk' ELSE 'regular' END"""


def _features_query(
    until: str = "2022-08-15", stores: str = "store_cd = '0001'"
) -> str:
    return f"""
        SELECT cust_id, max(sale_date) AS last_date, (DATE '{until}' - last_date)::INTEGER AS r,
               count(DISTINCT sale_date) AS f, sum(amount)::BIGINT AS m
        FROM {sql.HAS_SNAPSHOT}
        WHERE {stores} AND channel_cd = '1'
          AND sale_date BETWEEN DATE '{until}' - INTERVAL 3 MONTH AND DATE '{until}'
        GROUP BY cust_id"""


def _scores_query(features_sql: str) -> str:
    """Build the RFM scoring subquery. Each score is 1 plus the number of thresholds met."""
    return f"""(
        SELECT *,
               1 + len([x FOR x IN [24, 47, 68] IF r <= x])::INTEGER AS r_score,
               1 + len([x FOR x IN [56, 37, 19] IF f >= x])::INTEGER AS f_score,
               1 + len([x FOR x IN [475240, 139000, 38200] IF m >= x])::INTEGER AS m_score,
               (100 * r_score + 10 * f_score + m_score)::VARCHAR AS rfm_code,
               {_SEGMENT} AS segment
        FROM ({features_sql}))"""


RFM_FEATURES = _features_query()

SCORED_CUSTOMERS = _scores_query(RFM_FEATURES)

RFM_RANK_CUTPOINTS = f"""
    WITH features AS ({RFM_FEATURES}),
    ladders AS (
        SELECT 'r' AS measure, list(DISTINCT r::BIGINT ORDER BY r::BIGINT) AS ladder FROM features
        UNION ALL
        SELECT 'f', list(DISTINCT f ORDER BY f DESC) FROM features)
    SELECT measure, mark, greatest((len(ladder) * mark + 50) // 100, 1)::INTEGER AS value_rank,
           ladder[value_rank] AS cut_value,
           {sql.nearest("100 * value_rank", "len(ladder)")}::INTEGER AS rank_pct
    FROM (SELECT *, unnest([0, 25, 50, 75, 100]) AS mark FROM ladders WHERE ladder IS NOT NULL)"""

RFM_FIXED_SCALE_CUTPOINTS = f"""
    WITH features AS ({RFM_FEATURES}),
    ranked AS (
        SELECT 'r' AS measure, r AS cut_value, dense_rank() OVER (ORDER BY r) AS place, 87 AS scale
        FROM features
        UNION
        SELECT 'f', f, dense_rank() OVER (ORDER BY f DESC), 73 FROM features)
    SELECT measure, rank_pct // 25 * 25 AS mark, place::INTEGER AS value_rank, cut_value, rank_pct
    FROM (SELECT *, {sql.nearest("100 * place", "scale")}::INTEGER AS rank_pct FROM ranked)
    WHERE rank_pct IN (1, 25, 51, 75, 100)"""

RFM_MONETARY_QUARTILES = f"""
    SELECT DISTINCT ON (tile) tile, m AS upper_bound
    FROM (SELECT m, (ntile(4) OVER (ORDER BY m DESC NULLS LAST))::INTEGER AS tile
          FROM ({RFM_FEATURES}))
    ORDER BY tile, m DESC NULLS LAST"""

RFM_CSV_SCORING = f"""
    SELECT cust_id, r_score, f_score, m_score, rfm_code, r_score + f_score + m_score AS rfm_score
    FROM {SCORED_CUSTOMERS}"""

RFM_DISTRIBUTION = f"""
    SELECT rfm_code, count(*) AS customers FROM {SCORED_CUSTOMERS}
    GROUP BY rfm_code ORDER BY rfm_code DESC"""

RFM_SEGMENTS = f"SELECT cust_id, rfm_code, segment FROM {SCORED_CUSTOMERS}"

RFM_CODE_MEMBERS = f"""
    SELECT cust_id FROM ({RFM_FEATURES}) WHERE r <= 24 AND f BETWEEN 19 AND 36 AND m >= 475240"""

RFM_SEGMENT_MIGRATION = f"""
    SELECT coalesce(earlier.segment, 'inactive') AS from_segment,
           coalesce(later.segment, 'inactive') AS to_segment, count(*) AS customers
    FROM {_scores_query(_features_query(until="2022-05-15"))} earlier
    FULL JOIN {SCORED_CUSTOMERS} later USING (cust_id)
    GROUP BY ALL"""


def _quartile_score(order_by: str) -> str:
    return f"(4 - 4 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INTEGER"


RFM_QUARTILE_SCORES = f"""
    SELECT *, concat(r_score, f_score, m_score) AS rfm_code
    FROM (SELECT *, {_quartile_score("r")} AS r_score, {_quartile_score("f DESC")} AS f_score,
                 {_quartile_score("m DESC")} AS m_score
          FROM (SELECT cust_id, r, f, coalesce(m, 0) AS m FROM ({_features_query(stores="true")})))"""

RFM_EXTRACT_STUDY = f"""
    WITH cuts AS (FROM ({RFM_RANK_CUTPOINTS}) WHERE mark IN (25, 50, 75)),
    tops AS (FROM ({RFM_MONETARY_QUARTILES}) WHERE tile > 1),
    coded AS (
        SELECT cust_id, r, f, m, concat(
            (SELECT 1 + count(*) FROM cuts WHERE measure = 'r' AND r <= cut_value),
            (SELECT 1 + count(*) FROM cuts WHERE measure = 'f' AND f >= cut_value),
            (SELECT 1 + count(*) FROM tops WHERE m >= upper_bound)) AS rfm_code
        FROM ({RFM_FEATURES}))
    SELECT *, {_SEGMENT} AS segment, count(*) OVER (PARTITION BY rfm_code) AS code_customers
    FROM coded"""
