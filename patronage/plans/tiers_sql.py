"""DuckDB reference queries for the tier jobs, using their default arguments."""

from patronage.plans import common_sql as sql

_MEMBERS = f"""(
    SELECT cust_id, ym, {sql.tier("grade_cd")} AS tier FROM customer_month
    WHERE holder_cd = '1' AND {sql.tiered("grade_cd")})"""
_SALES = f"(FROM {sql.HAS_SNAPSHOT} WHERE biz_type_cd = '01' AND channel_cd = '1')"

TIER_POPULATIONS = f"""
    SELECT cust_id, if(ym = '202207', 'cur', 'prior') AS period, tier
    FROM {_MEMBERS} WHERE ym IN ('202207', '202106')"""

# One row per period for each buyer in the 26-month window. The cycle is in hundredths of a day.
_PERIOD_METRICS = f"""(
    SELECT cust_id, period, coalesce(sum(amount) FILTER (day IS NOT NULL), 0)::BIGINT AS spend,
           count(DISTINCT day) AS days,
           if(days >= 3, {sql.nearest("100 * (max(day) - min(day))", "days - 1")}, 0) AS cycle
    FROM (SELECT *, if((ym >= '202107') = (period = 'cur'), sale_date, NULL) AS day
          FROM (SELECT *, unnest(['cur', 'prior']) AS period FROM {_SALES}
                WHERE ym BETWEEN '202006' AND '202207'))
    GROUP BY cust_id, period)"""


def _pivot_periods(*metrics: str, periods: tuple[str, ...] = ("cur", "prior")) -> str:
    return ", ".join(
        f"max({metric}) FILTER (period = '{period}') AS {period}_{metric}"
        for metric in metrics
        for period in periods
    )


CUSTOMER_PERIOD_MEASURES = f"""
    SELECT cust_id, {_pivot_periods("spend", "days", "cycle")}
    FROM (SELECT * REPLACE (cycle / 100 AS cycle) FROM {_PERIOD_METRICS}) GROUP BY cust_id"""

TIER_SCORECARD = f"""
    WITH figures AS (
        SELECT tier, period, count(*) AS customers, count(*) FILTER (f.spend > 0) AS buyers,
               {sql.nearest("10000 * buyers", "customers")} / 100 AS buyer_pct,
               sum(f.spend)::BIGINT AS spend,
               ({sql.nearest("100 * sum(f.spend)", "buyers")} // 100)::BIGINT AS per_buyer,
               {sql.nearest("sum(f.cycle)", "count(f.cycle)")} / 100 AS cycle,
               {sql.nearest("100 * sum(f.days)", "count(f.days)")} / 100 AS days
        FROM ({TIER_POPULATIONS}) LEFT JOIN {_PERIOD_METRICS} f USING (cust_id, period)
        GROUP BY tier, period)
    SELECT * REPLACE (coalesce(cur_customers, 0) AS cur_customers,
                      coalesce(cur_buyers, 0) AS cur_buyers,
                      coalesce(prior_customers, 0) AS prior_customers,
                      coalesce(prior_buyers, 0) AS prior_buyers)
    FROM (SELECT tier, {_pivot_periods("customers", "buyers", "buyer_pct", periods=("cur",))},
                 {_pivot_periods("customers", "buyers", "buyer_pct", periods=("prior",))},
                 {_pivot_periods("spend", "per_buyer", "cycle", "days")}
          FROM figures GROUP BY tier)
    ORDER BY tier"""

TIER_ROLLING_SCORECARD = f"""
    SELECT ym, tier, count(*) AS customers, count(*) FILTER (paid > 0) AS buyers,
           coalesce(sum(paid), 0)::BIGINT AS spend, sum(days)::BIGINT AS purchase_days
    FROM (SELECT m.*, sum(amount) AS paid, count(DISTINCT sale_date) AS days
          FROM {_MEMBERS} m
          LEFT JOIN {_SALES} s ON s.cust_id = m.cust_id AND date_diff(
              'month', try_strptime(s.ym, '%Y%m'), try_strptime(m.ym, '%Y%m')) BETWEEN 0 AND 12
          WHERE try_strptime(m.ym, '%Y%m') BETWEEN '2021-06-01' AND '2023-04-01' GROUP BY ALL)
    GROUP BY ym, tier"""

OVERDUE_TIER_CUSTOMERS = f"""
    SELECT cust_id, tier, max(sale_date) AS last_date, count(DISTINCT sale_date) AS purchase_days,
           (last_date - min(sale_date)) / (purchase_days - 1) AS cycle,
           (DATE '2022-07-31' - last_date)::INTEGER AS days_away
    FROM {_MEMBERS} m JOIN {_SALES} s USING (cust_id)
    WHERE m.ym = '202207' AND s.ym BETWEEN '202107' AND '202207'
    GROUP BY cust_id, tier HAVING purchase_days >= 3 AND days_away > 2 * cycle"""

TIER_MIGRATION = f"""
    WITH moves AS (
        SELECT cust_id, left(ym, 4)::INTEGER + (ym LIKE '%12')::INTEGER AS grade_year,
               {sql.ranked_tier("max(grade_cd) FILTER (ym LIKE '%12')")} AS from_tier,
               {sql.ranked_tier("max(grade_cd) FILTER (ym LIKE '%01')")} AS to_tier
        FROM customer_month
        WHERE ym IN ('202012', '202101', '202112', '202201', '202212', '202301')
        GROUP BY cust_id, grade_year)
    SELECT *, customers / sum(customers) OVER (PARTITION BY grade_year, from_tier) AS share
    FROM (SELECT grade_year, from_tier, to_tier, count(*) AS customers FROM moves GROUP BY ALL)"""

TIER_MIX_PROJECTION = f"""
    WITH RECURSIVE
    placed AS (SELECT cust_id, ym, {sql.tier_rank("grade_cd")} AS place FROM customer_month),
    places AS (SELECT unnest(range(1, 9)) AS place),
    seen AS (
        SELECT d.place, j.place AS next_place,
               count(*) / sum(count(*)) OVER (PARTITION BY d.place) AS chance
        FROM placed d JOIN placed j USING (cust_id)
        WHERE d.ym = '202112' AND j.ym = '202201' GROUP BY d.place, j.place),
    chances AS (
        SELECT place, coalesce(next_place, place) AS next_place, coalesce(chance, 1) AS chance
        FROM places LEFT JOIN seen USING (place)),
    mix AS (
        SELECT 0 AS step, place::BIGINT AS place, count(*)::DOUBLE AS expected
        FROM placed WHERE ym = '202201' GROUP BY place
        UNION ALL
        SELECT step + 1, next_place, sum(expected * chance)
        FROM mix JOIN chances USING (place) WHERE step < 10 GROUP BY step, next_place)
    SELECT step, {sql.tier_label_for_rank("place")} AS tier, coalesce(expected, 0) AS customers
    FROM (SELECT place, unnest(range(11))::INTEGER AS step FROM places)
    LEFT JOIN mix USING (step, place)"""
