"""DuckDB reference queries for the drill-down jobs with their default arguments."""

from patronage.plans import common_sql as sql

COHORT_MEMBERS = f"""
    SELECT DISTINCT cust_id FROM {sql.with_cohort_columns(sql.TIERED_FASHION_LINES)}
    WHERE cohort = '202201'"""

REPEAT_BUYER_PROFILE = f"""
    SELECT cust_id, sex_cd, {sql.age_band("age_cd")} AS age_band,
           {sql.ranked_tier("grade_cd")} AS tier
    FROM customer_month
    WHERE ym = '202201'
      AND cust_id IN ({COHORT_MEMBERS} AND sale_date - first_date BETWEEN 90 AND 119)"""

REPEAT_BUYER_DEMOGRAPHICS = f"""
    SELECT age_band, sex_cd, tier, count(*) AS customers
    FROM ({REPEAT_BUYER_PROFILE}) WHERE sex_cd IN ('1', '2')
    GROUP BY ALL ORDER BY ALL"""

DEMOGRAPHIC_MARGINALS = f"""
    SELECT dimension, label, avg(customers) AS mean_cell, sum(customers)::BIGINT AS customers
    FROM (SELECT unnest(['age_band', 'sex_cd', 'tier']) AS dimension,
                 unnest([age_band, sex_cd, tier]) AS label, customers
          FROM ({REPEAT_BUYER_DEMOGRAPHICS}))
    GROUP BY ALL"""

COHORT_TIER_TRANSITION = f"""
    SELECT cust_id, {sql.ranked_tier("january.grade_cd")} AS tier,
           {sql.ranked_tier("december.grade_cd")} AS prior_tier
    FROM ({COHORT_MEMBERS})
    LEFT JOIN (FROM customer_month WHERE ym = '202201') january USING (cust_id)
    LEFT JOIN (FROM customer_month WHERE ym = '202112') december USING (cust_id)"""

_BOTH_YEARS = "('8.NON_EXCLL' NOT IN (tier, prior_tier))::INTEGER"

COHORT_TIER_CONTINUITY = f"""
    SELECT sum({_BOTH_YEARS})::BIGINT AS both_years, count(*) - both_years AS other_members
    FROM ({COHORT_TIER_TRANSITION})"""

COHORT_CONTINUITY_PROFILE = f"""
    SELECT cust_id, tier, prior_tier, {_BOTH_YEARS} AS both_years,
           max(sex_cd) AS sex_cd, max({sql.age_band("age_cd")}) AS age_band
    FROM ({COHORT_TIER_TRANSITION}) LEFT JOIN customer_month USING (cust_id)
    GROUP BY ALL"""

_DAILY_PROFILE = f"""
    SELECT cust_id, sale_date, max({sql.clean_sex("sex_cd")}) AS sex_cd,
           max({sql.age_band("age_cd")}) AS age_band, max({sql.tier("grade_cd")}) AS tier,
           sum(amount)::BIGINT AS spend, 1::BIGINT AS purchase_days"""

COHORT_DAILY_EXTRACT = f"""
    SELECT * FROM ({COHORT_MEMBERS})
    LEFT JOIN ({_DAILY_PROFILE} {sql.LUXURY_LINES} GROUP BY cust_id, sale_date) USING (cust_id)"""

LUXURY_COHORT_EXPORT = f"""
    {_DAILY_PROFILE}
    FROM {sql.with_cohort_columns(sql.LUXURY_LINES)} WHERE cohort = '202108'
    GROUP BY cust_id, sale_date"""

ENTRY_COHORT_DRILLDOWN = f"""
    SELECT cust_id, first_date AS entry_date, cohort, period_index,
           count(DISTINCT sale_date) AS purchase_days, coalesce(sum(amount), 0)::BIGINT AS spend,
           coalesce(sum(amount) FILTER ({sql.IS_LUXURY}), 0)::BIGINT AS entry_spend
    FROM {sql.with_cohort_columns(sql.CROSS_CATEGORY_LINES, sql.IS_LUXURY)}
    WHERE first_date IS NOT NULL GROUP BY ALL"""
