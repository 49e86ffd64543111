"""DuckDB reference queries for the cohort jobs with their default arguments."""

from patronage.plans import common_sql as sql


def _cohort_counts_query(lines_sql: str, entry: str = "true") -> str:
    return f"""
        SELECT cohort, period_index, count(DISTINCT cust_id) AS customers
        FROM {sql.with_cohort_columns(lines_sql, entry)} GROUP BY ALL"""


def _active_customer_count(period: int) -> str:
    return f"nullif(count(DISTINCT cust_id) FILTER (period_index = {period}), 0)"


def _retention_matrix_query(
    lines_sql: str, skipped: int, last_period: int, entry: str = "true"
) -> str:
    retention_exprs = [
        f"{_active_customer_count(k)} / cohort_size AS p{k}"
        for k in range(1, last_period + 1)
    ]
    return f"""
        SELECT cohort, count(DISTINCT cust_id) AS cohort_size, {", ".join(retention_exprs)}
        FROM {sql.with_cohort_columns(lines_sql, entry)}
        WHERE cohort IS NOT NULL
        GROUP BY cohort ORDER BY cohort OFFSET {skipped}"""


FIRST_PURCHASE = (
    f"SELECT cust_id, min(sale_date) AS first_date {sql.SINGLE_STORE_LINES} GROUP BY 1"
)

COHORT_ACTIVITY = f"""
    SELECT DISTINCT cust_id, sale_date, first_date, cohort, period_index
    FROM {sql.with_cohort_columns(sql.SINGLE_STORE_LINES)}"""

COHORT_COUNTS = _cohort_counts_query(sql.SINGLE_STORE_LINES)

COHORT_SIZES = f"""
    SELECT cohort, count(DISTINCT cust_id) AS cohort_size
    FROM {sql.with_cohort_columns(sql.TIERED_FASHION_LINES)} GROUP BY cohort"""

COHORT_COUNT_MATRIX = f"""
    SELECT cohort, {", ".join(f"{_active_customer_count(k)} AS n{k}" for k in range(19))}
    FROM {sql.with_cohort_columns(sql.LUXURY_LINES)} GROUP BY cohort"""

RETENTION_SINGLE_STORE = f"""
    WITH cells AS ({COHORT_COUNTS}),
    shown AS (
        SELECT cohort, customers AS cohort_size FROM cells WHERE period_index = 0
        ORDER BY cohort OFFSET 6)
    SELECT cohort, period_index, customers, cohort_size, customers / cohort_size AS retention
    FROM cells JOIN shown USING (cohort)
    ORDER BY cohort, period_index"""

RETENTION_HOME_GOODS = _retention_matrix_query(
    sql.HOME_GOODS_LINES, skipped=12, last_period=11
)

RETENTION_FOOD = _retention_matrix_query(sql.FOOD_LINES, skipped=12, last_period=11)

RETENTION_TIERED_FASHION = _retention_matrix_query(
    sql.TIERED_FASHION_LINES, skipped=12, last_period=12
)

CROSS_CATEGORY_COUNTS = _cohort_counts_query(
    sql.CROSS_CATEGORY_LINES, entry=sql.IS_LUXURY
)

RETENTION_CROSS_CATEGORY = _retention_matrix_query(
    sql.CROSS_CATEGORY_LINES, skipped=6, last_period=11, entry=sql.IS_LUXURY
)

_CATEGORIZED_LINES = f"""
    FROM {sql.HAS_SNAPSHOT_AND_ITEM}
    WHERE ym BETWEEN '202009' AND '202208' AND channel_cd = '1' AND field_cd IS NOT NULL"""

RETENTION_ALL_SCOPES = f"""
    WITH placed AS {sql.with_cohort_columns(_CATEGORIZED_LINES, by="store_cd, field_cd, cust_id")},
    sizes AS (
        SELECT store_cd, field_cd, cohort, count(DISTINCT cust_id) AS cohort_size
        FROM placed GROUP BY ALL)
    SELECT store_cd, field_cd, cohort, period_index, count(DISTINCT cust_id) AS customers,
           cohort_size, customers / cohort_size AS retention
    FROM placed JOIN sizes USING (store_cd, field_cd, cohort)
    GROUP BY store_cd, field_cd, cohort, period_index, cohort_size"""

_CHAIN_LINES = f"""
    FROM {sql.HAS_SNAPSHOT} WHERE ym BETWEEN '202007' AND '202206' AND channel_cd = '1'"""

COHORT_CUMULATIVE_SPEND = f"""
    WITH placed AS {sql.with_cohort_columns(_CHAIN_LINES)},
    grid AS (
        SELECT cohort, count(DISTINCT cust_id) AS cohort_size,
               unnest(range(max(period_index) + 1))::INTEGER AS period_index
        FROM placed GROUP BY cohort),
    spent AS (
        SELECT cohort, period_index, cohort_size, coalesce(sum(amount), 0)::BIGINT AS spend
        FROM grid LEFT JOIN placed USING (cohort, period_index) GROUP BY ALL)
    SELECT *, (sum(spend) OVER (PARTITION BY cohort ORDER BY period_index))::BIGINT
                  AS cumulative_spend,
           cumulative_spend / cohort_size AS per_customer
    FROM spent"""

SECOND_PURCHASE_CURVE = f"""
    WITH visits AS (
        SELECT DISTINCT store_cd, cust_id, sale_date {_CHAIN_LINES}
        AND store_cd IS NOT NULL AND sale_date <= '2022-06-30'),
    newcomers AS (
        SELECT store_cd, lead(sale_date) OVER own IS NOT NULL AS came_back,
               (lead(sale_date, 1, DATE '2022-06-30') OVER own - sale_date)::INTEGER AS waited
        FROM visits
        WINDOW own AS (PARTITION BY store_cd, cust_id ORDER BY sale_date)
        QUALIFY row_number() OVER own = 1 AND sale_date >= '2021-01-01'),
    steps AS (
        SELECT store_cd, day, count(*) AS waiting,
               count(*) FILTER (came_back AND waited = day) AS returned
        FROM (SELECT DISTINCT store_cd, waited AS day FROM newcomers WHERE came_back)
        JOIN newcomers USING (store_cd) WHERE waited >= day GROUP BY ALL)
    SELECT *, product(1 - returned / waiting) OVER curve AS still_away
    FROM steps WINDOW curve AS (PARTITION BY store_cd ORDER BY day)"""
