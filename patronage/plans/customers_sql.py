"""DuckDB reference queries for the customer jobs with their default arguments."""

from patronage.plans import common_sql as sql

CUSTOMER_ATTRIBUTES = f"""
    SELECT cust_id, ym, {sql.tier("grade_cd")} AS tier,
           {sql.ranked_tier("grade_cd")} AS ranked_tier,
           {sql.tiered("grade_cd")} AS is_tiered, {sql.clean_sex("sex_cd")} AS sex_cd,
           {sql.age_band("age_cd")} AS age_band
    FROM customer_month"""

SCOPED_SALES = f"SELECT purchase_line.* {sql.TIERED_FASHION_LINES}"

CUSTOMER_YEAR_SUMMARY = f"""
    WITH sold AS (FROM purchase_line WHERE year(sale_date) = 2021)
    SELECT cust_id, {sql.tier("grade_cd")} AS tier,
           (SELECT coalesce(sum(amount), 0)::BIGINT FROM sold WHERE cust_id = c.cust_id) AS spend,
           (SELECT count(DISTINCT sale_date) FROM sold WHERE cust_id = c.cust_id) AS purchase_days,
           (SELECT store_cd FROM sold WHERE cust_id = c.cust_id AND store_cd IS NOT NULL
            GROUP BY store_cd
            ORDER BY coalesce(sum(amount), 0) DESC, store_cd LIMIT 1) AS top_store,
           (SELECT count(DISTINCT log_date) FROM benefit_log
            WHERE cust_id = c.cust_id AND kind = 'lounge_visit' AND year(log_date) = 2021)
               AS lounge_days,
           (SELECT count(DISTINCT campaign_id) FROM campaign_target
            WHERE cust_id = c.cust_id AND arm = 'T' AND sent_yn = 'Y' AND year(detected_at) = 2021)
               AS campaigns
    FROM (SELECT DISTINCT ON (cust_id) cust_id, grade_cd FROM customer_month
          WHERE ym BETWEEN '202101' AND '202112' ORDER BY cust_id, ym DESC) c"""

MONTHLY_CUSTOMER_FLOW = f"""
    WITH active AS (
        SELECT DISTINCT store_cd, cust_id, try_strptime(ym, '%Y%m') AS month,
               ym = min(ym) OVER (PARTITION BY store_cd, cust_id) AS is_first
        FROM {sql.HAS_SNAPSHOT} WHERE store_cd IS NOT NULL AND ym BETWEEN '202005' AND '202304'),
    carried AS (
        SELECT store_cd, cust_id, month + INTERVAL 1 MONTH AS month, true AS was_active FROM active)
    SELECT store_cd, strftime(month, '%Y%m') AS ym, count(*) FILTER (is_first) AS new_buyers,
           count(*) FILTER (NOT is_first AND was_active) AS retained_buyers,
           count(*) FILTER (NOT is_first AND was_active IS NULL) AS returning_buyers,
           count(*) FILTER (is_first IS NULL) AS lapsed_buyers
    FROM active FULL JOIN carried USING (store_cd, cust_id, month)
    WHERE month < '2023-05-01' GROUP BY ALL"""

CROSS_SHOPPING_MATRIX = f"""
    WITH bought AS (
        SELECT DISTINCT cust_id, field_cd, sale_date {sql.CROSS_CATEGORY_LINES}
        AND field_cd IS NOT NULL),
    entries AS (
        SELECT cust_id, field_cd AS entry_field, min(sale_date) AS entered,
               count(*) OVER (PARTITION BY field_cd) AS entrants
        FROM bought GROUP BY cust_id, field_cd)
    SELECT entry_field, field_cd AS next_field, entrants, count(DISTINCT cust_id) AS customers,
           customers / entrants AS share
    FROM entries JOIN bought USING (cust_id)
    WHERE sale_date - entered BETWEEN 1 AND 90
    GROUP BY entry_field, field_cd, entrants"""

SPEND_CONCENTRATION = f"""
    WITH yearly AS (
        SELECT year(sale_date)::INTEGER AS sale_year, coalesce(sum(amount), 0)::BIGINT AS spent
        FROM {sql.HAS_SNAPSHOT} WHERE cust_id <> '9999999999999' GROUP BY cust_id, sale_year),
    tiled AS (
        SELECT *, (ntile(10) OVER (PARTITION BY sale_year ORDER BY spent DESC))::INTEGER AS tile
        FROM yearly)
    SELECT *, spend / nullif(sum(spend) OVER (PARTITION BY sale_year), 0) AS share
    FROM (SELECT sale_year, tile, count(*) AS customers, min(spent) AS lowest_spend,
                 sum(spent)::BIGINT AS spend
          FROM tiled GROUP BY ALL)"""

FREQUENT_TEAM_SETS = f"""
    WITH RECURSIVE
    held AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY cust_id, sale_date) AS basket,
               field_cd || '/' || team_cd AS team
        FROM {sql.HAS_SNAPSHOT_AND_ITEM}
        WHERE cust_id <> '9999999999999' AND amount > 0 AND field_cd || team_cd IS NOT NULL),
    total AS (SELECT max(basket) FROM held),
    sets AS (
        SELECT basket, team AS teams, team AS last_team, 1 AS set_size FROM held
        UNION ALL
        SELECT basket, teams || ',' || team, team, set_size + 1
        FROM sets JOIN held USING (basket) WHERE team > last_team
        QUALIFY 1000 * count(*) OVER (PARTITION BY teams, team) >= greatest(5000, (FROM total)))
    SELECT teams, set_size, count(*) AS baskets, count(*) / (FROM total) AS support
    FROM sets WHERE set_size > 1 GROUP BY teams, set_size"""

LINKED_CARDS = f"""
    WITH RECURSIVE
    used AS (
        SELECT DISTINCT cust_id, sale_date, store_cd, pos_no, receipt_no
        FROM {sql.HAS_SNAPSHOT} WHERE cust_id <> '9999999999999'),
    links AS (
        SELECT DISTINCT a.cust_id AS here, b.cust_id AS there
        FROM used a JOIN used b USING (sale_date, store_cd, pos_no, receipt_no)
        WHERE a.cust_id <> b.cust_id),
    reached AS (
        SELECT here AS cust_id, here FROM links
        UNION
        SELECT cust_id, there FROM reached JOIN links USING (here))
    SELECT cust_id, min(here) AS group_id, count(*) AS group_size FROM reached GROUP BY cust_id"""

NET_SALES_BY_FIELD = """
    WITH parts AS (
        SELECT sale_date, store_cd, pos_no, receipt_no, ym, field_cd,
               sum(coalesce(amount, 0)) AS gross, sum(abs(coalesce(amount, 0))) AS weight
        FROM purchase_line LEFT JOIN store_item USING (store_cd, item_cd) GROUP BY ALL),
    granted AS (
        SELECT txn_date AS sale_date, store_cd, pos_no, receipt_no,
               sum(coalesce(discount_amt, 0)) AS total
        FROM discount_line GROUP BY ALL),
    shared AS (
        SELECT *, coalesce(total * weight // nullif(sum(weight) OVER receipt, 0), 0) AS part_share,
               row_number() OVER (receipt ORDER BY weight DESC, ym, field_cd NULLS LAST) AS place
        FROM parts LEFT JOIN granted USING (sale_date, store_cd, pos_no, receipt_no)
        WINDOW receipt AS (PARTITION BY sale_date, store_cd, pos_no, receipt_no)),
    entries AS (
        SELECT ym, store_cd, field_cd, gross, 0 AS unmatched,
               part_share + if(place = 1, coalesce(total, 0) - sum(part_share) OVER receipt, 0)
                   AS discount
        FROM shared WINDOW receipt AS (PARTITION BY sale_date, store_cd, pos_no, receipt_no)
        UNION ALL
        SELECT strftime(sale_date, '%Y%m'), store_cd, NULL, 0, total, 0
        FROM granted ANTI JOIN parts USING (sale_date, store_cd, pos_no, receipt_no))
    SELECT ym, store_cd, field_cd, sum(gross)::BIGINT AS gross_amt,
           sum(discount)::BIGINT AS discount_amt, gross_amt - discount_amt AS net_amt,
           sum(unmatched)::BIGINT AS unmatched_amt
    FROM entries GROUP BY ym, store_cd, field_cd"""
