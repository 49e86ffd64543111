"""DuckDB reference queries for the benefit jobs with their default arguments."""

from patronage.plans import common_sql as sql


def _log(kind: str) -> str:
    return f"""(
        SELECT *, log_date AS benefit_date, strftime(log_date, '%Y%m') AS ym
        FROM benefit_log WHERE kind = '{kind}' AND year(log_date) = 2021)"""


def _catalog(kind: str) -> str:
    return f"(FROM benefit_catalog WHERE kind = '{kind}')"


_WITH_TIER = f"""
    JOIN (SELECT cust_id, ym, {sql.tier("grade_cd")} AS tier FROM customer_month)
    USING (cust_id, ym)"""
_BASE_COLUMNS = "cust_id, tier, benefit_date, ym"
_COLUMNS = f"{_BASE_COLUMNS}, category, cost, note"

GIFT_BENEFITS = f"""
    SELECT {_BASE_COLUMNS}, category, coalesce(gift.unit_cost, 0) AS cost,
           occasion.entry_name AS note, listed.class_cd, given.event_no, given.benefit_cd,
           given.store_cd
    FROM {_log("gift")} given {_WITH_TIER}
    JOIN {_catalog("gift_event")} occasion USING (event_no, store_cd)
    JOIN {_catalog("gift")} gift ON gift.benefit_cd = given.benefit_cd
    JOIN {_catalog("gift_class")} listed
      ON {sql.try_cast_integer("listed.class_cd")} = {sql.try_cast_integer("gift.class_cd")}
    JOIN (VALUES ('1', 'merchandise_gift'), ('2', 'voucher'), ('8', 'voucher'),
                 ('11', 'loyalty_points')) named (code, category) ON code = gift.class_cd"""

LOUNGE_BENEFITS = f"""
    SELECT visit.cust_id, tier, visit.benefit_date, visit.ym,
           if(tier IN ('VIP+', 'VIP'), 'bar_service', 'lounge_service') AS category,
           sum(5000)::BIGINT AS cost, max(menu.entry_name) AS note
    FROM {_log("lounge_visit")} visit {_WITH_TIER}
    JOIN {_log("lounge_order")} served USING (serial_no, log_date)
    JOIN {_catalog("lounge_menu")} menu ON menu.benefit_cd = served.benefit_cd
    WHERE tier <> 'NON_EXCLL'
    GROUP BY ALL"""

TIER_GIFT_BENEFITS = f"""
    SELECT {_BASE_COLUMNS}, category, coalesce(unit_cost, 0) AS cost,
           if(category = 'voucher', 'mileage_gift', entry_name) AS note, serial_no
    FROM {_log("tier_gift")} {_WITH_TIER}
    JOIN {_catalog("tier_gift")}
    USING (program_cd, select_year, select_round, grade_cd, class_cd, benefit_cd)
    JOIN (VALUES ('10', 'free_parking'), ('30', 'anniversary_gift'), ('60', 'voucher'))
         named (class_cd, category) USING (class_cd)
    WHERE coalesce(withdrawn_yn, 'Y') <> 'Y'"""

POINT_BENEFITS = f"""
    SELECT {_BASE_COLUMNS},
           CASE WHEN class_cd IN ('0001', '0002', '0003', '0004', '0005', '0006', '0009')
                THEN 'premium_service'
                WHEN class_cd = '0007' THEN 'point_discount' END AS category,
           points AS cost, entry_name AS note, serial_no
    FROM {_log("point")} {_WITH_TIER}
    JOIN {_catalog("point")} USING (program_cd, select_year, select_round, class_cd, benefit_cd)"""

DISCOUNT_BENEFITS = f"""
    SELECT {_BASE_COLUMNS}, 'discount' AS category, discount_amt AS cost, event_name AS note,
           store_cd, pos_no, receipt_no, line_no
    FROM (SELECT DISTINCT cust_id, ym, sale_date AS benefit_date, store_cd, pos_no, receipt_no
          FROM purchase_line) {_WITH_TIER}
    JOIN (SELECT *, txn_date AS benefit_date FROM discount_line WHERE year(txn_date) = 2021)
    USING (benefit_date, store_cd, pos_no, receipt_no)"""

SERVICE_BENEFITS = f"""
    SELECT DISTINCT {_BASE_COLUMNS}, 'rental_storage' AS category, 5000::BIGINT AS cost,
           entry_name AS note, serial_no, used.store_cd
    FROM {_log("service")} used {_WITH_TIER}
    JOIN {_catalog("service")} USING (benefit_cd)
    WHERE member_yn = 'Y'"""

BENEFIT_LEDGER = f"""
    SELECT {_COLUMNS} FROM (
        ({GIFT_BENEFITS})
        UNION ALL BY NAME ({LOUNGE_BENEFITS})
        UNION ALL BY NAME (SELECT DISTINCT {_COLUMNS} FROM ({TIER_GIFT_BENEFITS}))
        UNION ALL BY NAME ({POINT_BENEFITS})
        UNION ALL BY NAME ({DISCOUNT_BENEFITS})
        UNION ALL BY NAME ({SERVICE_BENEFITS}))"""

BENEFIT_COST_ROLLUP = f"""
    SELECT CASE WHEN tier IS NULL THEN if(category IS NULL, 'total', 'category')
                ELSE if(category IS NULL, 'tier', 'cell') END AS level,
           tier, category, count(*) AS entries, count(DISTINCT cust_id) AS customers,
           sum(cost)::BIGINT AS cost
    FROM (SELECT * REPLACE (coalesce(category, 'unmapped') AS category) FROM ({BENEFIT_LEDGER}))
    GROUP BY CUBE (tier, category) HAVING count(*) > 0"""

BENEFIT_COST_TO_SPEND = f"""
    WITH received AS (
        SELECT cust_id, count(*) AS entries, sum(cost) AS worth FROM ({BENEFIT_LEDGER}) GROUP BY 1),
    bought AS (
        SELECT cust_id, sum(amount) AS paid FROM {sql.HAS_SNAPSHOT}
        WHERE year(sale_date) = 2021 GROUP BY 1)
    SELECT cust_id, coalesce(entries, 0) AS benefits, coalesce(worth, 0)::BIGINT AS cost,
           coalesce(paid, 0)::BIGINT AS spend, if(spend > 0, cost / spend, NULL) AS cost_ratio
    FROM received FULL JOIN bought USING (cust_id)"""

TOP_BENEFIT_RECIPIENTS = f"""
    SELECT tier, (row_number() OVER (PARTITION BY tier ORDER BY cost DESC, cust_id))::INTEGER
               AS place,
           cust_id, cost, entries
    FROM (SELECT tier, cust_id, sum(coalesce(cost, 0))::BIGINT AS cost, count(*) AS entries
          FROM ({BENEFIT_LEDGER}) GROUP BY ALL)
    QUALIFY place <= 100"""

BENEFIT_TIER_RETENTION = f"""
    WITH tiered AS (FROM customer_month WHERE {sql.tiered("grade_cd")}),
    members AS (
        SELECT cust_id, {sql.ranked_tier("grade_cd")} AS tier,
               cust_id IN (SELECT cust_id FROM tiered WHERE ym = '202201') AS kept
        FROM tiered WHERE ym = '202112'),
    totals AS (
        SELECT tier, count(*) AS everyone, count(*) FILTER (kept) AS all_kept
        FROM members GROUP BY tier),
    received AS (
        SELECT DISTINCT cust_id, coalesce(category, 'unmapped') AS category FROM ({BENEFIT_LEDGER}))
    SELECT tier, category, count(*) AS recipients, count(*) FILTER (kept) AS recipients_kept,
           everyone - recipients AS others, all_kept - recipients_kept AS others_kept,
           recipients_kept / recipients - others_kept / nullif(others, 0) AS kept_gap
    FROM members JOIN received USING (cust_id) JOIN totals USING (tier)
    GROUP BY tier, category, everyone, all_kept"""

_REVISED_LEDGER = f"""
    SELECT tier, category, cost FROM (
        ({GIFT_BENEFITS})
        UNION ALL BY NAME ({DISCOUNT_BENEFITS})
        UNION ALL BY NAME (SELECT * REPLACE (cost // 5000 * 7000 AS cost) FROM ({LOUNGE_BENEFITS}))
        UNION ALL BY NAME (SELECT DISTINCT {_COLUMNS} FROM ({TIER_GIFT_BENEFITS}))
        UNION ALL BY NAME (
            SELECT DISTINCT {_BASE_COLUMNS}, category, coalesce(unit_cost, 0) AS cost, entry_name
            FROM {_log("tier_gift")} {_WITH_TIER} JOIN {_catalog("tier_gift")}
            USING (program_cd, select_year, select_round, grade_cd, class_cd, benefit_cd)
            JOIN (VALUES ('20', 'selection_gift'), ('40', 'new_year_gift'), ('50', 'harvest_gift'),
                         ('70', 'airport_lounge'), ('99', 'other_gift'))
                 named (class_cd, category) USING (class_cd)
            WHERE withdrawn_yn <> 'Y')
        UNION ALL BY NAME (
            SELECT tier, points AS cost,
                   CASE WHEN class_cd IN ('0001', '0002', '0003', '0004', '0005', '0006', '0009')
                        THEN 'premium_service'
                        WHEN class_cd = '0007' THEN 'point_discount'
                        WHEN class_cd = '0008' THEN 'free_parking' END AS category
            FROM {_log("point")} {_WITH_TIER} JOIN {_catalog("point")}
            USING (program_cd, select_year, select_round, class_cd, benefit_cd))
        UNION ALL BY NAME (
            SELECT DISTINCT {_BASE_COLUMNS}, 3000 AS cost, entry_name, serial_no, used.store_cd,
                   CASE WHEN benefit_cd IN ('DS01', 'DS02', 'DS03') THEN 'rental'
                        WHEN benefit_cd IN ('DS04', 'DS05') THEN 'storage'
                        ELSE 'rental_storage' END AS category
            FROM {_log("service")} used {_WITH_TIER} JOIN {_catalog("service")} USING (benefit_cd)
            WHERE member_yn = 'Y'))"""

BENEFIT_COST_RESTATEMENT = f"""
    SELECT tier, coalesce(category, 'unmapped') AS category,
           count(*) FILTER (NOT revised) AS standard_entries,
           count(*) FILTER (revised) AS revised_entries,
           coalesce(sum(cost) FILTER (NOT revised), 0)::BIGINT AS standard_cost,
           coalesce(sum(cost) FILTER (revised), 0)::BIGINT AS revised_cost,
           revised_cost - standard_cost AS cost_change
    FROM (SELECT tier, category, cost, false AS revised FROM ({BENEFIT_LEDGER})
          UNION ALL SELECT *, true FROM ({_REVISED_LEDGER}))
    GROUP BY 1, 2"""
