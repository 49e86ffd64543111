"""DuckDB reference queries for the allowance jobs with their default arguments."""

from patronage.plans import common_sql as sql

LIMITS = "(FROM allowance WHERE coupon_no = '999999990010')"
SIGNED_TRANSACTIONS = """(
    SELECT * REPLACE (if(kind = 'use', limit_amt, -limit_amt) AS limit_amt)
    FROM allowance_log WHERE coupon_no = '999999990010' AND kind IN ('use', 'cancel'))"""

# Allowance grade codes and their names.
_GRADES = """MAP {
    '19': 'AVE-BLACK', '21': 'AVE-EMERALD', '2A': 'AVE-PURPLE1', '22': 'AVE-PURPLE2',
    '2B': 'AVE-PURPLE3', '23': 'AVE-PURPLE4', '24': 'AVE-ORANGE', '25': 'AVE-ORANGE',
    '26': 'AVE-ORANGE', '5A': 'AVE-GREEN1', '51': 'AVE-GREEN2', '52': 'AVE-GREEN3',
    '53': 'PRE-GREEN'}"""


def _percent_of_total(amount: str, places: int) -> str:
    scale = 10**places
    return f"coalesce({sql.nearest(f'{amount} * {100 * scale}', 'total_amt')} / {scale}, 0)"


ALLOWANCE_ENTITLEMENT = f"""
    WITH graded AS (
        SELECT cust_id, detail.store_cd, detail.middle_cd,
               coalesce(middle.code_name, 'Customer') AS middle_name
        FROM customer_year_grade
        JOIN code_book detail ON detail.kind = 'grade_detail' AND detail.code = detail_cd
        JOIN code_book middle ON middle.kind = 'grade_middle' AND middle.code = detail.middle_cd
        WHERE select_year = '2023' AND middle.code IN (
            '1119', '1221', '122A', '1222', '122B', '1223', '1224', '155A', '1551'))
    SELECT graded.*, max(max_rate) AS max_rate,
           (sum(l.base_amt) + sum(l.extra_amt))::BIGINT AS total_amt,
           sum(l.base_amt)::BIGINT AS base_amt, sum(l.extra_amt)::BIGINT AS extra_amt,
           (sum(used_amt) - sum(cancelled_amt))::BIGINT AS booked_used,
           sum(remaining_amt)::BIGINT AS booked_remaining
    FROM graded JOIN {LIMITS} l USING (cust_id)
    WHERE year(start_date) = 2023 GROUP BY ALL"""

ALLOWANCE_LEDGER = f"""
    SELECT * EXCLUDE (kind, reason_cd) FROM {SIGNED_TRANSACTIONS}
    WHERE reason_cd = '00' AND year(txn_date) = 2023"""

ALLOWANCE_NET_USAGE = f"""
    SELECT cust_id, sum(COLUMNS('_amt$'))::BIGINT FROM ({ALLOWANCE_LEDGER}) GROUP BY cust_id"""

ALLOWANCE_ANNUAL_REPORT = f"""
    SELECT cust_id, e.store_cd, store.code_name AS store_name, e.middle_cd, middle_name, max_rate,
           total_amt, base_amt, extra_amt, coalesce(limit_amt, 0) AS used_amt,
           total_amt - used_amt AS remaining_amt, {_percent_of_total("used_amt", 2)} AS used_pct
    FROM ({ALLOWANCE_ENTITLEMENT}) e
    LEFT JOIN ({ALLOWANCE_NET_USAGE}) USING (cust_id)
    JOIN code_book store ON store.kind = 'store' AND store.code = e.store_cd"""

_STATEMENT_TRANSACTIONS = f"""(
    SELECT * REPLACE (lpad(store_cd, 4, '0') AS store_cd, lpad(pos_no, 4, '0') AS pos_no,
                      lpad(receipt_no, 4, '0') AS receipt_no)
    FROM (SELECT DISTINCT cust_id, txn_date, store_cd, pos_no, receipt_no, coupon_no,
                 coalesce(COLUMNS('_amt$'), 0)
          FROM {SIGNED_TRANSACTIONS} WHERE txn_date BETWEEN '2023-03-01' AND '2023-04-26'))"""

ALLOWANCE_TRANSACTIONS = f"""
    SELECT *
    FROM (SELECT cust_id, home_store_cd,
                 coalesce(map_extract_value({_GRADES}, grade_cd), 'Customer') AS grade, max_rate,
                 coalesce(l.base_amt + l.extra_amt, 0) AS total_amt,
                 coalesce(l.base_amt, 0) AS base_amt, coalesce(l.extra_amt, 0) AS extra_amt
          FROM {LIMITS} l WHERE home_store_cd = '0001' AND year(start_date) >= 2023)
    LEFT JOIN {_STATEMENT_TRANSACTIONS} USING (cust_id)"""

ALLOWANCE_HOME_STORE_REPORT = f"""
    WITH places AS (
        SELECT cust_id, home_store_cd, grade, max_rate, total_amt, base_amt, extra_amt,
               store_cd IS NOT DISTINCT FROM home_store_cd AS at_home,
               coalesce(sum(limit_amt), 0)::BIGINT AS place_amt
        FROM ({ALLOWANCE_TRANSACTIONS}) GROUP BY ALL),
    overall AS (
        SELECT cust_id, count(*) AS n, sum(place_amt)::BIGINT AS used_amt FROM places GROUP BY ALL)
    SELECT places.* EXCLUDE (at_home, place_amt), used_amt,
           {_percent_of_total("used_amt", 1)} AS used_pct,
           if(at_home, place_amt, 0) AS home_used_amt,
           {_percent_of_total("home_used_amt", 1)} AS home_used_pct
    FROM places JOIN overall USING (cust_id)
    WHERE n <= if(at_home, 2, 1)"""

ALLOWANCE_STORE_FLOWS = f"""
    SELECT *, used_amt / nullif(sum(used_amt) OVER (PARTITION BY home_store_cd), 0) AS share
    FROM (SELECT home_store_cd, store_cd, count(DISTINCT cust_id) AS customers, count(*) AS moves,
                 sum(limit_amt)::BIGINT AS used_amt
          FROM (SELECT DISTINCT cust_id, home_store_cd FROM {LIMITS}
                WHERE year(start_date) >= 2023 AND home_store_cd <> '0000')
          JOIN {_STATEMENT_TRANSACTIONS} USING (cust_id)
          GROUP BY ALL)"""

ALLOWANCE_RUNNING_BALANCE = f"""
    WITH granted AS (
        SELECT cust_id, sum(coalesce(base_amt, 0) + coalesce(extra_amt, 0))::BIGINT AS total_amt
        FROM {LIMITS} WHERE year(start_date) = 2023 GROUP BY cust_id),
    daily AS (
        SELECT cust_id, txn_date, total_amt, sum(coalesce(limit_amt, 0))::BIGINT AS day_amt
        FROM ({ALLOWANCE_LEDGER}) JOIN granted USING (cust_id) GROUP BY ALL),
    balance AS (
        SELECT *, (sum(day_amt) OVER (PARTITION BY cust_id ORDER BY txn_date))::BIGINT AS used_amt,
               total_amt - used_amt AS remaining_amt
        FROM daily)
    SELECT *, txn_date IS NOT DISTINCT FROM
              min(txn_date) FILTER (remaining_amt <= 0) OVER (PARTITION BY cust_id) AS ran_out
    FROM balance"""

ALLOWANCE_RECONCILIATION = f"""
    SELECT cust_id, limit_year, sum(booked)::BIGINT AS booked_amt,
           sum(logged)::BIGINT AS logged_amt,
           coalesce(booked_amt, 0) - coalesce(logged_amt, 0) AS difference,
           CASE WHEN booked_amt IS NULL THEN 'no_limit'
                WHEN logged_amt IS NULL THEN 'no_log' ELSE 'differs' END AS status
    FROM (SELECT cust_id, year(start_date)::INTEGER AS limit_year,
                 coalesce(used_amt, 0) - coalesce(cancelled_amt, 0) AS booked FROM {LIMITS}
          UNION ALL BY NAME
          SELECT cust_id, year(txn_date)::INTEGER AS limit_year, coalesce(limit_amt, 0) AS logged
          FROM {SIGNED_TRANSACTIONS})
    WHERE cust_id IS NOT NULL AND limit_year IS NOT NULL
    GROUP BY cust_id, limit_year HAVING difference <> 0"""
