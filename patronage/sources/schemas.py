"""Declared schemas of the warehouse tables.

Codes are strings to preserve leading zeros, amounts are in whole currency units, and timestamps are
in local time. Only tables with a documented primary key are unique; others may contain duplicates.
"""

SCHEMAS = {
    # One row per item sold or returned; ym is the booking month, which may be after the sale month.
    "purchase_line": """
        cust_id string, sale_date date, ym string, store_cd string, pos_no string,
        receipt_no string, item_cd string, amount bigint, channel_cd string, biz_type_cd string,
        grade_cd string, sex_cd string, age_cd string, load_date date
    """,
    # Monthly customer snapshot. Primary key: cust_id, ym.
    "customer_month": """
        cust_id string, ym string, grade_cd string, holder_cd string, sex_cd string, age_cd string
    """,
    # Customer grade per selection year. Primary key: cust_id, select_year.
    "customer_year_grade": "cust_id string, select_year string, detail_cd string",
    # Item classification per store. Primary key: store_cd, item_cd.
    "store_item": "store_cd string, item_cd string, field_cd string, team_cd string, pc_cd string",
    # Lookup table for stores, grades, campaigns and campaign groups. Primary key: kind, code.
    "code_book": """
        kind string, code string, code_name string, middle_cd string, store_cd string,
        start_date date, end_date date
    """,
    # Benefits issued by the benefit desks; kind is the record type.
    "benefit_log": """
        kind string, cust_id string, log_date date, store_cd string, serial_no bigint,
        benefit_cd string, class_cd string, event_no string, program_cd string, select_year string,
        select_round string, grade_cd string, points bigint, withdrawn_yn string, member_yn string
    """,
    # Benefit names and costs; kind is the record type.
    "benefit_catalog": """
        kind string, benefit_cd string, class_cd string, event_no string, store_cd string,
        program_cd string, select_year string, select_round string, grade_cd string,
        entry_name string, unit_cost bigint
    """,
    # Event discounts on receipts, with no customer ID.
    "discount_line": """
        txn_date date, store_cd string, pos_no string, receipt_no string, line_no int,
        discount_amt bigint, event_name string
    """,
    # One row each time a campaign detects a customer in a store.
    "campaign_target": """
        cust_id string, store_cd string, campaign_id string, group_id string, arm string,
        detected_at timestamp_ntz, sent_yn string, ym string
    """,
    # Purchases by targeted customers, as recorded by the campaign system.
    "campaign_response": """
        cust_id string, store_cd string, campaign_id string, group_id string, arm string,
        sold_at timestamp_ntz, amount bigint
    """,
    # Yearly discount limits, with usage as recorded in the limit master.
    "allowance": """
        cust_id string, coupon_no string, home_store_cd string, grade_cd string, start_date date,
        max_rate int, base_amt bigint, extra_amt bigint, used_amt bigint, cancelled_amt bigint,
        remaining_amt bigint
    """,
    # Allowance usage and cancellation transactions; limit_amt is positive for both.
    "allowance_log": """
        kind string, cust_id string, txn_date date, store_cd string, pos_no string,
        receipt_no string, coupon_no string, reason_cd string, limit_amt bigint, gross_amt bigint,
        eligible_amt bigint, discount_amt bigint, net_amt bigint
    """,
}

# A CSV extract of each customer's recency, frequency and monetary value.
RFM_EXTRACT_SCHEMA = "cust_id string, r int, f bigint, m bigint"
