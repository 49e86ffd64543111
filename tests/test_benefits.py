from datetime import date

from patronage.functions.periods import DateRange
from patronage.operators import benefits as operators
from patronage.plans import benefits
from tests.support import make_df, line, rows, make_snapshot_row, sorted_rows, warehouse

DAY = "2021-03-05"
PROGRAMME = {
    "program_cd": "p",
    "select_year": "2021",
    "select_round": "1",
    "benefit_cd": "b",
}


def make_benefit_log_row(kind, **overrides):
    return {
        "kind": kind,
        "cust_id": "vip",
        "log_date": DAY,
        "benefit_cd": "b",
        **overrides,
    }


def listed(kind, entry_name=None, **overrides):
    return {"kind": kind, "entry_name": entry_name, "benefit_cd": "b", **overrides}


def make_benefit_warehouse(spark, log=(), catalog=(), discounts=(), lines=()):
    grades = {"vip": "155201", "mvg": "122101", "plain": None}
    snapshots = [
        make_snapshot_row(cust_id, "202103", grade) for cust_id, grade in grades.items()
    ]
    return warehouse(
        spark,
        benefit_log=log,
        benefit_catalog=catalog,
        discount_line=discounts,
        purchase_line=lines,
        customer_month=[*snapshots, make_snapshot_row("vip", "202202", "111101")],
    )


def test_gift_classes_join_numerically_but_categories_use_exact_string_match(spark):
    event_keys = {"event_no": "e", "store_cd": "0001"}
    classes = {"voucher": "2", "padded": "02", "unmapped": "5", "junk": "X"}
    source = make_benefit_warehouse(
        spark,
        log=[
            make_benefit_log_row("gift", benefit_cd=gift, **event_keys)
            for gift in classes
        ],
        catalog=[
            listed("gift", benefit_cd=gift, class_cd=code)
            for gift, code in classes.items()
        ]
        + [listed("gift_class", class_cd=code) for code in ("02", "05", "ZZ")]
        + [listed("gift_event", " Spring ", **event_keys)],
    )
    gifts = benefits.gift_benefits(spark, source)
    assert rows(gifts, "category", "cost", "note", "class_cd") == [
        ("voucher", 0, " Spring ", "02")
    ]


def test_lounge_benefits_are_costed_per_order_for_tiered_customers_only(spark):
    visits = [("vip", 1), ("mvg", 2), ("mvg", 2), ("plain", 3), ("vip", 9)]
    orders = [
        (1, "coffee"),
        (1, "tea"),
        (1, "tea"),
        (1, "off-menu"),
        (2, "coffee"),
        (3, "tea"),
    ]
    source = make_benefit_warehouse(
        spark,
        log=[
            make_benefit_log_row("lounge_visit", cust_id=cust_id, serial_no=serial_no)
            for cust_id, serial_no in visits
        ]
        + [
            make_benefit_log_row(
                "lounge_order", cust_id=None, serial_no=serial_no, benefit_cd=item
            )
            for serial_no, item in orders
        ],
        catalog=[
            listed("lounge_menu", name, benefit_cd=name) for name in ("coffee", "tea")
        ],
    )
    lounge = benefits.lounge_benefits(spark, source)
    assert sorted_rows(lounge, "cust_id", "category", "cost", "note") == [
        ("mvg", "lounge_service", 10_000, "coffee"),
        ("vip", "bar_service", 15_000, "tea"),
    ]


def test_ledger_deduplicates_tier_gifts_across_serial_numbers(spark):
    keys = {**PROGRAMME, "grade_cd": "21", "class_cd": "60"}
    flags = enumerate(["N", "y", "Y", None])
    source = make_benefit_warehouse(
        spark,
        log=[
            make_benefit_log_row(
                "tier_gift", serial_no=serial_no, withdrawn_yn=flag, **keys
            )
            for serial_no, flag in flags
        ],
        catalog=[listed("tier_gift", "hamper", unit_cost=7, **keys)],
    )
    assert sorted_rows(benefits.tier_gift_benefits(spark, source), "serial_no") == [
        (0,),
        (1,),
    ]
    assert rows(benefits.benefit_ledger(spark, source)) == [
        ("vip", "VIP", date(2021, 3, 5), "202103", "voucher", 7, "mileage_gift")
    ]


def test_point_classes_have_null_category_unless_mapped(spark):
    keys = {**PROGRAMME, "class_cd": "0008"}
    source = make_benefit_warehouse(
        spark,
        log=[make_benefit_log_row("point", **keys)],
        catalog=[listed("point", "pass", **keys)],
    )
    assert rows(benefits.point_benefits(spark, source), "category", "cost") == [
        (None, None)
    ]
    mapped_df = operators.point_benefits(
        source["benefit_log"],
        source["benefit_catalog"],
        DateRange.year(2021),
        {"parking": ["0008"]},
    )
    assert rows(mapped_df, "category") == [("parking",)]


def test_shared_receipt_credits_each_customer_in_booking_month(spark):
    source = make_benefit_warehouse(
        spark,
        discounts=[(DAY, "0001", "1", "1", 1, 100, "sale")],
        lines=[line("mvg", DAY), line("mvg", DAY), line("vip", DAY, ym="202202")],
    )
    expected = [("mvg", "MVG_L", "202103", 100), ("vip", "AVE", "202202", 100)]
    for job in (benefits.discount_benefits, benefits.benefit_ledger):
        assert (
            sorted_rows(job(spark, source), "cust_id", "tier", "ym", "cost") == expected
        )


def test_service_benefits_deduplicate_to_one_row_per_name(spark):
    source = make_benefit_warehouse(
        spark,
        log=[
            make_benefit_log_row("service", member_yn="Y"),
            make_benefit_log_row("service", member_yn="Y"),
            make_benefit_log_row("service", member_yn="y", serial_no=2),
        ],
        catalog=[listed("service", name) for name in ("pram", "pram", "stroller")],
    )
    services = benefits.service_benefits(spark, source)
    assert sorted_rows(services, "note", "cost") == [("pram", 5000), ("stroller", 5000)]


def test_published_source_row_counts_sum_to_ledger_row_count(spark, medium):
    period = DateRange(date(2020, 12, 15), date(2021, 1, 15))
    benefits.benefit_ledger(spark, medium, period=period)
    source_names = ("gift", "lounge", "point", "discount", "service")
    row_counts = [spark.table(f"{name}_benefits").count() for name in source_names]
    row_counts.append(
        spark.table("tier_gift_benefits").drop("serial_no").distinct().count()
    )
    summary = spark.sql(
        "SELECT count(*), min(benefit_date), max(benefit_date) FROM benefit_ledger"
    )
    assert rows(summary) == [(sum(row_counts), period.start, period.end)]
    assert min(row_counts) > 0


def test_tier_retention_compares_recipients_with_non_recipients(spark):
    ledger_rows = [
        ("kept", "voucher"),
        ("kept", "voucher"),
        ("left", None),
        ("plain", "voucher"),
    ]
    ledger = make_df(spark, "cust_id string, category string", *ledger_rows)
    tier_transitions = make_df(
        spark,
        "cust_id string, from_tier string, to_tier string",
        ("kept", "7.VIP", "6.VIP+"),
        ("lost", "7.VIP", "8.NON_EXCLL"),
        ("left", "7.VIP", None),
        ("plain", "8.NON_EXCLL", "7.VIP"),
    )
    assert sorted_rows(operators.compute_tier_retention(ledger, tier_transitions)) == [
        ("7.VIP", "unmapped", 1, 0, 2, 1, -0.5),
        ("7.VIP", "voucher", 1, 1, 2, 0, 1.0),
    ]


def make_points_warehouse(spark, lines=()):
    """Build a source with VIP redemptions of 30, 30 and null points, and a 5-point MVG refund."""
    redemptions = [
        ("vip", "0001", 30),
        ("vip", "0001", 30),
        ("vip", "0008", None),
        ("mvg", "0001", -5),
    ]
    log = [
        make_benefit_log_row(
            "point", cust_id=cust_id, class_cd=code, points=points, **PROGRAMME
        )
        for cust_id, code, points in redemptions
    ]
    catalog = [listed("point", class_cd=code, **PROGRAMME) for code in ("0001", "0008")]
    return make_benefit_warehouse(spark, log, catalog, lines=lines)


def test_cost_rollup_aggregates_at_every_level(spark):
    assert sorted_rows(
        benefits.benefit_cost_rollup(spark, make_points_warehouse(spark))
    ) == [
        ("category", None, "premium_service", 3, 2, 55),
        ("category", None, "unmapped", 1, 1, None),
        ("cell", "MVG_L", "premium_service", 1, 1, -5),
        ("cell", "VIP", "premium_service", 2, 1, 60),
        ("cell", "VIP", "unmapped", 1, 1, None),
        ("tier", "MVG_L", None, 1, 1, -5),
        ("tier", "VIP", None, 3, 1, 60),
        ("total", None, None, 4, 2, 55),
    ]


def test_cost_to_spend_outer_joins_customers_and_ratio_requires_positive_spend(spark):
    purchases = [
        line("vip", DAY, 300),
        line("vip", DAY, -60),
        line("plain", DAY, -1),
        line("who", DAY),
    ]
    assert sorted_rows(
        benefits.benefit_cost_to_spend(spark, make_points_warehouse(spark, purchases))
    ) == [
        ("mvg", 1, -5, 0, None),
        ("plain", 0, 0, -1, None),
        ("vip", 3, 60, 240, 0.25),
    ]


def test_top_recipients_are_ranked_per_tier_with_ties_broken_by_customer_id(spark):
    costs = [
        ("VIP", "b", 4),
        ("VIP", "b", 5),
        ("VIP", "a", 9),
        ("VIP", "c", 1),
        ("AVE", "b", None),
    ]
    ledger = make_df(spark, "tier string, cust_id string, cost bigint", *costs)
    assert sorted_rows(operators.get_top_recipients(ledger, places=2)) == [
        ("AVE", 1, "b", 0, 1),
        ("VIP", 1, "a", 9, 1),
        ("VIP", 2, "b", 9, 2),
    ]


def test_ledger_applies_custom_categories_and_unit_cost(spark):
    log = [
        make_benefit_log_row("service", benefit_cd=code, member_yn="Y")
        for code in ("pram", "locker")
    ]
    catalog = [listed("service", benefit_cd=code) for code in ("pram", "locker")]
    log.append(make_benefit_log_row("point", class_cd="0008", points=3, **PROGRAMME))
    catalog.append(listed("point", class_cd="0008", **PROGRAMME))
    rules = operators.BenefitRules(
        points={"spa": ["0008"]}, services={"kids": ["pram"]}, service_cost=7
    )
    ledger = benefits.benefit_ledger(
        spark, make_benefit_warehouse(spark, log, catalog), rules=rules, publish=False
    )
    assert sorted_rows(ledger, "category", "cost") == [
        ("kids", 7),
        ("rental_storage", 7),
        ("spa", 3),
    ]


def test_restatement_reallocates_cost_and_identical_ledgers_show_no_change(spark):
    rules = operators.BenefitRules(points={"spa": ["0001"]})
    restatement = benefits.benefit_cost_restatement(
        spark, make_points_warehouse(spark), rules=rules
    )
    assert sorted_rows(restatement.filter("tier = 'VIP'").drop("tier")) == [
        ("premium_service", 2, 0, 60, 0, -60),
        ("spa", 0, 2, 0, 60, 60),
        ("unmapped", 1, 1, 0, 0, 0),
    ]
    revised_ledger = spark.table("revised_benefit_ledger")
    assert set(
        rows(
            operators.compare_ledger_costs(revised_ledger, revised_ledger),
            "cost_change",
        )
    ) == {(0,)}
