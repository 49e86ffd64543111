import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from patronage.functions.codes import HOUSE_CARD
from patronage.operators import baskets, households
from patronage.operators.customers import cross_shopping
from patronage.plans import customers
from tests.support import make_df, line, rows, make_snapshot_row, sorted_rows, warehouse


def test_monthly_flow_tracks_customer_from_new_to_lapsed_to_returning(spark):
    sales = [
        line("a", f"{month}-05")
        for month in ("2022-11", "2022-12", "2023-02", "2023-04")
    ]
    flow = customers.monthly_customer_flow(spark, warehouse(spark, purchase_line=sales))
    assert sorted_rows(flow.drop("store_cd")) == [
        ("202211", 1, 0, 0, 0),
        ("202212", 0, 1, 0, 0),
        ("202301", 0, 0, 0, 1),
        ("202302", 0, 0, 1, 0),
        ("202303", 0, 0, 0, 1),
        ("202304", 0, 0, 1, 0),
    ]


def test_cross_shopping_counts_distinct_buyers_one_to_ninety_days_after_entry(spark):
    field_offsets = [
        ("x", 0),
        ("x", 0),
        ("same_day", 0),
        ("soon", 1),
        ("soon", 90),
        ("late", 91),
    ]
    dated_rows = [
        ("a", field, date(2022, 1, 1) + timedelta(offset))
        for field, offset in field_offsets
    ]
    dated_rows.append(("b", "x", date(2022, 1, 1)))
    purchases = make_df(
        spark, "cust_id string, field_cd string, sale_date date", *dated_rows
    )
    assert rows(cross_shopping(purchases, 90).filter("entry_field = 'x'")) == [
        ("x", "soon", 2, 1, 0.5)
    ]


def test_spend_concentration_splits_ties_across_quantiles(spark):
    spend_by_card = {"a": 60, "b": 20, "c": 20, "d": 20, "e": -20, HOUSE_CARD: 999}
    sales = [line(card, "2021-05-01", amount) for card, amount in spend_by_card.items()]
    quantiles = customers.spend_concentration(
        spark, warehouse(spark, purchase_line=sales), tiles=2
    )
    assert sorted_rows(quantiles) == [
        (2021, 1, 3, 20, 100, 1.0),
        (2021, 2, 2, -20, 0, 0.0),
    ]


def test_top_store_ignores_null_stores_and_breaks_ties_by_code(spark):
    store_amounts = [("0003", 50), ("0002", 80), ("0002", -30), (None, 999)]
    source = warehouse(
        spark,
        purchase_line=[
            line("a", "2021-05-01", amount, store_cd=store)
            for store, amount in store_amounts
        ],
        customer_month=[
            make_snapshot_row("a", "202101", "1111"),
            make_snapshot_row("a", "202112", None),
            make_snapshot_row("idle", "202106", "1552"),
        ],
        benefit_log=[],
        campaign_target=[],
    )
    assert sorted_rows(customers.customer_year_summary(spark, source)) == [
        ("a", "NON_EXCLL", 1099, 1, "0002", 0, 0),
        ("idle", "VIP", 0, 0, None, 0, 0),
    ]


def test_house_card_and_unknown_cards_do_not_link_households(spark):
    receipts = ["ab", "bc", ["c", HOUSE_CARD], [HOUSE_CARD, "d"], "de", "c?", "?e"]
    sales = [
        line(card, "2022-01-05", receipt_no=str(receipt_no))
        for receipt_no, cards in enumerate(receipts)
        for card in cards
    ]
    sales += [line(card, "2022-01-05", receipt_no=None) for card in "ae"]
    snapshots = [make_snapshot_row(card, "202201") for card in [*"abcde", HOUSE_CARD]]
    source = warehouse(spark, purchase_line=sales, customer_month=snapshots)
    groups = customers.linked_cards(spark, source)
    assert sorted_rows(groups) == [(c, "a", 3) for c in "abc"] + [
        (c, "d", 2) for c in "de"
    ]


def test_connected_components_handles_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    cards = [f"{n:05d}" for n in range(3000)]
    edges = list(pairwise(cards[:300])) + list(
        pairwise(rng.sample(cards[300:600], 300))
    )
    edges += [(cards[1000], card) for card in cards[600:1600] if card != cards[1000]]
    edges += [tuple(rng.sample(cards[1600:], 2)) for _ in range(800)]

    component_by_card = {card: {card} for edge in edges for card in edge}
    for src, dst in edges:
        merged = component_by_card[src] | component_by_card[dst]
        component_by_card.update(dict.fromkeys(merged, merged))

    edges_df = make_df(
        spark, "card string, anchor string", *{(max(edge), min(edge)) for edge in edges}
    )
    expected = sorted(
        (card, min(component), len(component))
        for card, component in component_by_card.items()
    )
    assert sorted_rows(households.find_connected_components(edges_df)) == expected


@pytest.mark.parametrize(
    ("min_support", "needed"), [(0.001, 5), (0.07, 21), (0.99, 297)]
)
def test_frequent_itemsets_match_brute_force_counts(spark, min_support, needed):
    rng = random.Random(2)
    transactions = [
        sorted(rng.sample("abcdefg", rng.choice([1, 1, 2, 3, 6]))) for _ in range(300)
    ]
    counts = Counter(
        s
        for basket in transactions
        for n in range(2, 7)
        for s in combinations(basket, n)
    )
    expected = sorted(
        (",".join(s), len(s), n, n / 300) for s, n in counts.items() if n >= needed
    )
    baskets_df = make_df(
        spark, "teams string", *[("".join(basket),) for basket in transactions]
    )
    itemsets = baskets.find_frequent_itemsets(
        baskets_df.selectExpr("split(teams, '') AS teams"), min_support, 5
    )
    assert sorted_rows(itemsets) == expected


def test_large_baskets_are_mined_without_enumerating_subsets(spark):
    common_teams = F.lit([f"team-{n}" for n in range(14)])
    teams = F.array_append(common_teams, F.col("id").cast("string")).alias("teams")
    itemsets = baskets.find_frequent_itemsets(
        spark.range(100_000).select(teams), 0.001, 5
    )
    assert rows(itemsets.groupBy("baskets").count()) == [(100_000, 2**14 - 14 - 1)]


def test_discounts_are_prorated_with_remainder_to_largest_weight(spark):
    day = "2022-01-05"
    line_items = [
        ("1", "x", 30),
        ("1", "y", -10),
        ("1", "y", 20),
        ("1", "?", 30),
        ("2", "y", None),
    ]
    sales = [
        line("a", day, amount, receipt_no=receipt_no, item_cd=item)
        for receipt_no, item, amount in line_items
    ]
    sales.append(line("a", day, 1, receipt_no=None, item_cd="x"))
    discounts = [("1", -4), ("1", -7), ("2", 5), ("3", 100), (None, 1000)]
    source = warehouse(
        spark,
        purchase_line=sales,
        discount_line=[
            (day, "0001", "1", receipt_no, 1, amount, None)
            for receipt_no, amount in discounts
        ],
        store_item=[("0001", "x", "12", None, None), ("0001", "y", "13", None, None)],
    )
    assert sorted_rows(
        customers.net_sales_by_field(spark, source).drop("ym", "store_cd")
    ) == [
        (None, 30, -3, 33, 1100),
        ("12", 31, -5, 36, 0),
        ("13", 10, 2, 8, 0),
    ]


def test_net_sales_keeps_duplicates_and_does_not_match_null_join_keys(spark):
    def compute_net_sales(sales, discounts):
        items = [("0001", "item", "12", None, None)]
        source = warehouse(
            spark, purchase_line=sales, discount_line=discounts, store_item=items
        )
        return sorted_rows(customers.net_sales_by_field(spark, source))

    day = "2022-01-05"
    receipt = {"txn_date": day, "store_cd": "0001", "pos_no": "1", "receipt_no": "1"}
    key_overrides = [{}, {}, {"store_cd": None}, {"pos_no": None}, {"receipt_no": None}]
    sales = [line("a", day, 100, **override) for override in key_overrides]
    sales += [
        line("a", day, 200, ym="202202"),
        line("a", day, None, receipt_no="", item_cd=None),
    ]
    discounts = [
        {**receipt, "discount_amt": 10, **override}
        for override in [*key_overrides, {"txn_date": None}]
    ]
    discounts.append({**receipt, "txn_date": "2022-03-01"})
    assert compute_net_sales(sales, discounts) == [
        (None, "0001", None, 0, 0, 0, 10),
        ("202201", None, None, 100, 0, 100, 10),
        ("202201", "0001", None, 0, 0, 0, 20),
        ("202201", "0001", "12", 400, 10, 390, 0),
        ("202202", "0001", "12", 200, 10, 190, 0),
        ("202203", "0001", None, 0, 0, 0, 0),
    ]
    assert compute_net_sales(sales[:2], []) == [
        ("202201", "0001", "12", 200, 0, 200, 0)
    ]
    assert compute_net_sales([], discounts[:2]) == [
        ("202201", "0001", None, 0, 0, 0, 20)
    ]
    assert compute_net_sales([], []) == []
