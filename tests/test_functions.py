from datetime import date
from fractions import Fraction
from itertools import product

import pytest

from patronage.functions import codes, numbers, periods
from patronage.functions.periods import DateRange, MonthRange
from tests.support import make_df, rows, settings


def applied(spark, expression, values, data_type="string") -> dict:
    return dict(
        rows(
            make_df(spark, f"x {data_type}", *[(value,) for value in values]),
            "x",
            expression,
        )
    )


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            codes.tier_label,
            {"111901": "AVE", "155101": "VIP+", "1552": "VIP", "122A01": "NON_EXCLL"}
            | {" 1221": "NON_EXCLL", "122": "NON_EXCLL", None: "NON_EXCLL"},
        ),
        (
            lambda x: codes.tier_label(x, ranked=True),
            {
                "1111": "1.AVE",
                "122401": "5.MVG_A",
                "1552": "7.VIP",
                None: "8.NON_EXCLL",
            },
        ),
        (lambda x: codes.tier_label(x, default=None), {"1222": "MVG_P", "9999": None}),
        (codes.is_tiered, {"122301": True, "122A01": False, "": False, None: None}),
        (
            codes.allowance_tier_label,
            {
                "19": "AVE-BLACK",
                "2A": "AVE-PURPLE1",
                "26": "AVE-ORANGE",
                "2a": "Customer",
            }
            | {"53": "PRE-GREEN", None: "Customer"},
        ),
        (
            codes.age_band,
            {
                "0": "10s",
                "19": "10s",
                "20": "20s",
                "045": "40s",
                "99": "90s",
                "100": "99s",
            }
            | dict.fromkeys(["-1", "~", "", "4.5", "４５", "9" * 30, None], "99s"),
        ),
        (codes.clean_sex, {"1": "1", "#": "99", "~": "99", "": "", None: None}),
        (codes.pad_code, {"7": "0007", "98765": "9876", "": "0000", None: None}),
        (
            codes.is_card_number,
            {"0" * 13: True}
            | dict.fromkeys(
                ["0" * 12, "0" * 14, "0" * 13 + "\n", "０" * 13, None], False
            ),
        ),
        (
            lambda x: periods.index_to_month(periods.month_to_index(x) + 1),
            {"202101": "202102", "202112": "202201"}
            | dict.fromkeys(["202113", "202100", "2021", "202101\n", None]),
        ),
        (
            lambda x: periods.in_month_window(x, date(2022, 8, 31), -13, -1),
            {"202106": False, "202107": True, "202207": True, "202208": False},
        ),
    ],
)
def test_codes_map_to_expected_labels(spark, function, expected):
    assert applied(spark, function("x"), expected) == expected


def test_pad_code_accepts_numbers(spark):
    assert applied(spark, codes.pad_code("x"), [7], "int") == {7: "0007"}


def test_date_range_includes_full_days_in_local_time(spark):
    june = DateRange(date(2021, 6, 1), date(2021, 6, 30))
    timestamps = [
        "2021-05-31 23:59:59.999999",
        "2021-06-01",
        "2021-06-30 23:59:59.9",
        "2021-07-01",
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Seoul"}):
        in_range = applied(spark, june.contains_time("x"), timestamps, "timestamp_ntz")
    assert list(in_range.values()) == [False, True, True, False]


def test_month_arithmetic():
    assert periods.add_months(date(2022, 5, 31), -3) == date(2022, 2, 28)
    assert periods.month_end("202402") == date(2024, 2, 29)
    assert list(MonthRange.ending("202201", 3)) == ["202111", "202112", "202201"]
    assert DateRange.trailing(date(2022, 8, 15), 3).months == MonthRange(
        "202205", "202208"
    )


def test_rejects_reversed_ranges_and_malformed_months():
    with pytest.raises(ValueError, match="ends before"):
        MonthRange("202202", "202201")
    with pytest.raises(ValueError, match="ends before"):
        DateRange(date(2022, 1, 2), date(2022, 1, 1))
    with pytest.raises(ValueError, match="yyyyMM"):
        periods.month_start("2022-01")


def test_rounds_half_away_from_zero_without_floating_point_error(spark):
    pairs = make_df(
        spark,
        "n bigint, d bigint",
        (23, 160),
        (-23, 160),
        (201, 200),
        (1, 0),
        (1, None),
    )
    percent = numbers.rounded_percent("n", "d", 2)
    ratio = numbers.rounded_ratio("n", "d", 2)
    assert rows(pairs, percent, ratio) == [
        (14.38, 0.14),
        (-14.38, -0.14),
        (100.5, 1.01),
        (None, None),
        (None, None),
    ]


def test_divide_half_up_is_exact_across_bigint_range(spark):
    numerators = [0, 1, -1, 5, -5, 2**53 + 1, 2**63 - 1, -(2**63)]
    cases = list(product(numerators, [200, -200, 1000, 2**62, -(2**63)]))

    def compute_expected(numerator, denominator):
        exact = Fraction(100 * numerator, denominator)
        return int(abs(exact) + Fraction(1, 2)) * (1 if exact >= 0 else -1)

    fractions = make_df(spark, "n bigint, d bigint", *cases)
    actual = rows(fractions, numbers.divide_half_up("n", "d", 100))
    assert actual == [(compute_expected(*case),) for case in cases]
