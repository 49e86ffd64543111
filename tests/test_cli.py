import inspect
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from patronage import cli
from patronage.functions.periods import DateRange, MonthRange
from patronage.operators.benefits import BenefitRules
from patronage.operators.rfm import Thresholds
from patronage.operators.scope import Category, Scope
from patronage.plans import rfm
from patronage.plans.common import FOOD
from patronage.plans.directory import all_jobs
from patronage.sources.csv_files import read_csv
from tests.support import collect_multiset


@pytest.mark.parametrize(
    ("job", "flag", "text", "value"),
    [
        ("tier_scorecard", "as-of", "2023-01-15", date(2023, 1, 15)),
        ("benefit_ledger", "period", "2022-01-01..2022-12-31", DateRange.year(2022)),
        (
            "monthly_customer_flow",
            "months",
            "202201..202212",
            MonthRange("202201", "202212"),
        ),
        ("allowance_home_store_report", "home-stores", "0001,0005", ("0001", "0005")),
        ("allowance_home_store_report", "home-stores", "none", None),
        ("cohort_counts", "scope", "food", FOOD),
        ("cohort_counts", "scope", "food stores=0003", replace(FOOD, stores=("0003",))),
        (
            "cohort_members",
            "scope",
            "window=-5..0 tiered_only=yes entry=16//13:B",
            Scope(
                window=(-5, 0),
                tiered_only=True,
                entry=Category(("16",), (), (("13", "B"),)),
            ),
        ),
        ("benefit_ledger", "rules", '{"lounge_cost": 7}', BenefitRules(lounge_cost=7)),
        ("cross_category_counts", "entry", "13,14/41", Category(("13", "14"), ("41",))),
        ("rfm_segments", "thresholds", "1,2,3/9,8,7", Thresholds((1, 2, 3), (9, 8, 7))),
    ],
)
def test_options_are_parsed_as_job_parameter_types(job, flag, text, value):
    args = cli.build_parser().parse_args([job, "tables", f"--{flag}", text])
    assert getattr(args, flag.replace("-", "_")) == value


@pytest.mark.parametrize(
    ("job", "shown"),
    [
        (
            "retention_cross_category",
            ["2022-08-15", "12/52,53", "cross_category", "1,2,3,4"],
        ),
        ("rfm_csv_scoring", ["24,47,68/56,37,19/475240,139000,38200", "1,1,1", "none"]),
        ("benefit_ledger", ["2021-01-01..2021-12-31"]),
    ],
)
def test_help_shows_defaults_in_cli_syntax(capsys, monkeypatch, job, shown):
    monkeypatch.setenv("COLUMNS", "100")
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    help_text = capsys.readouterr().out
    assert all(f"default: {default}" in help_text for default in shown)


def test_malformed_option_reports_expected_format(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["benefit_ledger", "tables", "--period", "2022-01-01"]
        )
    assert "is not DATE..DATE" in capsys.readouterr().err


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_job_writes_result_to_output_path(spark, small, tmp_path, file_format):
    output_path = str(tmp_path / "out")
    cli.main(
        [
            "rfm_segments",
            small,
            "--store",
            "none",
            "--out",
            output_path,
            "--format",
            file_format,
        ]
    )
    output_df = (
        read_csv(spark, output_path)
        if file_format == "csv"
        else spark.read.parquet(output_path)
    )
    assert collect_multiset(output_df) == collect_multiset(
        rfm.rfm_segments(spark, small, store=None)
    )


def test_job_prints_preview_without_output_path(spark, small, capsys):
    cli.main(["column_profile", small, "--table", "store_item"])
    assert "field_cd" in capsys.readouterr().out


def test_every_job_has_docstring_and_readme_entry():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, job in all_jobs().items():
        assert inspect.getdoc(job) and f"`{name}`" in readme
