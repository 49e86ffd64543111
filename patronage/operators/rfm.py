"""Score customers on recency, frequency and spend.

``features`` has one row per customer: ``r`` days since the last purchase, ``f`` purchase days and
``m`` spend. Each is scored from 1 (worst) to 4 (best), and the three scores form the RFM code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.codes import CodeMapping, decode
from patronage.functions.numbers import divide_half_up, integer_divide
from patronage.functions.periods import DateRange, count_distinct_dates, date_literal
from patronage.operators.ranks import rank_distinct_values_desc, ntile_counts_desc

MEASURES = ("r", "f", "m")
SCORES = ["r_score", "f_score", "m_score"]
WINDOW_MONTHS = 3

# Marketing segments with the recency and frequency scores in each.
SEGMENTS: CodeMapping = {
    "best": ("44", "43", "34"),
    "new": ("41", "42"),
    "at_risk": ("31", "32"),
}
OTHER_SEGMENT = "regular"
INACTIVE_SEGMENT = "inactive"

# The quartile marks, the percentage that stands for each on a scale of fixed length, and the
# lengths of the scales that the standard thresholds were read from.
QUARTILE_PERCENTS = (0, 25, 50, 75, 100)
FIXED_SCALE_PERCENTS = (1, 25, 51, 75, 100)
RECENCY_SCALE = 87
FREQUENCY_SCALE = 73

_CUTPOINT_COLUMNS = ["measure", "mark", "value_rank", "cut_value", "rank_pct"]


@dataclass(frozen=True)
class Thresholds:
    """What scores 4, 3 and 2 need: ``r`` at most, and ``f`` and ``m`` at least, these values.

    A threshold of None is never met.
    """

    r: Sequence[int | None] = (24, 47, 68)
    f: Sequence[int | None] = (56, 37, 19)
    m: Sequence[int | None] = (475240, 139000, 38200)

    def __post_init__(self) -> None:
        for name in MEASURES:
            limits = list(getattr(self, name))
            given = [limit for limit in limits if limit is not None]
            if len(limits) != 3 or given != sorted(given, reverse=name != "r"):
                raise ValueError(
                    f"{name} needs three thresholds, the strictest first: {limits}"
                )

    def score(self, measure: str, value: Column) -> Column:
        """The score of ``value``. Null, and a last purchase in the future, score 1."""
        limits = getattr(self, measure)
        four, three, two = (
            value.between(0, x) if measure == "r" else value >= x for x in limits
        )
        return F.when(four, 4).when(three, 3).when(two, 2).otherwise(1)


STANDARD_THRESHOLDS = Thresholds()


def rfm_features(
    days: DataFrame, as_of: date, months: int = WINDOW_MONTHS, by: Sequence[str] = ()
) -> DataFrame:
    """``last_date``, ``r``, ``f`` and ``m`` per customer over the ``months`` up to ``as_of``."""
    return (
        days.filter(DateRange.trailing(as_of, months).contains("sale_date"))
        .groupBy("cust_id", *by)
        .agg(
            F.max("sale_date").alias("last_date"),
            F.datediff(date_literal(as_of), F.max("sale_date")).alias("r"),
            count_distinct_dates("sale_date").alias("f"),
            F.sum("amount").alias("m"),
        )
    )


def rank_cutpoints(
    features: DataFrame, measures: Sequence[str] = ("r", "f")
) -> DataFrame:
    """The values at the quartile marks of each measure's *distinct* values, best first."""
    marked = _rank_cutpoint_candidates(
        features, measures, F.count("*").over(Window.partitionBy("measure"))
    )
    wanted = divide_half_up(F.col("scale") * F.col("mark"), F.lit(100))
    return marked.filter(F.col("value_rank") == F.greatest(wanted, F.lit(1))).select(
        _CUTPOINT_COLUMNS
    )


def fixed_scale_cutpoints(features: DataFrame, scales: Mapping[str, int]) -> DataFrame:
    """Like :func:`rank_cutpoints`, but each measure's ranks are read on a scale of given length.

    A rank is kept if its whole percentage is one of :data:`FIXED_SCALE_PERCENTS` (for frequency,
    also below the first). A mark may thus match no rank, or several.
    """
    lengths = F.map_from_arrays(F.lit(list(scales)), F.lit(list(scales.values())))
    marked = _rank_cutpoint_candidates(
        features, list(scales), lengths[F.col("measure")]
    )
    lowest = (F.col("measure") == "f").cast("int")
    return marked.filter(F.greatest("rank_pct", lowest) == F.col("percent")).select(
        _CUTPOINT_COLUMNS
    )


def recency_cutpoints(features: DataFrame, denominator: int | None = None) -> DataFrame:
    """The cutpoints of ``r``, lowest first; with a ``denominator``, on a scale of that length."""
    return _measure_cutpoints(features, "r", denominator)


def frequency_cutpoints(
    features: DataFrame, denominator: int | None = None
) -> DataFrame:
    """The cutpoints of ``f``, highest first; with a ``denominator``, on a scale of that length."""
    return _measure_cutpoints(features, "f", denominator)


def monetary_quartiles(features: DataFrame, tiles: int = 4) -> DataFrame:
    """The greatest spend in each of ``tiles`` equal groups of customers, top spenders first.

    The groups are those of SQL's ``ntile``, but no task has to sort all customers.
    """
    tiled = ntile_counts_desc(
        _unpivot_measures(features, ["m"]), "merit", tiles, ["measure"]
    )
    return tiled.groupBy("tile").agg(F.max("merit").alias("upper_bound"))


def quartile_thresholds(features: DataFrame) -> Thresholds:
    """Thresholds at the exact quartiles of the data. This runs a job that returns nine numbers.

    A customer then scores 4 if less than a quarter of all customers are strictly better, 3 if
    less than half are, and so on. Features must not be null.
    """
    spans = rank_distinct_values_desc(
        _unpivot_measures(features, MEASURES), "merit", ["measure"]
    )
    last_of_quarter = integer_divide(F.col("total") * F.col("quarter") - 1, F.lit(4))
    cuts = (
        spans.withColumn("quarter", F.explode(F.lit([1, 2, 3])))
        .filter((last_of_quarter - F.col("ahead")).between(0, F.col("ties") - 1))
        .select("measure", "quarter", _original_measure_value())
        .collect()
    )
    limits: dict[str, tuple[int, ...]] = {}
    for measure, _, value in sorted(cuts):
        limits[measure] = (*limits.get(measure, ()), value)
    return Thresholds(**limits)


def cutpoint_thresholds(
    recency: DataFrame, frequency: DataFrame, spend: DataFrame
) -> Thresholds:
    """Thresholds at the inner cut points, and at the tops of the lower spend quartiles.

    This runs jobs that return a few rows. A threshold that is missing is never met.
    """
    r, f = (
        dict(cuts.select("mark", "cut_value").collect())
        for cuts in (recency, frequency)
    )
    m = dict(spend.collect())
    inner = QUARTILE_PERCENTS[1:-1]
    return Thresholds(
        tuple(map(r.get, inner)), tuple(map(f.get, inner)), tuple(map(m.get, (2, 3, 4)))
    )


def rfm_scores(
    features: DataFrame,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
    weights: Sequence[float] = (1, 1, 1),
) -> DataFrame:
    """Add the three scores, the ``rfm_code``, and ``rfm_score``, their weighted whole sum."""
    scored = features.withColumns(
        {
            score: thresholds.score(name, F.col(name))
            for score, name in zip(SCORES, MEASURES)
        }
    )
    weighted = sum(
        F.col(score) * F.lit(weight).cast("decimal(18,6)")
        for score, weight in zip(SCORES, weights, strict=True)
    )
    return scored.withColumns(
        {
            "rfm_code": F.concat(*[F.col(score).cast("string") for score in SCORES]),
            "rfm_score": F.round(weighted).cast("int"),
        }
    )


def rfm_distribution(scores: DataFrame) -> DataFrame:
    """The number of customers with each code, best code first."""
    counts = scores.groupBy("rfm_code").agg(F.count("cust_id").alias("customers"))
    return counts.orderBy(F.desc("rfm_code"))


def rfm_segments(scores: DataFrame, segments: CodeMapping = SEGMENTS) -> DataFrame:
    """Each customer's code and marketing segment. Spend never changes the segment."""
    return scores.select("cust_id", "rfm_code", _segment(segments))


def rfm_study(scores: DataFrame) -> DataFrame:
    """Each customer's figures, code and segment, and how many customers share that code.

    There are 64 codes, so their counts travel as one value and the customers are not shuffled.
    """
    counts = F.map_from_entries(F.collect_list(F.struct("rfm_code", "customers")))
    of_code = rfm_distribution(scores).agg(counts).scalar()[F.col("rfm_code")]
    return scores.select(
        "cust_id",
        *MEASURES,
        "rfm_code",
        _segment(SEGMENTS),
        of_code.alias("code_customers"),
    )


def rfm_members(scores: DataFrame, code: int | str) -> DataFrame:
    """The customers who have one code."""
    return scores.filter(F.col("rfm_code") == str(code)).select("cust_id")


def segment_migration(
    days: DataFrame,
    earlier: DateRange,
    later: DateRange,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Customers counted by their segment in two windows, from one pass over the purchases."""

    def segment_in(window: DateRange) -> Column:
        day = F.when(window.contains("sale_date"), F.col("sale_date"))
        r_score = thresholds.score(
            "r", F.datediff(date_literal(window.end), F.max(day))
        )
        f_score = thresholds.score("f", count_distinct_dates(day))
        segment = decode(
            (r_score * 10 + f_score).cast("string"), SEGMENTS, OTHER_SEGMENT
        )
        return F.when(F.count(day) > 0, segment).otherwise(INACTIVE_SEGMENT)

    return (
        days.filter(earlier.contains("sale_date") | later.contains("sale_date"))
        .groupBy("cust_id")
        .agg(
            segment_in(earlier).alias("from_segment"),
            segment_in(later).alias("to_segment"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
    )


def _segment(segments: CodeMapping) -> Column:
    return decode(F.substring("rfm_code", 1, 2), segments, OTHER_SEGMENT).alias(
        "segment"
    )


def _measure_cutpoints(
    features: DataFrame, measure: str, scale: int | None
) -> DataFrame:
    if scale is None:
        return rank_cutpoints(features, [measure])
    return fixed_scale_cutpoints(features, {measure: scale})


def _rank_cutpoint_candidates(
    features: DataFrame, measures: Sequence[str], scale: Column
) -> DataFrame:
    """Each distinct value with its rank on ``scale``, once for every mark.

    Recency and frequency have at most one distinct value per day of the window.
    """
    rank = F.row_number().over(Window.partitionBy("measure").orderBy(F.desc("merit")))
    marks = F.map_from_arrays(
        F.lit(list(QUARTILE_PERCENTS)), F.lit(list(FIXED_SCALE_PERCENTS))
    )
    return (
        _unpivot_measures(features, measures)
        .distinct()
        .withColumns(
            {"cut_value": _original_measure_value(), "value_rank": rank, "scale": scale}
        )
        .withColumn("rank_pct", divide_half_up("value_rank", "scale", 100).cast("int"))
        .select("*", F.explode(marks).alias("mark", "percent"))
    )


def _unpivot_measures(features: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per customer and measure. ``merit`` is the value, negated where low is good."""
    merits = [
        (-F.col(name) if name == "r" else F.col(name)).cast("long").alias(name)
        for name in measures
    ]
    return features.select(merits).unpivot([], list(measures), "measure", "merit")


def _original_measure_value() -> Column:
    return F.when(F.col("measure") == "r", -F.col("merit")).otherwise(F.col("merit"))
