"""Which buying teams customers shop together."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.skew import join_skewed_to_summary
from patronage.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metric,
)


def team() -> Column:
    """An item's ``team`` as ``field/team``, since team codes recur across fields; else null."""
    return F.concat("field_cd", F.lit("/"), "team_cd").alias("team")


def build_team_baskets(days: DataFrame) -> DataFrame:
    """The set of ``teams`` of each customer and day, from purchase days by :func:`team`.

    A basket can hold no more than the chain's few dozen teams.
    """
    filed = days.dropna(subset="team")
    return filed.groupBy("cust_id", "sale_date").agg(
        F.collect_set("team").alias("teams")
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_support: float, min_baskets: int
) -> DataFrame:
    """Every set of two or more teams that lies in enough baskets, grown one team at a time.

    Each frequent set keeps the ``rest`` of the baskets that hold it: their later teams, without
    those that cannot extend it. Equal rests are folded into one row with a weight, so the subsets
    of a large basket are never listed for each basket. All steps are joins and sums, which spread
    and spill.
    """
    weight = F.sum("baskets").alias("baskets")
    start = F.array().cast("array<string>").alias("teams")
    rests = baskets.groupBy(F.sort_array("teams").alias("rest")).agg(
        F.count("*").alias("baskets")
    )
    rests, total = materialize_with_metric(
        rests.select(start, "*"), "baskets", F.sum("baskets")
    )
    needed = max(min_baskets, math.ceil(Fraction(str(min_support)) * (total or 0)), 1)

    levels = []
    extended = F.array_append("teams", F.col("next")).alias("teams")
    while True:
        counted = rests.select("*", F.explode("rest").alias("next")).groupBy(
            "teams", "next"
        )
        frequent = counted.agg(weight).filter(F.col("baskets") >= needed)
        frequent, found = materialize_with_metric(frequent, "team-sets", F.count("*"))
        levels.append(frequent.select(extended, "baskets"))
        if found < 2:
            break
        followers = frequent.groupBy("teams").agg(
            F.collect_list("next").alias("followers")
        )
        later = F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest")
        grown = (
            join_skewed_to_summary(rests, followers, ["teams"])
            .withColumn("rest", F.sort_array(F.array_intersect("rest", "followers")))
            .select("*", F.posexplode("rest").alias("place", "next"))
            .filter(F.col("place") + 1 < F.size("rest"))
            .groupBy(extended, later)
            .agg(weight)
        )
        earlier = rests
        rests = materialize(grown, "baskets")
        delete_materialized(earlier)

    sets = reduce(DataFrame.union, levels).filter(F.size("teams") > 1)
    return sets.select(
        F.array_join("teams", ",").alias("teams"),
        F.size("teams").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(total or 0)).alias("support"),
    )
