"""Map the warehouse's string codes to report labels."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

CodeMapping = Mapping[str, Sequence[str]]

# Loyalty tiers, highest first, mapped to the four-character prefixes of their grade codes.
TIER_PREFIXES: CodeMapping = {
    "AVE": ("1111", "1112", "1113", "1119"),
    "MVG_L": ("1221",),
    "MVG_P": ("1222",),
    "MVG_C": ("1223",),
    "MVG_A": ("1224",),
    "VIP+": ("1551",),
    "VIP": ("1552",),
}
NO_TIER = "NON_EXCLL"
RANKED_TIERS = tuple(
    f"{rank}.{name}" for rank, name in enumerate([*TIER_PREFIXES, NO_TIER], 1)
)
RANKED_NO_TIER = RANKED_TIERS[-1]

# Discount allowance grades mapped to their codes. This scheme is separate from the loyalty tiers.
ALLOWANCE_GRADES: CodeMapping = {
    "AVE-BLACK": ("19",),
    "AVE-EMERALD": ("21",),
    "AVE-PURPLE1": ("2A",),
    "AVE-PURPLE2": ("22",),
    "AVE-PURPLE3": ("2B",),
    "AVE-PURPLE4": ("23",),
    "AVE-ORANGE": ("24", "25", "26"),
    "AVE-GREEN1": ("5A",),
    "AVE-GREEN2": ("51",),
    "AVE-GREEN3": ("52",),
    "PRE-GREEN": ("53",),
}
NO_ALLOWANCE_GRADE = "Customer"

# Placeholder card number that tills use for walk-in customers, and the head office store code.
HOUSE_CARD = "9999999999999"
HEAD_OFFICE = "0000"

# Sex codes for male and female, the two sentinel codes for unknown, and labels for unknown values.
MALE = "1"
FEMALE = "2"
UNKNOWN_SEX_CODES = ("#", "~")
UNKNOWN_SEX = "99"
UNKNOWN_AGE = "99s"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def list_codes(mapping: CodeMapping) -> list[str]:
    """Return all codes in ``mapping`` as a flat list."""
    return [code for codes in mapping.values() for code in codes]


def decode(
    code: Column | str, mapping: CodeMapping, default: str | None = None
) -> Column:
    """Look up the label for ``code`` in ``mapping``; use ``default`` for unmapped or null codes."""
    # Pass the mapping as a single JSON literal, which Spark constant-folds into a map.
    labels_json = json.dumps(
        {key: name for name, codes in mapping.items() for key in codes}
    )
    label = F.try_element_at(
        F.from_json(F.lit(labels_json), "map<string, string>"), code
    )
    return F.coalesce(label, F.lit(default))


def tier_label(
    code: Column | str, ranked: bool = False, default: str | None = NO_TIER
) -> Column:
    """Return the loyalty tier for a grade code. ``ranked`` adds a rank prefix for sorting."""
    mapping = TIER_PREFIXES
    if ranked:
        mapping = dict(zip(RANKED_TIERS, TIER_PREFIXES.values()))
        default = default and f"{len(RANKED_TIERS)}.{default}"
    return decode(F.substring(code, 1, 4), mapping, default)


def is_tiered(code: Column | str) -> Column:
    """Return whether a grade code belongs to a tier, or null for a null code.

    Prefix predicates are pushed down to the Parquet scan, unlike substring comparisons.
    """
    code = as_column(code)
    return reduce(
        or_, (code.startswith(prefix) for prefix in list_codes(TIER_PREFIXES))
    )


def allowance_tier_label(code: Column | str) -> Column:
    """Return the allowance grade for a two-character grade code."""
    return decode(code, ALLOWANCE_GRADES, NO_ALLOWANCE_GRADE)


def parse_integer_code(code: Column | str) -> Column:
    """Parse a string code as an integer (``045`` becomes 45), returning null if it is invalid.

    Each failed ``try_cast`` incurs a JVM exception, and some cards have sentinel values in every
    row, so a regex filters those values out before the cast.
    """
    code = as_column(code)
    return F.when(code.rlike(r"^\s*[+-]?\d+\s*$"), code.try_cast("long"))


def parse_age(age_cd: Column | str) -> Column:
    """Return the age in years, or null if the code is not an integer from 0 to 99."""
    age = parse_integer_code(age_cd)
    return F.when(age.between(0, 99), age)


def age_band(age_cd: Column | str) -> Column:
    """Bucket ages: ``10s`` for 0 to 19, then by decade up to ``90s``, and ``99s`` otherwise."""
    decade_labels = F.lit([f"{max(decade, 1)}0s" for decade in range(10)])
    return F.coalesce(
        F.get(decade_labels, (parse_age(age_cd) / 10).cast("int")), F.lit(UNKNOWN_AGE)
    )


def clean_sex(sex_cd: Column | str) -> Column:
    """Normalize both unknown sex codes to ``UNKNOWN_SEX``, preserving nulls."""
    sex_cd = as_column(sex_cd)
    return F.when(sex_cd.isin(*UNKNOWN_SEX_CODES), UNKNOWN_SEX).otherwise(sex_cd)


def pad_code(code: Column | str, width: int = 4) -> Column:
    """Zero-pad a store, till or receipt number to ``width``. Longer values are truncated."""
    return F.lpad(as_column(code).cast("string"), width, "0")


def is_card_number(cust_id: Column | str) -> Column:
    """Return whether the value is exactly 13 ASCII digits. The result is never null."""
    return F.coalesce(as_column(cust_id).rlike(r"\A[0-9]{13}\z"), F.lit(False))
