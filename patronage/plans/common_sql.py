"""DuckDB fragments shared by the SQL job definitions."""

HAS_SNAPSHOT = "purchase_line SEMI JOIN customer_month USING (cust_id, ym)"
HAS_SNAPSHOT_AND_ITEM = f"{HAS_SNAPSHOT} JOIN store_item USING (store_cd, item_cd)"

# Four-character grade code prefixes for each tier, highest tier first.
_TIER_GRADE_CODES = {
    "AVE": ["1111", "1112", "1113", "1119"],
    "MVG_L": ["1221"],
    "MVG_P": ["1222"],
    "MVG_C": ["1223"],
    "MVG_A": ["1224"],
    "VIP+": ["1551"],
    "VIP": ["1552"],
    "NON_EXCLL": [],
}
_TIER_NAMES = list(_TIER_GRADE_CODES)
_TIER_RANKS = {
    code: rank
    for rank, codes in enumerate(_TIER_GRADE_CODES.values(), 1)
    for code in codes
}


def tier_rank(grade: str) -> str:
    """Return SQL for a grade code's tier rank, from 1 (highest) to 8 (no tier)."""
    return f"coalesce(map_extract_value(MAP {_TIER_RANKS}, left({grade}, 4)), 8)"


def tier(grade: str) -> str:
    """Return SQL that maps a grade code to its tier name."""
    return f"{_TIER_NAMES}[{tier_rank(grade)}]"


def tier_label_for_rank(rank: str) -> str:
    """Return SQL that maps a rank to its rank-prefixed tier label, such as ``1.AVE``."""
    return f"({rank} || '.' || {_TIER_NAMES}[{rank}])"


def ranked_tier(grade: str) -> str:
    """Return SQL that maps a grade code to its rank-prefixed tier label."""
    return tier_label_for_rank(tier_rank(grade))


def tiered(grade: str) -> str:
    """Return SQL that checks whether a grade code has a tier."""
    return f"({tier_rank(grade)} < 8)"


def try_cast_integer(code: str) -> str:
    """Return SQL that casts a code to BIGINT, or to null if it is not a valid integer."""
    return rf"if(regexp_full_match({code}, '\s*[+-]?\d+\s*'), try_cast({code} AS BIGINT), NULL)"


def age_band(age_cd: str) -> str:
    """Return SQL that maps an age code to its age band."""
    age = try_cast_integer(age_cd)
    return f"if({age} BETWEEN 0 AND 99, greatest({age} // 10, 1) || '0s', '99s')"


def clean_sex(sex_cd: str) -> str:
    """Return SQL that normalizes the unknown sex codes to ``99``."""
    return f"if({sex_cd} IN ('#', '~'), '99', {sex_cd})"


def nearest(numerator: str, denominator: str) -> str:
    """Return SQL for integer division rounded to the nearest integer, with ties away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    return f"({dividend} // {divisor} + (2 * ({dividend} % {divisor})) // {divisor})"


def with_cohort_columns(
    query: str, entry_condition: str = "true", by: str = "cust_id"
) -> str:
    """Return SQL that adds ``first_date``, ``cohort`` and ``period_index`` to ``query``."""
    return f"""(
        SELECT *, strftime(first_date, '%Y%m') AS cohort,
               floor((sale_date - first_date) / 30)::INTEGER AS period_index
        FROM (SELECT *, min(sale_date) FILTER ({entry_condition}) OVER (PARTITION BY {by}) AS first_date
              FROM ({query}))
    )"""


SINGLE_STORE_LINES = f"""
    FROM {HAS_SNAPSHOT}
    WHERE ym BETWEEN '202007' AND '202206' AND store_cd = '0001' AND channel_cd = '1'"""
_MAIN_STORE_LINES = f"""
    FROM {HAS_SNAPSHOT_AND_ITEM}
    WHERE ym BETWEEN '202009' AND '202208' AND store_cd IN ('0001', '0002', '0005')
      AND channel_cd = '1'"""
HOME_GOODS_LINES = (
    f"{_MAIN_STORE_LINES} AND field_cd IN ('13', '14') AND team_cd IN ('41', '45')"
)
FOOD_LINES = (
    f"{_MAIN_STORE_LINES} AND field_cd = '22' AND team_cd IN ('34', '39', '40')"
)
TIERED_FASHION_LINES = f"""
    FROM {HAS_SNAPSHOT_AND_ITEM}
    WHERE ym BETWEEN '202008' AND '202207' AND {tiered("grade_cd")} AND field_cd = '16'
      AND team_cd || '/' || pc_cd IN ('13/B', '14/A')"""
CROSS_CATEGORY_LINES = f"""
    FROM {HAS_SNAPSHOT_AND_ITEM} WHERE ym BETWEEN '202103' AND '202208' AND biz_type_cd = '01'"""
IS_LUXURY = "field_cd = '12' AND team_cd IN ('52', '53')"
LUXURY_LINES = f"{CROSS_CATEGORY_LINES} AND {IS_LUXURY}"
