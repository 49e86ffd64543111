"""Allow or block URLs using rules, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.tasks import deterministic_rand, clean_text, make_temp_column_name
from patronage.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_SUFFIX_TYPES = ("top_level", "domain", "extension")
_NUM_FOLDS = 5
# Each suffix statistics row holds three numbers, so this caps the broadcast at a few tens of MB.
_MAX_BROADCAST_ROWS = 1_000_000
_TRAINING_ROWS_PER_TASK = 20_000


def split_urls(df: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``; both are empty if it is null or has no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    """
    return df.withColumns({"host": _extract_host(), "path": _extract_path()})


def apply_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Apply :func:`split_urls`, then add the longest matching ``rule`` and its ``verdict``.

    ``rules`` maps a host and path prefix such as ``example.com/en/`` to ``allow`` or ``block``. A
    rule matches its host and all subdomains when the URL path starts with its prefix. Ties go to
    the rule with the longer host. Both columns are null if no rule matches.
    """
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"rules either allow or block, not {sorted(invalid_verdicts)}")
    match_exprs = []
    dotted_host = F.concat(F.lit("."), "host")
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        host, slash, path = rule.partition("/")
        is_match = dotted_host.endswith(f".{host.lower()}") & F.col("path").startswith(
            slash + path
        )
        match_exprs.append(F.when(is_match, F.array(F.lit(rule), F.lit(rules[rule]))))
    best_match = F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    return split_urls(df).withColumns({"rule": best_match[0], "verdict": best_match[1]})


def lexical_features() -> dict[str, Column]:
    """Return named feature expressions derived only from the ``url`` string."""
    url = clean_text("url")
    host = _extract_host()
    path = _extract_path()
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": count_matches(url, "[0-9]")
        / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "parameters": count_matches(query, "[^&]+"),
        "parameter_values": count_matches(query, "=[^&]+"),
    }


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted tree classifier and the suffix statistics it uses as features.

    With single-class training data, ``trees`` is None and every URL is scored as ``block_rate``.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float


def fit_url_model(
    labelled_df: DataFrame,
    max_training_rows: int = 100_000,
    trees: int = 15,
    max_depth: int = 4,
) -> UrlModel:
    """Train on ``labelled_df (url, verdict)``, ignoring verdicts other than allow and block.

    Suffix statistics (row count and block rate per top-level domain, domain and file extension)
    use all labelled rows. The trees are fitted on a hash-based sample of at most
    ``max_training_rows`` distinct rows. With no labels, the model allows every URL.
    """
    train_df = labelled_df.filter(F.col("verdict").isin(ALLOW, BLOCK))
    label = (F.col("verdict") == BLOCK).cast("double").alias("label")
    train_df = materialize(
        train_df.select(clean_text("url").alias("url"), label).distinct(), "url-labels"
    )
    num_rows, block_rate = train_df.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()
    model = UrlModel(None, _compute_suffix_statistics(train_df, block_rate), block_rate)
    if block_rate in (0.0, 1.0):
        return model

    sample_key = deterministic_rand("url", "label")
    sample_df = train_df.filter(
        sample_key <= (1.2 * max_training_rows + 30) / num_rows
    ).orderBy(sample_key)
    num_partitions = math.ceil(
        min(num_rows, max_training_rows) / _TRAINING_ROWS_PER_TASK
    )
    sample_df = _with_features(
        sample_df.limit(max_training_rows).repartition(num_partitions),
        model,
        "features",
    )
    sample_df = materialize(
        sample_df.select("features", "label"), "url-features"
    ).coalesce(num_partitions)
    classifier = GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0)
    return UrlModel(classifier.fit(sample_df), model.suffixes, block_rate)


def score_urls(df: DataFrame, model: UrlModel) -> DataFrame:
    """Add the ``block_probability`` of each ``url``. Null URLs are scored as empty strings."""
    if model.trees is None:
        return df.withColumn("block_probability", F.lit(model.block_rate))
    features_col = make_temp_column_name(df, "features")
    probability_col = make_temp_column_name(df, "chances")
    gbt_model = (
        model.trees.copy()
        .setFeaturesCol(features_col)
        .setProbabilityCol(probability_col)
    )
    gbt_model = gbt_model.setRawPredictionCol("").setPredictionCol("")
    scored_df = gbt_model.transform(_with_features(df, model, features_col))
    return scored_df.withColumn(
        "block_probability", vector_to_array(F.col(probability_col))[1]
    ).drop(features_col, probability_col)


def classify_urls(
    df: DataFrame, rules: Mapping[str, str], model: UrlModel
) -> DataFrame:
    """Classify each URL using :func:`apply_rules` and :func:`score_urls`.

    A URL with no matching rule is blocked if its block probability exceeds 0.5. All rows are
    preserved, including duplicates. Output columns replace existing columns of the same name.
    """
    predicted_verdict = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    scored_df = score_urls(apply_rules(df, rules), model)
    return scored_df.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def _extract_host() -> Column:
    host = F.regexp_extract(clean_text("url"), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _extract_path() -> Column:
    return F.regexp_extract(clean_text("url"), "://[^/?#]*([^?#]*)", 1)


def _entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy of ``text``, in bits."""

    def compute_entropy(text: Column) -> Column:
        def char_probability(character: Column) -> Column:
            return 1 - F.length(F.replace(text, character)) / F.length(text)

        probs = F.transform(
            F.array_remove(F.array_distinct(F.split(text, "")), ""), char_probability
        )
        return F.aggregate(probs, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))

    # Bind the text to a lambda argument so it is evaluated once rather than per character.
    return F.transform(F.array(text), compute_entropy)[0]


def _suffix_keys() -> dict[str, Column]:
    extension = F.regexp_extract(_extract_path(), r"\.([^./]*)\z", 1)
    values = (
        F.substring_index(_extract_host(), ".", -1),
        F.substring_index(_extract_host(), ".", -2),
        extension,
    )
    return {
        suffix_type: F.xxhash64(F.lit(suffix_type), value)
        for suffix_type, value in zip(_SUFFIX_TYPES, values)
    }


def _assign_fold() -> Column:
    return F.pmod(F.xxhash64(clean_text("url")), F.lit(_NUM_FOLDS)).cast("int")


def _compute_suffix_statistics(labelled_df: DataFrame, block_rate: float) -> DataFrame:
    """Compute out-of-fold counts and smoothed block rates (target encoding) per suffix and fold.

    This prevents label leakage and salts frequent suffixes across several join keys.
    """
    suffix = F.explode(F.array(*_suffix_keys().values())).alias("suffix")

    def aggregate_out_of_fold(fold: int) -> Column:
        label = F.when(F.col("fold") != fold, F.col("label"))
        smoothed_rate = (F.coalesce(F.sum(label), F.lit(0.0)) + block_rate) / (
            F.count(label) + 1
        )
        join_key = F.xxhash64("suffix", F.lit(fold))
        return F.struct(
            join_key.alias("key"),
            F.count(label).alias("seen"),
            smoothed_rate.alias("blocked"),
        )

    stats_df = (
        labelled_df.select(suffix, _assign_fold().alias("fold"), "label")
        .groupBy("suffix")
        .agg(F.array(*map(aggregate_out_of_fold, range(_NUM_FOLDS))).alias("folds"))
        .select(F.inline("folds"))
    )
    stats_df = materialize(stats_df, "url-suffixes")
    return (
        F.broadcast(stats_df) if stats_df.count() <= _MAX_BROADCAST_ROWS else stats_df
    )


def _with_features(df: DataFrame, model: UrlModel, output_col: str) -> DataFrame:
    features, temp_cols = list(lexical_features().values()), []
    for suffix_type, suffix in _suffix_keys().items():
        key_col, count_col, rate_col = (
            make_temp_column_name(df, f"{suffix_type}_{c}")
            for c in model.suffixes.columns
        )
        stats_df = model.suffixes.toDF(key_col, count_col, rate_col)
        df = df.join(
            stats_df, F.xxhash64(suffix, _assign_fold()) == F.col(key_col), "left"
        )
        features += [
            F.coalesce(count_col, F.lit(0)),
            F.coalesce(rate_col, F.lit(model.block_rate)),
        ]
        temp_cols += [key_col, count_col, rate_col]
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return df.withColumn(output_col, vector).drop(*temp_cols)
