"""Test near-duplicate text detection against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import families, queries, queries_sql
from patronage.llm.lsh_forest import (
    LSHForestConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_prefix_neighbours,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    find_connected_components,
    spaced_words,
    query_by_id,
)


def brute_force_dedup(texts, config):
    size = config.shingle_words
    threshold = Fraction(str(config.threshold))
    shingle_sets = [
        {
            " ".join(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in map(spaced_words, texts)
    ]
    pairs = combinations([i for i, shingles in enumerate(shingle_sets) if shingles], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = find_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate(text, num_edits, seed):
    """Generate a near duplicate, using few replacement words and positions so copies share edits."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(0, len(words), 5)] = rng.choice("stuvwxyz")
    return " ".join(words)


def test_exact_threshold_transitive_matches_and_extreme_text_lengths(spark):
    words = [f"t{i}" for i in range(200)]
    texts = [" ".join(words[:n]) for n in (22, 19, 15)]
    texts += [" ".join(words[50 + 3 * i : 100 + 3 * i]) for i in (5, 0, 3, 1, 4, 2)]
    texts += [
        "a b",
        "A \n B",
        "b a",
        "a b a",
        "a",
        generate_text(1, 250_000),
        generate_text(1, 240_000),
    ]
    texts += EDGE_CASE_TEXTS * 2
    config = LSHForestConfig(shingle_words=3, threshold=0.85)
    actual = sorted(
        map(tuple, find_near_duplicates(documents(spark, texts), config).collect())
    )
    assert actual == brute_force_dedup(texts, config)
    assert [row[2] for row in actual[:9]] == [0, 0, 2] + [3] * 6


@pytest.mark.parametrize(
    "forest",
    [LSHForestConfig(3, 0.85, block_shingles=3000), LSHForestConfig()],
    ids="35",
)
def test_large_cluster_near_threshold_matches_brute_force(spark, forest):
    original = generate_text(2, 150)
    template = generate_text(3, 100)
    texts = [
        make_near_duplicate(original, 2 + seed % 5, seed) for seed in range(260)
    ] + [original] * 120
    texts += [
        f"{template} {generate_text(seed // 2, 40 + seed % 2)}"
        for seed in range(20, 140)
    ]
    expected = brute_force_dedup(texts, forest)
    assert (
        sorted(find_near_duplicates(documents(spark, texts), forest).collect())
        == expected
    )
    assert 20 < sum(kept for *_, kept in expected[:260]) < 200


def test_skips_pairwise_comparison_of_documents_sharing_only_a_template(
    spark, monkeypatch
):
    template = generate_text(5, 200)
    config = LSHForestConfig(3, 0.85, block_shingles=5000)
    candidate_counts = []
    texts = [f"{template} {generate_text(seed, 25)}" for seed in range(10, 310)]
    texts += [f"{text} again" for text in texts[:20]]
    open_comparisons = families.open_comparisons

    def spy_open_comparisons(*args):
        candidates_df = open_comparisons(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(families, "open_comparisons", spy_open_comparisons)
    actual = sorted(find_near_duplicates(documents(spark, texts), config).collect())
    assert (
        actual == brute_force_dedup(texts, config)
        and sum(row.kept for row in actual) == 300
    )
    assert 0 < candidate_counts[0] <= 2 * 20 + 2 * len(texts)


def test_root_bucket_spanning_tasks_forms_one_component(spark):
    texts = [f"{generate_text(4, 200)} end{i}" for i in range(2500)]
    actual = (
        find_near_duplicates(documents(spark, texts))
        .groupBy("component_id")
        .count()
        .collect()
    )
    assert actual == [(0, 2500)]


def test_oversized_regions_use_longer_prefixes():
    keys = np.array(
        [[1, 1], [1, 2], [1, 3], [2, 1], [2, 1], [2, 1], [2, 2], [2, 3]], np.uint8
    )
    config = LSHForestConfig(trees=2, root_depth=1, region_size=3)
    actual = find_prefix_neighbours(keys[:, 0], keys, np.array([0] * 7 + [1]), config)
    *neighbour_pairs, centre_pairs = [
        set(zip(left.tolist(), right.tolist())) for left, right in actual
    ]
    assert neighbour_pairs == [
        {(0, 1), (1, 2), (3, 4), (4, 5), (5, 6), (6, 7)},
        {(0, 2), (3, 5)},
        set(),
    ]
    assert centre_pairs == {(row, 7) for row in range(3, 8)}


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (5, "a"),
        (5, "a"),
        (7, "a"),
        (7, "b"),
        (9, "b"),
        (None, "a"),
        (None, "a"),
        (1, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    docs_df = docs_df.withColumns(
        {name: F.lit("x") for name in ("kept", "gone", "place", "digest")}
    )
    actual = Counter(
        (row.doc_id, row.component_id, row.kept)
        for row in find_near_duplicates(docs_df).collect()
    )
    assert actual == {
        (5, 5, True): 2,
        (7, 5, False): 2,
        (9, 5, False): 1,
        (None, None, True): 2,
        (1, 1, True): 1,
    }
    expected = Counter(
        (*row, *"xxxx") for row in [(5, "a"), (None, "a"), (None, "a"), (1, None)]
    )
    assert Counter(map(tuple, drop_near_duplicates(docs_df).collect())) == expected


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, medium):
    actual = collect_by_id(queries.near_duplicate_documents(spark, medium))
    assert actual == query_by_id(queries_sql.NEAR_DUPLICATE_DOCUMENTS, medium)
    assert not all(row["kept"] for row in actual.values())
