"""Test the string kernel against a reference implementation and the classifier on held-out text."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.llm import queries
from patronage.llm.language_id import (
    Landmarks,
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)
from tests.llm.support import collect_by_id, documents, get_executed_plan

PASSAGES = ["The cat sat.", "Ça été à l'école", "der Hund bellt", "한국어 문장"]
TEXTS = ["the CAT", "", "ÉCOLE 42", "x", "der der der", "국어"]


def kernel(left, right, max_n):
    def extract_ngrams(text):
        data = (
            re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text.lower()}".encode())
            + b" " * max_n
        )
        return {
            data[i : i + n]
            for n in range(1, max_n + 1)
            for i in range(len(data) - n + 1)
        }

    return len(extract_ngrams(left) & extract_ngrams(right)) / math.sqrt(
        len(extract_ngrams(left)) * len(extract_ngrams(right))
    )


@pytest.fixture(scope="module")
def model(spark, small):
    return fit_language_model(
        queries.read_corpus_table(spark, small, "documents"), rows_per_language=15
    )


@pytest.mark.parametrize("longest", [1, 4, 6])
def test_kernel_counts_shared_ngrams_of_all_lengths(longest):
    expected = [
        [kernel(text, passage, longest) for passage in PASSAGES] for text in TEXTS
    ]
    actual = Landmarks(pa.array(PASSAGES), longest).kernel(pa.array(TEXTS))
    assert actual == pytest.approx(np.array(expected))


def test_margins_match_kernel_expansion():
    basis = Landmarks(pa.array(PASSAGES), 4)
    coefficients = np.random.default_rng(0).standard_normal((len(PASSAGES), 2))
    margins = LanguageModel(("a", "b"), basis, basis.gram_weights(coefficients)).margins
    expansion = basis.kernel(pa.array(TEXTS)) @ coefficients
    assert margins(pa.array(TEXTS)) == pytest.approx(expansion, abs=1e-5)


def test_tie_resolves_to_first_language():
    basis = Landmarks(pa.array(PASSAGES), 4)
    tied_model = LanguageModel(
        ("aa", "bb"), basis, basis.gram_weights(np.zeros((4, 2)))
    )
    assert [column[0] for column in tied_model.predict(pa.array(["cat"]))] == [
        "aa",
        0.5,
    ]


def test_held_out_accuracy(spark, medium):
    labels_df = queries.read_corpus_table(spark, medium, "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.document_languages(spark, medium).join(labels_df, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out & (predictions.lang_pred != "und")]
    assert (
        len(predictions) == labels_df.count()
        and 0.2 < predictions.held_out.mean() < 0.3
    )
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() > 0.97 and predictions.score.between(0, 1).all()


def test_handles_edge_case_texts_and_column_name_collisions(spark, small, model):
    german = queries.read_corpus_table(spark, small, "documents").where(
        "lang = 'de' AND n_chars > 900"
    )
    german = german.first().text
    texts = [
        None,
        "",
        "12 + 3 😀",
        "全然違う文字の文章です",
        german,
        german,
        german * 1500,
    ]
    docs_df = documents(spark, texts).withColumns(
        {c: F.lit("x") for c in ("score", "found", "accepted")}
    )
    identified_df = identify_languages(docs_df, model)
    rows = collect_by_id(identified_df)
    assert [(rows[i]["lang_pred"], rows[i]["score"]) for i in range(3)] == [
        ("und", 0)
    ] * 3
    assert rows[3]["lang_pred"] in model.languages and rows[3]["score"] < 0.4
    assert all(
        rows[i]["lang_pred"] == "de" and rows[i]["found"] == "x" for i in (4, 5, 6)
    )
    filtered_df = filter_identified_languages(docs_df, model)
    assert (
        filtered_df.drop("text").collect()
        == docs_df.where("doc_id > 3").drop("text").collect()
    )
    assert (
        "Exchange" not in get_executed_plan(identified_df)
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize("rows", [[], [("text", None), (None, "en"), ("123", "en")]])
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert identify_languages(documents(spark, ["text"]), model).first()[2:] == (
        "und",
        0,
    )


def test_duplicates_do_not_dominate_training_sample(spark):
    rows = [("aaa aab", "a")] * 900 + [
        ("AAA AAB", "a"),
        ("xxy xyy", "a"),
        ("mno onm", "b"),
    ]
    model = fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"), 3
    )
    assert list(model.predict(pa.array(["xxy", "aab", "onm"]))[0]) == ["a", "a", "b"]
