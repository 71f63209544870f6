import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from starloom.llm.queries import predict_document_languages, read_table
from starloom.llm.svm import OneVersusOne, SparseVector, fit_linear_svm
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import data_folder, create_df, collect_sorted

# Synthetic alphabets. Languages in the same family share most of their letters.
LETTERS = {
    "da": "aeiknrstø",
    "sv": "aeiknrstö",
    "es": "aodlmpuñ",
    "pt": "aodlmpuç",
    "xx": "абвгде",
}


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (prose(seed, 40, letters), lang)
        for lang, letters in LETTERS.items()
        for seed in range(30)
    ]
    invalid_rows = [(None, "fi"), ("123", "fi"), (prose(0, 40), None)]
    return train_language_model(
        create_df(
            spark,
            "text string, lang string",
            labelled_rows + labelled_rows[:1] * 200 + invalid_rows,
        )
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert model.families.classes == ("", "germanic", "romance")
    assert [classifier.classes for classifier in model.languages] == [
        ("xx",),
        ("da", "sv"),
        ("es", "pt"),
    ]
    held_out = [
        (prose(seed, 25, letters).upper(), lang)
        for lang, letters in LETTERS.items()
        for seed in range(50, 70)
    ]
    predictions = identify_languages(
        create_df(spark, "text string, lang string", held_out), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_the_full_text(spark, model):
    text = f"{prose(1, 30_000, LETTERS['da'])} {prose(2, 150_000, LETTERS['pt'])}"
    assert (
        identify_languages(create_df(spark, "text string", [(text,)]), model)
        .first()
        .lang_pred
        == "pt"
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, "12 -- ½ \U0001f3d5"), (2, prose(99, 30, LETTERS["sv"]))],
    )
    predictions = identify_languages(
        docs_df.withColumn("score", F.lit("old")), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in LETTERS
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert (
        {row.doc_id for row in filtered_df.collect()}
        == {row.doc_id for row in predictions if row.score >= 0.5}
        >= {2}
    )


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = train_language_model(create_df(spark, "text string, lang string", []))
    assert collect_sorted(
        identify_languages(create_df(spark, "text string", [("word",)]), empty_model)
    ) == [("word", "und", 0)]
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_filtering_unlabelled_corpus_drops_only_texts_without_letters(spark):
    unlabelled_df = create_df(
        spark,
        "text string, lang string",
        [("word", None), ("東京", None), ("404", None), (None, None)],
    )
    assert collect_sorted(
        filter_by_language_score(unlabelled_df, train_language_model(unlabelled_df))
    ) == [("word", None), ("東京", None)]


def test_max_examples_is_split_evenly_across_languages(spark):
    rows = [(prose(seed, 9, LETTERS["da"]), "da") for seed in range(900)] + [
        (prose(0, 9, LETTERS["es"]), "es")
    ]
    sampled_model = train_language_model(
        create_df(spark, "text string, lang string", rows), max_examples=12
    )
    assert sampled_model.families.classes == ("germanic", "romance")


def test_linear_svm_converges_to_minimum_loss():
    points = np.random.default_rng(1).normal(size=(60, 4)) + np.repeat(
        [[1], [-1]], 30, axis=0
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = [SparseVector(np.arange(4), point) for point in points]
    labels = np.repeat([1, -1], 30)
    weights = fit_linear_svm(
        vectors[:30], vectors[30:], 4, cost=2, tolerance=1e-9, max_epochs=2000
    )
    hinge_losses = np.maximum(0, 1 - labels * (points @ weights))
    assert weights == pytest.approx(2 * 2 * (hinge_losses * labels) @ points, abs=1e-6)


def test_ties_resolve_to_the_first_class():
    class_indices, scores = OneVersusOne(
        ("a", "b"), np.zeros((1, 3), np.float32)
    ).choose(np.ones((1, 3)))
    assert (class_indices.tolist(), scores.tolist()) == ([0], [0.5])


def test_identifies_languages_of_held_out_documents(spark):
    data_dir = data_folder("sf0.01")
    predictions = (
        predict_document_languages(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    held_out = [row for row in predictions if row.held_out]
    assert 0.28 < len(held_out) / len(predictions) < 0.39
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.99 * len(held_out)
