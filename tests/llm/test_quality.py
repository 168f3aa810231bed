import numpy as np
import pytest

from modelyard.llm.ordinal import OrdinalModel
from modelyard.llm.quality import (
    CLEAN,
    fit_quality_model,
    grade_documents,
    grades_from_flags,
    select_documents,
)
from modelyard.llm.queries import document_quality
from modelyard.llm.text_features import CsrMatrix
from modelyard.sources.tables import read_table
from tests.comparison import collect_column, collect_rows

# Synthetic texts, ordered from lowest to highest quality grade.
STYLES = [
    "BUY!! NOW!! CHEAP!! PILLS!!",
    "home | about | login | cart",
    "The river rose slowly through the night.",
]


def test_ordinal_model_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    values = rng.random((20_000, 3))
    weights = [4.0, -3.0, 1.0]
    thresholds = [-1.0, 0.5, 3.0]
    grades = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = CsrMatrix(
        np.arange(0, values.size + 1, 3),
        np.tile(np.arange(3), len(values)),
        values.ravel(),
    )
    model = OrdinalModel.fit(features, 10.0 * grades, scales=np.full(3, 5.0))
    assert model.grades.tolist() == [0, 10, 20, 30]
    assert [*model.weights, *model.thresholds] == pytest.approx(
        weights + thresholds, abs=0.15
    )
    assert (np.diff(model.chances(features), axis=1) < 0).all()


@pytest.mark.parametrize(("scale", "least_caught"), [("sf0.01", 0.8), ("sf0.1", 0.95)])
def test_quality_model_grades_holdout_documents_accurately(
    spark, data_root, scale, least_caught
):
    documents = read_table(spark, str(data_root / scale), "documents")
    ratings = grades_from_flags(read_table(spark, str(data_root / scale), "labels"))
    model = fit_quality_model(documents, ratings.filter("doc_id % 4 > 0"))
    holdout_df = documents.join(ratings.filter("doc_id % 4 = 0"), "doc_id")
    graded_df = grade_documents(holdout_df, model).select(
        "grade", "expected_grade", "kept"
    )
    true_grade, predicted_grade, is_kept = np.array(collect_rows(graded_df)).T
    assert is_kept[true_grade == CLEAN].mean() >= 0.97
    assert 1 - is_kept[true_grade < CLEAN].mean() >= least_caught
    assert np.abs(predicted_grade - true_grade).mean() < 0.15


def test_document_quality_query_covers_corpus_and_matches_labels(
    spark, data_dir, corpus
):
    rows_by_doc_id = {
        row.doc_id: row for row in document_quality(spark, data_dir).collect()
    }
    assert rows_by_doc_id.keys() == corpus.keys()
    for row in rows_by_doc_id.values():
        assert (
            2 * row.tail_probability - 1e-9
            <= row.expected_grade
            <= 1 + row.tail_probability + 1e-9
        )
        assert row.kept == (row.tail_probability >= 0.75)
    ratings = collect_rows(grades_from_flags(read_table(spark, data_dir, "labels")))
    assert (
        np.mean(
            [
                abs(rows_by_doc_id[doc_id].expected_grade - grade)
                for doc_id, grade in ratings
            ]
        )
        < 0.1
    )


def test_quality_model_handles_edge_cases_sample_limit_and_column_collisions(table):
    documents = table(
        [*enumerate(STYLES * 30), (0, STYLES[0]), (90, None)], "doc_id int, text string"
    )
    edge_case_ratings = [(0, 5), (1, None), (None, 5), (90, 9), (999, 9)]
    ratings = table(
        [(i, 1 + 2 * (i % 3)) for i in range(90)] + edge_case_ratings,
        "doc_id int, grade int",
    )
    model = fit_quality_model(
        documents.selectExpr("*", "1 id", "2 grade"), ratings, max_examples=60
    )
    assert model.grades.tolist() == [1, 3, 5]

    texts = [None, "", " \n", *STYLES, STYLES[2], " ".join([STYLES[0]] * 100_000)]
    df = table(
        [(i, text, "old") for i, text in enumerate(texts)],
        "id int, text string, kept string",
    )
    graded_df = grade_documents(df, model, min_grade=3)
    assert collect_column(graded_df, "expected_grade", "id") == pytest.approx(
        [1, 1, 1, 1, 3, 5, 5, 1], abs=0.1
    )
    assert collect_column(graded_df, "kept", "id") == [False] * 4 + [True] * 3 + [False]
    assert sorted(collect_rows(select_documents(df, model, min_grade=5))) == [
        (i, STYLES[2], "old") for i in (5, 6)
    ]
    assert grade_documents(df.limit(0), model).collect() == []

    for degenerate_ratings in (ratings.limit(0), ratings.filter("grade = 3")):
        fallback_df = grade_documents(
            df, fit_quality_model(documents, degenerate_ratings), min_grade=3
        )
        assert collect_column(fallback_df, "kept", "id") == [False] * 3 + [True] * 5
