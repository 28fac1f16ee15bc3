import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from cartlake.llm.ordinal import Examples, fit_ordinal
from cartlake.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    grade_toxicity,
    train_severity_model,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_colliding_columns_unchanged,
    documents,
    get_executed_plan,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, create_df

LABELS_SCHEMA = "doc_id long, grade int"

# Synthetic toxic words, keyed by the grade assigned to texts that contain them.
TOXIC_WORDS_BY_GRADE = {
    0: [""],
    1: ["zurz", "wuzzy"],
    2: ["xyrt", "vöxx"],
    4: ["qwrrtz", "zzyzzx"],
}


def generate_graded_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    grades = rng.choices([*TOXIC_WORDS_BY_GRADE], [6, 1, 1, 1], k=count)
    texts = [
        f"{generate_text(rng.getrandbits(30), 30)} {rng.choice(TOXIC_WORDS_BY_GRADE[grade])}."
        for grade in grades
    ]
    return texts, grades


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = generate_graded_texts(9, 500)
    edge_case_labels = [
        *enumerate(grades[:9]),
        (grades.index(4), 0),
        (None, 4),
        (3, None),
        (500, 4),
        (999, 4),
    ]
    labels = [*enumerate(grades), *edge_case_labels]
    return train_severity_model(
        with_colliding_columns(documents(spark, [*texts, None]), "grade"),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(10)
    weights = np.array([0.0, 0.7, 2.0])
    thresholds = np.array([0.5, 1.2, 3.0])
    features = rng.random((8000, 3)) < 0.5
    ranks = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    fitted = fit_ordinal(Examples(*np.nonzero(features), ranks, np.ones(8000)), 3)
    assert fitted.weights == pytest.approx(weights, abs=0.15)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.15)


def test_predicts_grades_for_held_out_texts(spark, model):
    texts, grades = generate_graded_texts(11, 300)
    actual = grade_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [row.grade for row in actual] == grades
    assert [row.severity for row in actual] == pytest.approx(grades, abs=0.25)
    assert [row.toxic for row in actual] == [grade > 0 for grade in grades]


def test_saved_model_preserves_predictions_and_is_not_overwritten(
    spark, model, tmp_path
):
    path = f"{tmp_path}/model"
    docs_df = documents(spark, generate_graded_texts(13, 20)[0])
    model.save(spark, path)
    assert_same_rows(
        grade_toxicity(docs_df, SeverityModel.load(spark, path)),
        grade_toxicity(docs_df, model),
    )
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, path)


def test_grade_toxicity_handles_edge_cases(spark, model):
    long_text = generate_text(12, 100_000)
    cases = [
        *[(1, "“VÖXX”!", 2)] * 2,
        (None, "zurz", 1),
        (2, None, 0),
        (3, "", 0),
        (4, long_text, 0),
        (5, f"{long_text} qwrrtz", 4),
    ]
    docs_df = with_colliding_columns(
        create_df(spark, cases, f"{DOCUMENTS_SCHEMA}, expected long"),
        "toxic",
        "severity",
    )
    predictions_df = grade_toxicity(docs_df, model)
    actual = predictions_df.collect()
    assert [row.grade for row in actual] == [row.expected for row in actual]
    assert_colliding_columns_unchanged(actual)
    assert "Exchange" not in get_executed_plan(predictions_df)
    assert drop_toxic(docs_df, model).collect() == [
        row for row in docs_df.collect() if not row.expected
    ]


def test_severity_from_binary_labels_increases_with_toxic_word_count(spark):
    rng = random.Random(13)
    toxic_words = [word for grade in (1, 2, 4) for word in TOXIC_WORDS_BY_GRADE[grade]]
    counts = [rng.choice([0, 0, 0, 1, 3, 6]) for _ in range(300)]
    docs_df = documents(
        spark,
        [
            " ".join([generate_text(seed, 20), *rng.sample(toxic_words, n)])
            for seed, n in enumerate(counts)
        ],
    )
    labels_df = create_df(
        spark,
        [(index, min(count, 1)) for index, count in enumerate(counts)],
        LABELS_SCHEMA,
    )
    model = train_severity_model(docs_df, labels_df, flag_levels=3, max_examples=200)
    actual = grade_toxicity(docs_df, model).collect()
    severities = [
        np.mean([row.severity for row in actual if counts[row.doc_id] == count])
        for count in (0, 1, 3, 6)
    ]
    assert (
        severities == sorted(severities)
        and severities[0] < 0.1
        and severities[-1] > 1.9
    )
    assert all(row.toxic == (counts[row.doc_id] > 0) for row in actual)


@pytest.mark.parametrize("labels, grade", [([], 0), ([(0, 0)], 0), ([(0, 2)], 2)])
def test_predictions_are_constant_with_fewer_than_two_classes(spark, labels, grade):
    docs_df = documents(spark, ["zurz", "other"])
    model = train_severity_model(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    assert {
        (row.grade, row.severity) for row in grade_toxicity(docs_df, model).collect()
    } == {(grade, grade)}


def test_empty_input_returns_no_rows(spark, model):
    assert grade_toxicity(create_df(spark, [], DOCUMENTS_SCHEMA), model).collect() == []
