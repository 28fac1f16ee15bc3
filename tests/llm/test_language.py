import numpy as np
import pytest

from cartlake.llm.gru import PADDING, ByteGru
from cartlake.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
    with_language_spans,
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

LABELLED_SCHEMA = "text string, lang string"

# Synthetic languages. The first two share an alphabet, so only character order distinguishes them.
SYLLABLES = {"up": ["abc", "def"], "down": ["cba", "fed"], "wide": ["ж", "é", "語"]}


def generate_language_text(language: str, seed: int, count: int) -> str:
    return generate_text(seed, count, SYLLABLES[language])


def make_labelled_df(spark):
    rows = [
        (generate_language_text(lang, seed, 20), lang)
        for lang in SYLLABLES
        for seed in range(200 if lang == "up" else 10)
    ]
    return create_df(
        spark,
        [*rows, rows[0], (None, "none"), ("123", "digits"), ("abc", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_colliding_columns(make_labelled_df(spark), "draw"),
        max_windows=1500,
        steps=40,
    )


def make_small_network() -> tuple[ByteGru, np.ndarray]:
    rng = np.random.default_rng(8)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.untrained(3, 4, rng))
    )
    symbols = rng.integers(3, size=(6, 5))
    symbols[4:, 0] = PADDING
    return network, symbols


def test_gradients_match_finite_differences():
    (network, symbols), classes = make_small_network(), np.array([0, 1, 2, 1, 0])

    def compute_loss() -> float:
        return -np.log(network.probabilities(symbols)[:, classes, np.arange(5)])[
            symbols != PADDING
        ].mean()

    for weights, gradient in zip(network, network.gradients(symbols, classes)):
        for seed in range(5):
            step = np.random.default_rng(seed).normal(0, 1e-6, weights.shape)
            weights += step
            loss_plus = compute_loss()
            weights -= 2 * step
            loss_minus = compute_loss()
            weights += step
            assert (loss_plus - loss_minus) / 2 == pytest.approx(
                (gradient * step).sum(), rel=1e-5
            )


def test_gru_is_bidirectional_and_ignores_padding():
    network, symbols = make_small_network()
    baseline = network.probabilities(symbols)
    assert network.probabilities(symbols[:4, :1]) == pytest.approx(baseline[:4, :, :1])
    for position in (0, 5):
        perturbed = symbols.copy()
        perturbed[position, 1] = 200
        assert network.probabilities(perturbed)[3, :, 1] != pytest.approx(
            baseline[3, :, 1]
        )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    path = f"{tmp_path}/model"
    docs_df = documents(
        spark, [generate_language_text(language, 800, 30) for language in SYLLABLES]
    )
    model.save(spark, path)
    assert_same_rows(
        identify_language(docs_df, LanguageModel.load(spark, path)),
        identify_language(docs_df, model),
    )


def test_identify_language_handles_edge_cases(spark, model):
    cases = [
        *[(1, generate_language_text("up", 900, 5), "up")] * 2,
        (None, generate_language_text("down", 901, 5), "down"),
        (2, "ж語", "wide"),
        (
            3,
            generate_language_text("up", 902, 3000)
            + generate_language_text("down", 903, 9000),
            "down",
        ),
        (4, None, "und"),
        (5, "", "und"),
        (6, "12 + 3 € 🙂", "und"),
    ]
    docs_df = with_colliding_columns(
        create_df(spark, cases, f"{DOCUMENTS_SCHEMA}, expected string"),
        "score",
        "_chances",
    )
    predictions_df = identify_language(docs_df, model)
    actual = predictions_df.collect()
    assert model.languages == ("down", "up", "wide")
    assert [row.lang_pred for row in actual] == [row.expected for row in actual]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in actual
    )
    assert_colliding_columns_unchanged(actual)
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_spans_cover_text_and_detect_language_switches(spark, model):
    segments = [
        (language, generate_language_text(language, 904, 30) + " ")
        for language in ("up", "wide", "down")
    ]
    spans_df = with_language_spans(
        documents(spark, [None, "".join(text for _, text in segments), "", "ж"]), model
    )
    spans = {row.doc_id: row.lang_spans for row in spans_df.collect()}
    actual = [span.lang for span in spans[1] for _ in range(span.start, span.end)]
    expected = [language for language, text in segments for _ in text.encode()]
    assert np.mean(np.array(actual) == np.array(expected)) > 0.93
    assert spans[0] == spans[2] == [] and (spans[3][0].start, spans[3][-1].end) == (
        0,
        2,
    )


def test_training_is_independent_of_partitioning(spark):
    model_a, model_b = (
        train_language_model(
            make_labelled_df(spark).repartition(n), max_windows=50, steps=2
        )
        for n in (1, 4)
    )
    assert all(map(np.array_equal, model_a.network, model_b.network))


def test_empty_training_set_predicts_undetermined(spark, model):
    untrained_model = train_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert identify_language(documents(spark, ["abc"]), untrained_model).collect() == [
        (0, "abc", "und", 0.0)
    ]
    assert (
        identify_language(create_df(spark, [], DOCUMENTS_SCHEMA), model).collect() == []
    )
