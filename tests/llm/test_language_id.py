"""Test the byte-level language classifier: gradients, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.language_id import (
    TrainingConfig,
    ModelWeights,
    fit_language_model,
    filter_by_language_score,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    check_and_collect_rows,
    generate_text,
    collect_sql_rows,
)
from tests.support import sort_nulls_first, collect_sorted_rows

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "aa": ["ab", "bc", "cd", "da"],
    "bb": ["ba", "cb", "dc", "ad"],
    "cc": "αβγδε",
    "dd": "漢字かな語",
}
LABELLED_ROWS = [
    (i, generate_text(i, 30, SYLLABLES[lang]), lang, None)
    for i, lang in enumerate([*SYLLABLES, "aa", "aa"] * 20)
]
FAST_TRAINING = TrainingConfig(steps=200)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, LABELLED_ROWS), FAST_TRAINING)


def collect_predictions(spark, model, rows):
    return collect_sorted_rows(
        documents(spark, rows)
        .select("doc_id", model.predict().alias("best"))
        .select("doc_id", "best.*")
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = ModelWeights(
        *(
            rng.normal(size=shape) * 0.5
            for shape in [(256, 2), (6, 5), (5,), (5, 3), (3,)]
        )
    )
    windows = rng.integers(256, size=(4, 9), dtype=np.uint8)
    labels = np.array([0, 2, 1, 2])

    def compute_loss(params):
        return -np.log(
            params.classify(params.responses(windows).max(axis=0))[1][
                np.arange(4), labels
            ]
        ).mean()

    for name, gradient in weights.gradients(windows, labels)._asdict().items():
        delta = rng.normal(size=gradient.shape) * 1e-7
        perturbed = weights._replace(**{name: getattr(weights, name) + delta})
        assert compute_loss(perturbed) - compute_loss(weights) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifies_unseen_texts_regardless_of_label(spark, model):
    languages = [*SYLLABLES] * 10
    rows = [
        (i, generate_text(1000 + i, 15, SYLLABLES[lang]), "cc", "cc")
        for i, lang in enumerate(languages)
    ]
    assert [lang for _, lang, _ in collect_predictions(spark, model, rows)] == languages


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 10_000, SYLLABLES['aa'])} {generate_text(2, 30_000, SYLLABLES['bb'])}"
    assert collect_predictions(spark, model, [(1, text)]) == [
        (1, "bb", pytest.approx(0.75, abs=0.03))
    ]


def test_training_preserves_filter_widths(model):
    widths = (
        np.count_nonzero(model.weights.filters, axis=0) // FAST_TRAINING.embedding_size
    )
    assert sorted(set(widths)) == list(FAST_TRAINING.filter_widths)


def test_training_sample_is_bounded_and_independent_of_ids_and_partitioning(spark):
    config = TrainingConfig(steps=5, max_documents=3)
    rows_without_ids = [(None, *row[1:]) for row in reversed(LABELLED_ROWS)]
    model_a, model_b = (
        fit_language_model(documents(spark, *case), config)
        for case in [(LABELLED_ROWS, 1), (rows_without_ids, 5)]
    )
    assert len(model_a.languages) == 3
    np.testing.assert_array_equal(model_a.weights.output, model_b.weights.output)


def test_duplicates_do_not_affect_training_sample(spark):
    config = TrainingConfig(steps=5, max_per_language=10)
    baseline_model, duplicates_model = (
        fit_language_model(documents(spark, LABELLED_ROWS * copies), config)
        for copies in (1, 20)
    )
    np.testing.assert_array_equal(
        baseline_model.weights.output, duplicates_model.weights.output
    )


def test_edge_case_rows(spark):
    model = fit_language_model(documents(spark, EDGE_CASE_ROWS), FAST_TRAINING)
    predictions = collect_predictions(spark, model, EDGE_CASE_ROWS)
    assert [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ] == [(doc_id, 0) for doc_id in (None, 1, 2, 3, 8)]
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert all(
        lang in ("und", "en", "fr") and 0 <= score <= 1
        for _, lang, score in predictions
    )


def test_filter_drops_only_non_alphabetic_and_mixed_language_texts(spark, model):
    mixed_text = " ".join(
        generate_text(1, 200, syllables) for syllables in SYLLABLES.values()
    )
    rows = [
        *LABELLED_ROWS,
        (500, mixed_text, "aa", None),
        (501, "1 2 3", "aa", None),
        (502, None, None, None),
    ]
    assert check_and_collect_rows(
        filter_by_language_score(documents(spark, rows), model)
    ) == sort_nulls_first(LABELLED_ROWS)


@pytest.mark.parametrize(
    "rows", [[], [(1, "no label", None, None)]], ids=["empty", "unlabelled"]
)
def test_model_without_labels_predicts_undetermined_and_keeps_all_rows(spark, rows):
    model = fit_language_model(documents(spark, rows))
    assert collect_predictions(spark, model, rows) == [(1, "und", 0)] * len(rows)
    assert (
        check_and_collect_rows(filter_by_language_score(documents(spark, rows), model))
        == rows
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(collect_sql_rows("SELECT doc_id, lang FROM documents", sample_dir))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )
