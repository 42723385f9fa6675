"""Tests that CRF inference for word-level language labels is exact, and accurate on held-out text."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tallystar.llm.crf import forward_backward
from tallystar.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tallystar.llm.queries import predicted_languages
from tests.comparison import rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    with_null_and_duplicate_ids,
)


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 30
    texts = [
        *(generate_text(seed, 60, lang) for seed, lang in enumerate(langs)),
        "unlabelled",
        "123",
        None,
    ]
    return fit_language_model(
        documents(spark, [*enumerate(texts)], lang=[*langs, None, "xx", "yy"])
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 2, 2, 7, 8])
    potentials = rng.random((8, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in ((0, 2), (2, 7), (7, 8)):
        paths = np.array([*itertools.product(range(3), repeat=end - start)])
        weights = potentials[np.arange(start, end), paths].prod(axis=1)
        weights *= transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(potentials, transitions, bounds)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_detects_language_switches_within_text(spark, model):
    text = f"{generate_text(201, 30, 'aa')} 42 {generate_text(202, 10, 'cc')}, {generate_text(203, 10, 'bb').upper()}!"
    [row] = identify_languages(documents(spark, {1: text}), model).collect()
    assert [*map(tuple, row.segments)] == [
        ("aa", 0, 30),
        ("cc", 30, 10),
        ("bb", 40, 10),
    ]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.6, abs=0.03))


def test_long_text_is_not_truncated_and_text_without_letters_is_undetermined(
    spark, model
):
    long_text = f"{generate_text(1, 5_000, 'aa')} {generate_text(2, 20_000, 'bb')}"
    texts = [
        (1, long_text),
        (2, None),
        (2, None),
        (3, ""),
        (4, "12 ?! 😀"),
        (None, generate_text(3, 9, "cc")),
    ]
    actual = rows(
        identify_languages(documents(spark, texts), model), "doc_id", "lang_pred"
    )
    assert model.languages == [*SYLLABLES]
    assert actual == [
        (None, "cc"),
        (1, "bb"),
        (2, "und"),
        (2, "und"),
        (3, "und"),
        (4, "und"),
    ]


def test_filter_keeps_only_documents_mostly_in_a_target_language(spark, model):
    mixed_text = " ".join(generate_text(5, 20, lang) for lang in SYLLABLES)
    texts = {
        1: generate_text(1, 20),
        2: generate_text(2, 20, "bb"),
        3: mixed_text,
        4: None,
        5: "404",
    }
    docs_df = documents(spark, with_null_and_duplicate_ids(texts))
    assert rows(filter_by_language(docs_df, model), "doc_id", "score") == [
        (1, "x"),
        (2, "x"),
    ]
    assert rows(filter_by_language(docs_df, model, ["bb"]), "doc_id") == [(2,)]


def test_handles_empty_training_data_and_empty_input(spark):
    empty_model = fit_language_model(documents(spark, {}, lang=[]))
    assert identify_languages(documents(spark, {}), empty_model).collect() == []
    assert rows(
        identify_languages(documents(spark, {1: "a"}), empty_model), "lang_pred"
    ) == [("und",)]
    assert rows(
        filter_by_language(documents(spark, {1: "a", 2: "7"}), empty_model), "doc_id"
    ) == [(1,)]


def test_accuracy_on_held_out_documents(spark, small_dir):
    held_out_df = predicted_languages(spark, small_dir).filter("held_out")
    predictions = held_out_df.join(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id"
    ).collect()
    assert (
        sum(row.lang == row.lang_pred for row in predictions)
        >= 0.97 * len(predictions)
        > 0
    )
