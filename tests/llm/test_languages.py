"""Tests for language identification: held-out accuracy, known mixtures and texts without letters."""

import numpy as np
import pytest

from tallyhouse.llm.languages import LanguageModel, infer_mixture
from tallyhouse.llm.queries import language_mixtures
from tallyhouse.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    collect_and_check_columns,
    documents,
    split,
    with_conflicting_columns,
)
from tests.support import to_records


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return DOCUMENTS.read(spark, sample_dir)


@pytest.fixture(scope="module")
def model(docs):
    return LanguageModel.fit(docs.filter("doc_id % 2 = 0"))


def test_predicts_language_of_held_out_documents(spark, docs, sample_dir):
    rows = to_records(
        language_mixtures(spark, sample_dir).join(docs, "doc_id").filter("held_out")
    )
    assert 0.2 < len(rows) / docs.count() < 0.3
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) >= 0.98
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_recovers_language_shares_of_mixed_text(spark, docs, model):
    held_out_words = {}
    for row in to_records(
        docs.filter("doc_id % 2 = 1 AND NOT text RLIKE '[|#!]'").orderBy("doc_id")
    ):
        held_out_words.setdefault(row["lang"], []).extend(split(row["text"])[20:60])
    mixtures = [
        {"en": 700, "fr": 300},
        {"de": 500, "es": 300, "fr": 200},
        {"en": 999, "de": 1},
    ]
    texts = [
        " ".join(w for lang, n in mix.items() for w in held_out_words[lang][:n])
        for mix in mixtures
    ]
    rows = to_records(
        model.identify(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    shares = [
        {entry["lang"]: entry["share"] for entry in row["languages"]} for row in rows
    ]
    assert shares[0] == pytest.approx({"en": 0.7, "fr": 0.3}, abs=0.04)
    assert shares[1] == pytest.approx({"de": 0.5, "es": 0.3, "fr": 0.2}, abs=0.04)
    assert shares[2] == {"en": 1}


def test_unknown_language_words_lower_score(spark, docs, model):
    english = split(
        docs.filter("lang = 'en' AND n_chars > 4000").orderBy("doc_id").first().text
    )
    russian = (
        "паром снова опоздал и вышел из гавани только поздним вечером".split() * 10
    )
    texts = [" ".join(russian), " ".join(english[:300] + russian)]
    unknown, mixed = to_records(
        model.identify(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    assert unknown["lang_pred"] in model.languages and unknown["score"] < 0.01
    assert unknown["languages"] == [{"lang": "und", "share": 1}]
    assert (mixed["lang_pred"], mixed["score"]) == ("en", pytest.approx(0.75, abs=0.04))
    assert [entry["lang"] for entry in mixed["languages"]] == ["en", "und"]


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.array([[0.9, 0.2, 0.01]] * 70 + [[0.1, 0.8, 0.02]] * 30)
    grid = np.linspace(0, 1, 1001)
    best_share = grid[
        np.log(likelihoods[:, :2] @ [grid, 1 - grid]).sum(axis=0).argmax()
    ]
    assert infer_mixture(likelihoods, 5) == pytest.approx(
        [best_share, 1 - best_share, 0], abs=0.005
    )
    assert infer_mixture(likelihoods, 500).tolist() == [1, 0, 0]


def test_only_texts_without_letters_are_undetermined(spark, model):
    without_letters = [None, "", " \n", "12 ?! 🎁 ́"]
    with_letters = ["漢", "the " * 100_000, "x" * 70_000]
    rows = [(None, text) for text in (without_letters + with_letters) * 2]
    result = collect_and_check_columns(
        model.identify(with_conflicting_columns(documents(spark, rows), "score"))
    )
    assert len(result) == len(rows)
    for row in result:
        if row["text"] in without_letters:
            assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])
        else:
            assert row["lang_pred"] in model.languages and 0 < row["score"] <= 1


def test_ties_resolve_to_first_language_and_untrained_model_predicts_undetermined(
    spark,
):
    training_docs = documents(
        spark, [(1, "same", "b"), (2, "same", "a"), (3, "same"), (4, None, "c")]
    )
    prediction = (
        LanguageModel.fit(training_docs)
        .identify(training_docs)
        .filter("doc_id = 1")
        .first()
    )
    assert (prediction.lang_pred, prediction.score) == ("a", pytest.approx(0.5))
    untrained_predictions = LanguageModel.fit(
        training_docs.filter("doc_id > 2")
    ).identify(training_docs)
    assert {row["lang_pred"] for row in to_records(untrained_predictions)} == {"und"}


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model")
    assert loaded.languages == model.languages and (loaded.counts == model.counts).all()
