"""Compare text statistics with brute force and evaluate learned rules on held-out documents."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.llm.quality import DecisionList, Example, Threshold, learn_rules
from tallyhouse.llm.tables import DOCUMENTS, LABELS
from tallyhouse.llm.text_statistics import with_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_columns,
    documents,
    generate_random_words,
    split,
    with_conflicting_columns,
)
from tests.support import make_dataframe, to_records


def compute_expected_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_statistics_match_brute_force(spark):
    rng = random.Random(5)
    alphabet = ["a ", "a ", "b ", "A", "#", "🎁 ", "\n", "\n", "\r", " ", "\x0b"]
    texts = ["".join(rng.choices(alphabet, k=length)) for length in range(150)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "a a a",
        "a a a a",
        " ".join(generate_random_words(rng, 60_000, vocabulary=50)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "n_words"
    )
    rows = collect_and_check_columns(with_statistics(docs))
    assert len(rows) == len(texts)
    for row in rows:
        assert compute_expected_metrics(row["text"]).items() <= row.items()


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = random.Random(8)

    def make_example(noise):
        features = {name: rng.random() for name in "abcd"}
        is_bad = features["a"] > 0.85 or (features["b"] > 0.6 and features["c"] < 0.4)
        return Example(features, is_bad != (rng.random() < noise))

    rules = list(
        learn_rules([make_example(noise=0.04) for _ in range(3000)], min_covered=10)
    )
    holdout = [make_example(noise=0) for _ in range(2000)]
    predictions = [
        any(all(condition.holds(example) for condition in rule) for rule in rules)
        for example in holdout
    ]
    assert sum(
        prediction == example.bad for prediction, example in zip(predictions, holdout)
    ) >= 0.98 * len(holdout)
    assert sum(map(len, rules)) <= 8


def test_learned_rules_generalize_to_holdout_set(spark, sample_dir, capsys):
    docs = DOCUMENTS.read(spark, sample_dir)
    labels = LABELS.read(spark, sample_dir)
    predictions = DecisionList.fit(docs, labels.where("doc_id % 2 = 0")).apply(docs)
    is_correct = (F.col("kept") == (F.col("quality") == 1)).cast("int")
    holdout = predictions.join(labels.where("doc_id % 2 = 1"), "doc_id")
    assert holdout.agg(F.avg(is_correct)).first()[0] >= 0.97

    predictions.where("kept").explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Pandas|Arrow|Exchange", plan)
        and plan.count("sort_array") == 1
    )


def test_first_matching_rule_is_rejection_reason(spark):
    rules = DecisionList(
        (
            (
                Threshold("symbols_per_word", True, 0.5),
                Threshold("digit_share", False, 0),
            ),
            (Threshold("mean_word_length", False, 1),),
        )
    )
    rows = to_records(
        rules.apply(documents(spark, enumerate(["# #", "# 1", None, "fine words"])))
    )
    assert {row["text"]: (row["kept"], row["rejected_by"]) for row in rows} == {
        "# #": (False, "symbols_per_word > 0.5 and digit_share <= 0"),
        "# 1": (False, "mean_word_length <= 1"),
        None: (False, "mean_word_length <= 1"),
        "fine words": (True, None),
    }


def test_learns_no_rules_from_uninformative_features(spark):
    docs = documents(spark, [(doc_id, "all alike") for doc_id in range(20)])
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(20)),
        (None, 0),
        (3, None),
        (99, 0),
    ]
    assert (
        str(DecisionList.fit(docs, make_dataframe(spark, labels, LABELS.schema)))
        == "else keep"
    )
