"""Learns a list of readable quality rules from labelled documents, and applies it as one CASE.

The learner is sequential covering with reduced-error pruning, as in Cohen, "Fast Effective Rule
Induction" (1995). On two thirds of the examples it grows a conjunction of thresholds by
information gain; on the last third it prunes that again. A rule that is right more often than not
joins the list, the examples that it covers are set aside, and the next rule is sought.

Statistics and decisions are built-in expressions, so filtering needs no shuffle and no Python.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text_statistics import FEATURES, feature, with_statistics


class Example(NamedTuple):
    """A labelled document's features, and whether it is bad."""

    values: dict[str, float]
    bad: bool


class Threshold(NamedTuple):
    """The test that a feature is ``above`` a ``limit``, or else that it is not."""

    feature: str
    above: bool
    limit: float

    def holds(self, example: Example) -> bool:
        """Whether an example passes the test."""
        return (example.values[self.feature] > self.limit) == self.above

    def column(self) -> Column:
        """The test as an expression over a document's statistics."""
        value = feature(self.feature)
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in order. The first whose thresholds all hold rejects a document; the rest are kept."""

    rules: tuple[Rule, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 10_000,
        min_covered: int = 3,
        id_column: str = "doc_id",
        label_column: str = "quality",
        text_column: str = "text",
    ) -> "DecisionList":
        """Learn from the ``docs`` whose label is 0 (bad) or 1 (good).

        At most ``max_examples`` are used, picked by a hash of their id; that bounds what is
        broadcast and collected. A rule must cover ``min_covered`` bad ones. Null ids and other
        labels are ignored, an id counts once, and one with both labels is bad. Without bad
        examples, as with an empty table, the list is empty and keeps everything.
        """
        doc_id = F.col(id_column).cast("long")
        label = F.col(label_column).cast("int")
        chosen = (
            labels.filter(doc_id.isNotNull() & label.isin(0, 1))
            .groupBy(doc_id.alias("id"))
            .agg((F.min(label) == 0).alias("bad"))
            .join(docs.select(doc_id.alias("id")), "id", "left_semi")
            .orderBy(F.xxhash64("id"), "id")
            .limit(max_examples)
        )
        texts = (
            docs.select(doc_id, text_column)
            .toDF("id", "text")
            .join(F.broadcast(chosen), "id")
        )
        values = F.array(*map(feature, FEATURES))
        rows = (
            with_statistics(texts)
            .groupBy(F.xxhash64("id"), "bad")
            .agg(F.min(values))
            .collect()
        )
        examples = [
            Example(dict(zip(FEATURES, values)), bad) for _, bad, values in sorted(rows)
        ]
        return cls(tuple(learn_rules(examples, min_covered)))

    def rejection(self) -> Column:
        """The text of the first rule that rejects a row with statistics, or null."""
        case = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case = case.when(
                reduce(and_, (test.column() for test in rule)), _format_rule(rule)
            )
        return case

    def apply(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add the statistics of :func:`with_statistics`, ``rejected_by`` and ``kept``.

        Only the text is looked at, so repeated rows get the same decision. A null text is taken as
        an empty one, with all features 0. An empty table gives an empty one.
        """
        rated = with_statistics(docs, text_column).withColumn(
            "rejected_by", self.rejection()
        )
        return rated.withColumn("kept", F.col("rejected_by").isNull())

    def __str__(self) -> str:
        return "\n".join(
            [*(f"reject if {_format_rule(rule)}" for rule in self.rules), "else keep"]
        )


def learn_rules(examples: Sequence[Example], min_covered: int) -> Iterator[Rule]:
    """The rules that cover the bad ``examples``, which must be in random order."""
    while sum(example.bad for example in examples) >= max(min_covered, 1):
        by_class = sorted(examples, key=lambda example: example.bad)
        growing = [example for place, example in enumerate(by_class) if place % 3]
        rule = _prune_rule(_grow_rule(growing), by_class[::3])
        bad, good = _count_labels(_filter_covered(rule, examples))
        unseen_bad, unseen_good = _count_labels(_filter_covered(rule, by_class[::3]))
        if not rule or bad < min_covered or bad <= good or unseen_bad < unseen_good:
            return
        yield rule
        examples = [e for e in examples if not all(test.holds(e) for test in rule)]


def _grow_rule(examples: Sequence[Example]) -> Rule:
    """Add the threshold with the most gain until only bad examples are left, or none gains."""
    rule = []
    while all(_count_labels(examples)):
        candidates = (
            found
            for name in examples[0].values
            for found in _compute_foil_gains(examples, name)
        )
        gain, test = max(candidates, key=lambda found: found[0], default=(0, None))
        if gain <= 0:
            break
        rule.append(test)
        examples = _filter_covered((test,), examples)
    return tuple(rule)


def _compute_foil_gains(
    examples: Sequence[Example], name: str
) -> Iterator[tuple[float, Threshold]]:
    """Each threshold halfway between two values of a feature, with its FOIL gain."""
    all_bad, all_good = _count_labels(examples)
    purity = math.log(all_bad / len(examples))
    bad_below = good_below = 0
    for (low, is_bad), (high, _) in pairwise(
        sorted((e.values[name], e.bad) for e in examples)
    ):
        bad_below = bad_below + is_bad
        good_below = good_below + (not is_bad)
        sides = {
            False: (bad_below, good_below),
            True: (all_bad - bad_below, all_good - good_below),
        }
        for above, (bad, good) in sides.items():
            if bad and low < high:
                gain = bad * (math.log(bad / (bad + good)) - purity)
                yield gain, Threshold(name, above, (low + high) / 2)


def _prune_rule(rule: Rule, examples: Sequence[Example]) -> Rule:
    """The shortest beginning of the rule that makes the fewest errors on unseen examples."""

    def net_hits(beginning: Rule) -> int:
        bad, good = _count_labels(_filter_covered(beginning, examples))
        return bad - good

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=net_hits, default=()
    )


def _filter_covered(rule: Rule, examples: Sequence[Example]) -> list[Example]:
    return [
        example for example in examples if all(test.holds(example) for test in rule)
    ]


def _count_labels(examples: Sequence[Example]) -> tuple[int, int]:
    bad = sum(example.bad for example in examples)
    return bad, len(examples) - bad


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))
