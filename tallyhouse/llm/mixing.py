"""Mixes sources to target weights on a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated if necessary and split into blocks of
equal token count. Slot ``i`` of the mix is assigned a source by looking up ``i / golden ratio``
(modulo 1) in the cumulative weights, and a source's ``k``-th slot gets its ``k``-th block. Any
contiguous range of slots then matches each source's share to within a few blocks, whereas the
error of random sampling grows with the square root of the range's length.

The golden ratio is approximated by a fraction whose denominator is the number of slots. The points
are then evenly spaced, so the full mix meets every token target exactly.

Only one row per source is collected to the driver, and no Python runs on the executors.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    array_literal,
    count_at_most,
    integer_divide,
    unique_column_name,
    with_lookup,
    word_count,
)
from tallyhouse.operators.ordering import running_sum, with_running_aggregates
from tallyhouse.workspace import checkpoint_to_parquet

Source = str | None


class SourceMixer:
    """Computes a corpus's token counts once and builds source mixes from them.

    ``tokens`` is a document's token count and defaults to its word count. Weights are specified per
    source, so a corpus with more than ``max_sources`` sources raises an error.

    Null is a valid source and a valid id. Documents with no tokens, such as null or empty texts,
    are never sampled, and long documents span multiple blocks. Rows with the same id, source and
    size are duplicates, and each counts towards its source. Empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        tokens: Column | None = None,
        max_sources: int = 100_000,
        id_column: str = "doc_id",
        source_column: str = "source",
    ):
        self.docs = docs
        size = word_count("text") if tokens is None else tokens
        self._keys = {
            "doc_id": F.col(id_column).cast("long"),
            "source": F.col(source_column).cast("string"),
            "size": F.greatest(size.cast("long"), F.lit(0)),
        }
        self.measured = checkpoint_to_parquet(
            docs.select(*self._keys.values()).toDF(*self._keys)
        )
        sizes = self.measured.groupBy("source").agg(F.sum("size")).take(max_sources + 1)
        if len(sizes) > max_sources:
            raise ValueError(f"The corpus has more than {max_sources} sources")
        #: Token count per source, in code point order with null last.
        self.sizes: dict[Source, int] = dict(
            sorted(sizes, key=lambda row: (row.source is None, row.source))
        )

    def targets(
        self,
        weights: Mapping[Source, float],
        *,
        total: int | None = None,
        max_epochs: int = 3,
    ) -> dict[Source, float]:
        """Allocate ``total`` tokens (default: all) by weight; see :func:`capped_targets`."""
        total = sum(self.sizes.values()) if total is None else total
        return capped_targets(self.sizes, weights, total, max_epochs)

    def per_source(self, targets: Mapping[Source, float]) -> DataFrame:
        """Return one row per ``source`` with its ``number``, ``source_size`` and ``target``."""
        rows = [
            {
                "source": source,
                "number": n,
                "source_size": size,
                "target": targets.get(source, 0),
            }
            for n, (source, size) in enumerate(self.sizes.items())
        ]
        schema = (
            "struct<source: string, number: int, source_size: long, target: double>"
        )
        one_row = self.docs.sparkSession.range(1, numPartitions=1)
        return F.broadcast(one_row.select(F.inline(array_literal(rows, schema))))

    def schedule(
        self,
        targets: Mapping[Source, float],
        *,
        block_tokens: int = 4096,
        seed: int = 0,
    ) -> DataFrame:
        """Build the mix schedule, with one row per document chunk in a block.

        Each row places ``n_tokens`` tokens, starting at ``first_token`` of the document identified
        by ``doc_id``, ``source`` and ``size``, at token ``offset`` of block ``slot``. Slots are
        consecutive from 0, and ``use`` is the document's 0-based occurrence index. Only a source's
        last block can be partial.
        """
        quotas = [
            round(targets.get(name, 0)) if size else 0
            for name, size in self.sizes.items()
        ]
        blocks = self._blocks(self.per_source(targets), quotas, block_tokens, seed)
        slots = ranked_slots(
            self.docs.sparkSession, [-(-q // block_tokens) for q in quotas]
        )
        return blocks.join(slots, ["number", "rank"]).select(
            "slot", "offset", *self._keys, "use", "first_token", "n_tokens"
        )

    def tokens_taken(self, schedule: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size`` and ``taken`` for each input row.

        ``taken`` counts the sampled tokens, including repeats, split evenly across duplicate rows.
        """
        input_rows = self.measured.withColumns({"n_tokens": F.lit(0), "rows": F.lit(1)})
        chunks = schedule.select(*self._keys, "n_tokens", F.lit(0).alias("rows"))
        sums = (F.sum(name).alias(name) for name in ("n_tokens", "rows"))
        return (
            input_rows.unionByName(chunks)
            .groupBy(*self._keys)
            .agg(*sums)
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
            .withColumn(
                "taken",
                integer_divide(F.col("n_tokens") + F.col("copy"), F.col("rows")),
            )
            .select(*self._keys, "taken")
        )

    def whole_documents(self, schedule: DataFrame) -> DataFrame:
        """Return the input rows, each repeated once per occurrence in the mix.

        A truncated occurrence (at most one per source) counts if it covers at least half the
        document.
        """
        covers_midpoint = (2 * F.col("first_token") < F.col("size")) & (
            2 * (F.col("first_token") + F.col("n_tokens")) >= F.col("size")
        )
        usage = schedule.filter(covers_midpoint).groupBy(*self._keys).count()
        row_counts = self.measured.groupBy(*self._keys).agg(F.count("*").alias("rows"))
        usage = with_lookup(
            usage, "input", row_counts, **{key: F.col(key) for key in self._keys}
        )
        usage = usage.select(
            *self._keys, F.round(F.col("count") / F.col("input.rows")).alias("each")
        )
        lookup_column = unique_column_name(self.docs, "_found")
        repeats = F.array_repeat(F.lit(0), F.col(lookup_column)["each"].cast("int"))
        joined = with_lookup(self.docs, lookup_column, usage, **self._keys)
        return joined.withColumn(lookup_column, F.explode(repeats)).drop(lookup_column)

    def _blocks(
        self, sources: DataFrame, quotas: list[int], block_tokens: int, seed: int
    ) -> DataFrame:
        """Split each source into blocks, up to its token quota.

        Returns one row per document chunk, with its source ``number`` and block ``rank``.
        """
        docs = self.measured.filter(F.col("size") > 0).groupBy(*self._keys).count()
        docs = with_lookup(docs, "of", sources, source=F.col("source")).select(
            "*", "of.*"
        )
        size = F.col("size")
        copies = F.col("count")
        source_size = F.col("source_size")
        shuffled = with_running_aggregates(
            docs.drop("of", "target"),
            ["number"],
            [F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size"],
            upto=running_sum(size * copies),
        )
        quota = array_literal(quotas)[F.col("number")]
        occurrence = F.col("use")
        max_occurrences = (integer_divide(quota, source_size) + 1) * copies
        start = (
            integer_divide(occurrence, copies) * source_size
            + F.col("upto")
            - (copies - occurrence % copies) * size
        )
        occurrences = (
            shuffled.withColumn(
                "use", F.explode(F.sequence(F.lit(0), max_occurrences - 1))
            )
            .withColumns({"start": start, "end": F.least(start + size, quota)})
            .filter(F.col("start") < F.col("end"))
        )
        start = F.col("start")
        end = F.col("end")
        block_start = F.col("rank") * block_tokens
        ranks = F.sequence(
            integer_divide(start, block_tokens), integer_divide(end - 1, block_tokens)
        )
        chunk_start = F.greatest(start, block_start)
        return occurrences.withColumn("rank", F.explode(ranks)).withColumns(
            {
                "offset": chunk_start - block_start,
                "first_token": chunk_start - start,
                "n_tokens": F.least(end, block_start + block_tokens) - chunk_start,
            }
        )


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess over a cap is redistributed to the other sources by weight. A source without a
    weight gets 0. If all sources reach their cap, the targets can sum to less than ``total``.
    """
    if total < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("The total and the weights must not be negative")
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_tokens = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(
            remaining_tokens * shares[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_tokens = remaining_tokens - target
        remaining_weight = remaining_weight - shares[source]
    return targets


def ranked_slots(spark: SparkSession, block_counts: list[int]) -> DataFrame:
    """Assign each ``slot`` a source ``number`` and a ``rank`` among that source's slots.

    Source ``n`` gets exactly ``block_counts[n]`` slots.
    """
    n_slots = sum(block_counts)
    point = (
        F.col("slot").cast("decimal(19,0)") * golden_stride(n_slots) % max(n_slots, 1)
    )
    source_number = count_at_most(list(accumulate(block_counts)), point.cast("long"))
    slots = spark.range(n_slots).toDF("slot").withColumn("number", source_number)
    ranked = with_running_aggregates(
        slots, ["number"], ["slot"], rank=running_sum(F.lit(1))
    )
    return ranked.withColumn("rank", F.col("rank") - 1)


def golden_stride(n_slots: int) -> int:
    """Return a low-discrepancy stride, with ``stride / n_slots`` near the inverse golden ratio.

    Discrepancy grows with a number's continued fraction terms, which are all 1 for the golden
    ratio. Of the nearby strides coprime to ``n_slots``, the one with the smallest term sum is used.
    """

    def sum_continued_fraction_terms(numerator: int) -> int:
        total, denominator = 0, n_slots
        while numerator:
            total += denominator // numerator
            numerator, denominator = denominator % numerator, numerator
        return total

    ideal = (math.isqrt(5 * n_slots * n_slots) - n_slots) // 2
    candidates = sorted(
        range(max(ideal - 100, 1), ideal + 101), key=lambda stride: abs(stride - ideal)
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=sum_continued_fraction_terms,
    )
