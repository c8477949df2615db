"""Tests for Hilbert curve indexing, shard balance and file pruning."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.sharding import file_ranges, hilbert_index, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_columns,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_dataframe, to_records


@pytest.mark.parametrize(("axes", "bits"), [(1, 5), (2, 4), (3, 3), (4, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    coordinates = [
        F.shiftright("id", axis * bits) % (1 << bits) for axis in range(axes)
    ]
    grid = spark.range(1 << axes * bits).select(
        hilbert_index(coordinates, bits), F.array(*coordinates)
    )
    indexes, path = zip(*sorted(to_multiset(grid.toDF("index", "cell"))))
    assert indexes == tuple(range(1 << axes * bits))
    assert all(sum(abs(a - b) for a, b in zip(*step)) == 1 for step in pairwise(path))


def test_shards_are_balanced_and_sorted_despite_skew(spark, many_partitions, tmp_path):
    rng = random.Random(5)
    rows = [
        (n, rng.choice(["é", "b", None]), rng.random(), 1 + n % 50) for n in range(2000)
    ]
    rows += [(n, "hot", 0.5, 20) for n in range(2000, 3000)]
    df = make_dataframe(
        spark, rows, "doc_id long, source string, score double, weight int"
    )

    def repartition_and_write(name, num_partitions):
        options = {"size": F.col("weight"), "shards": 6, "file_size": 5000}
        repartitioned_df = df.repartition(num_partitions)
        return write_shards(
            repartitioned_df, f"{tmp_path}/{name}", ["source", "score"], **options
        )

    result = repartition_and_write("first", 5)
    assert to_multiset(result.select(df.columns)) == to_multiset(df)
    assert to_multiset(repartition_and_write("second", 2)) == to_multiset(result)
    sorted_rows = to_records(result.orderBy("shard", "slot"))
    shard_weights = defaultdict(list)
    for row in sorted_rows:
        assert row["slot"] == len(shard_weights[row["shard"]])
        shard_weights[row["shard"]].append(row["weight"])
    assert all(a["curve_index"] <= b["curve_index"] for a, b in pairwise(sorted_rows))
    target_weight = sum(row[3] for row in rows) / 6
    assert all(
        abs(sum(shard_weights[shard]) - target_weight) <= 50 for shard in range(6)
    )
    assert len(result.inputFiles()) == 18


def test_filter_on_any_dimension_prunes_most_files(spark, tmp_path):
    dimensions = {
        "x": F.pow(F.xxhash64("id") % 1000, 3),
        "y": F.md5(F.col("id").cast("string")),
    }
    df = spark.range(8000).withColumns(dimensions)
    options = {"size": F.lit(1), "shards": 4, "file_size": 125, "id_column": "id"}
    sharded_df = write_shards(df, f"{tmp_path}/shards", ["x", "y"], **options)
    files = to_records(file_ranges(sharded_df, {"x": "x", "y": "y"}))
    assert Counter(file["n_rows"] for file in files) == {125: 64}
    for name, value in (("x", 1e7), ("y", "5")):
        assert (
            sum(file[f"min_{name}"] <= value <= file[f"max_{name}"] for file in files)
            <= 16
        )


def test_assigns_every_edge_case_row_to_a_shard(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "same"), (None, "same"), (3, "one")]
    docs = with_conflicting_columns(documents(spark, rows), "shard", "slot")
    non_finite_col = F.when(F.col("doc_id") > 3, float("nan")).otherwise(float("-inf"))
    dimensions = ["lang", "doc_id", non_finite_col]
    sharded_df = write_shards(
        docs, f"{tmp_path}/s", dimensions, size=F.length("text"), shards=3
    )
    result = collect_and_check_columns(sharded_df)
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    assert len({(row["shard"], row["slot"]) for row in result}) == len(rows)
    assert {row["shard"] for row in result} <= {0, 1, 2}
