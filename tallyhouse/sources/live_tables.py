"""Parquet tables with idempotent micro-batch writes: a replayed batch is committed only once."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.frames import conform_to_schema, empty
from tallyhouse.operators.skew import measured
from tallyhouse.schemas import LONG, STRING, record
from tallyhouse.sources import folders

# The batch id of rows that are written before a stream starts.
BEFORE_FIRST_BATCH = -1

FOLD_AFTER = 16
ROWS_PER_BUCKET = 1_000_000

_FEW_KEYS = 1000
_KEY_HASH = "key_hash"

# Maps each active folder of a table, oldest first, to its bucket count.
Layout = dict[str, int]


class BatchTable:
    """An append-only table partitioned by ``batch_id``, for receipts, quarantine and audit rows."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def has(self, batch_id: int) -> bool:
        """Return whether this batch has been committed."""
        return folders.exists(self.spark, self._folder(batch_id))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows of a batch, unless it is already committed."""
        if not self.has(batch_id):
            with folders.staged(self.spark, self._folder(batch_id)) as staging_path:
                conform_to_schema(rows, self.schema).write.parquet(staging_path)

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` column."""
        schema = _with_batch_id(self.schema)
        if not folders.exists(self.spark, self.path):
            return empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


class LiveTable:
    """A merge-on-read table maintained by a stream.

    Each batch writes only its changed rows, which are upserted by ``keys``, or appended if the
    table is ``append_only``. Recent folders are compacted into one so that a reader never opens
    more than ``fold_after`` folders. A large old folder is excluded from compaction until the later
    ones together reach its size. Large folders are bucketed by a hash of the keys, so a batch scans
    only the files that can contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        fold_after: int | None = None,
        append_only: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = tuple(keys)
        self._fold_after = fold_after or FOLD_AFTER
        self._append_only = append_only or not keys
        self._versions = folders.Versions(spark, path)

    def note(self) -> dict[str, Any]:
        """Return the last commit's metadata, including its ``batch_id``; empty for a new table."""
        return self._versions.note()

    def has(self, batch_id: int) -> bool:
        """Return whether this batch has been committed."""
        metadata = self.note()
        return bool(metadata) and metadata["batch_id"] >= batch_id

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        layout = self._layout()
        return self._current(self._scan(list(layout)), layout)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by the batch in progress."""
        latest_df = self._scan(list(self._layout())[-1:])
        return latest_df.filter(F.col("batch_id") == batch_id).select(self.schema.names)

    def candidates(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows of an append-only table whose keys are in ``keys_df``."""
        return self._scan_for(keys_df, self._layout()).select(self.schema.names)

    def update(
        self, rows: DataFrame, batch_id: int, large: bool = False, **metadata: Any
    ) -> None:
        """Write new and changed rows, unless this batch is already committed.

        Set ``large`` if ``rows`` may exceed the size of a micro-batch.
        """
        if self.has(batch_id):
            return
        layout, changes_df = self._layout(), self._stamped(rows, batch_id)
        if len(layout) >= self._fold_after:
            to_compact = list(layout)[self._count_large(list(layout)) :]
            changes_df = self._newest(self._scan(to_compact).unionByName(changes_df))
            large = True
            layout = {
                name: buckets
                for name, buckets in layout.items()
                if name not in to_compact
            }
        self._write(changes_df, layout, large, batch_id=batch_id, **metadata)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``rows``, unless this batch is already committed."""
        if not self.has(batch_id):
            self._write(
                self._stamped(rows, batch_id), {}, large=False, batch_id=batch_id
            )

    def seed(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` as its initial state before the first batch."""
        seed_df = self._stamped(rows, BEFORE_FIRST_BATCH)
        self._write(seed_df, {}, large=True, batch_id=BEFORE_FIRST_BATCH)

    def accumulate(
        self, delta_df: DataFrame, batch_id: int, **agg_overrides: Column
    ) -> None:
        """Merge a batch's metrics into the table by key, or into its single row if it has no keys.

        Metrics are summed, unless ``agg_overrides`` gives another aggregate for their column.
        """
        delta_df = conform_to_schema(delta_df, self.schema)
        metric_cols = (name for name in self.schema.names if name not in self.keys)
        agg_exprs = [
            agg_overrides.get(name, F.sum(name)).alias(name) for name in metric_cols
        ]
        if self.keys:
            combined_df = self._with_current_rows(delta_df)
            self.update(combined_df.groupBy(*self.keys).agg(*agg_exprs), batch_id)
        else:
            self.replace(self.read().unionByName(delta_df).agg(*agg_exprs), batch_id)

    def _with_current_rows(self, delta_df: DataFrame) -> DataFrame:
        """Union ``delta_df`` with the table's current rows that have the same keys."""
        layout = self._layout()
        if not layout:
            return delta_df
        # Compare keys as structs to make the join null-safe.
        (delta_df, is_small), join_key = measured(delta_df), F.struct(*self.keys)
        keys_df = delta_df.select(join_key.alias("_wanted"))
        matched_df = self._scan_for(delta_df, layout).join(
            F.broadcast(keys_df) if is_small else keys_df,
            join_key == F.col("_wanted"),
            "left_semi",
        )
        return self._current(matched_df, layout).unionByName(delta_df)

    def _layout(self) -> Layout:
        metadata = self.note()
        return {
            name: metadata.get("buckets", {}).get(name, 1)
            for name in metadata.get("folders", [])
        }

    def _count_large(self, names: list[str]) -> int:
        """Count the oldest folders (at most half) that are each larger than all later ones combined."""
        sizes = [
            folders.get_size_in_bytes(self.spark, path) for path in self._paths(names)
        ]
        num_large = 0
        while num_large < len(sizes) // 2 and sizes[num_large] > sum(
            sizes[num_large + 1 :]
        ):
            num_large += 1
        return num_large

    def _paths(self, names: list[str]) -> list[str]:
        return [f"{self._versions.path}/{name}" for name in names]

    def _scan_for(self, keys_df: DataFrame, layout: Layout) -> DataFrame:
        """Scan only the buckets for ``keys_df``, pushing down a hash filter for small key sets."""
        max_buckets = max(layout.values(), default=1)
        if max_buckets == 1:
            return self._scan(list(layout))
        hashes_df = keys_df.select(self._key_hash())
        hashes = [value for (value,) in hashes_df.distinct().take(_FEW_KEYS + 1)]
        use_pushdown = len(hashes) <= _FEW_KEYS
        if not use_pushdown:
            # Bucket counts are powers of two, so hash % max_buckets determines every folder's bucket.
            bucket_ids_df = hashes_df.select(
                F.pmod(_KEY_HASH, F.lit(max_buckets))
            ).distinct()
            hashes = [value for (value,) in bucket_ids_df.collect()]
        names = []
        for name, count in layout.items():
            bucket_ids = sorted({value % count for value in hashes})
            names += (
                [f"{name}/bucket={bucket}" for bucket in bucket_ids]
                if count > 1
                else [name]
            )
        pruned_df = self._scan(names)
        return (
            pruned_df.filter(F.col(_KEY_HASH).isin(hashes))
            if use_pushdown
            else pruned_df
        )

    def _scan(self, names: list[str]) -> DataFrame:
        schema = _with_batch_id(self.schema).add(_KEY_HASH, LONG)
        if not names:
            return empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *self._paths(names), recursiveFileLookup=True
        )

    def _current(self, rows: DataFrame, layout: Layout) -> DataFrame:
        return (self._newest(rows) if len(layout) > 1 else rows).select(
            self.schema.names
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        if self._append_only:
            return rows
        latest_row = F.max_by(F.struct("*"), "batch_id").alias("row")
        return rows.groupBy(*self.keys).agg(latest_row).select("row.*")

    def _key_hash(self) -> Column:
        return F.xxhash64(*self.keys or [F.lit(0)]).alias(_KEY_HASH)

    def _stamped(self, rows: DataFrame, batch_id: int) -> DataFrame:
        batch_id_col = F.lit(batch_id).cast(LONG).alias("batch_id")
        return conform_to_schema(rows, self.schema).select(
            "*", batch_id_col, self._key_hash()
        )

    def _write(
        self, rows: DataFrame, base_layout: Layout, large: bool, **metadata: Any
    ) -> None:
        version = self._versions.latest() + 1
        buckets = (
            1 << (rows.count() // ROWS_PER_BUCKET).bit_length()
            if large and self.keys
            else 1
        )
        with self._versions.publish(version) as folder:
            if buckets > 1:
                self._write_buckets(rows, buckets, folder)
            else:
                (rows.hint("rebalance") if large else rows).write.parquet(folder)
            layout = {**base_layout, self._versions.name(version): buckets}
            folders.write_metadata(
                self.spark, folder, dict(metadata, folders=[*layout], buckets=layout)
            )

    def _write_buckets(self, rows: DataFrame, buckets: int, folder: str) -> None:
        bucketed_df = rows.withColumn(
            "bucket", F.pmod(_KEY_HASH, F.lit(buckets)).cast("int")
        )
        bucketed_df = bucketed_df.repartitionById(
            buckets, "bucket"
        ).sortWithinPartitions("bucket", _KEY_HASH)
        bucketed_df.write.partitionBy("bucket").parquet(folder)
        # Readers load buckets by path, so empty buckets need a folder too.
        existing_names = set(folders.list_names(self.spark, folder))
        for name in {f"bucket={bucket}" for bucket in range(buckets)} - existing_names:
            folders.make_folder(self.spark, f"{folder}/{name}")


def open_invoice_number_index(spark: SparkSession, path: str) -> LiveTable:
    """Open the append-only index of invoice numbers already in use."""
    return LiveTable(
        spark, path, record(invoice_no=STRING), ["invoice_no"], append_only=True
    )


def _with_batch_id(schema: StructType) -> StructType:
    return StructType([*schema, StructField("batch_id", LONG)])
