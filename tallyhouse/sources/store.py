"""Versioned Parquet store of nested invoice records, unique by invoice number.

Each write commits a new version folder whose metadata lists the store's active folders. This gives
readers snapshot isolation and makes writes atomic. If two concurrent writes both insert, or both
replace the same folder, the second fails to preserve uniqueness. Compaction can run concurrently
with streaming ingestion.

Duplicate checks use a hash-partitioned invoice number index in ``numbers``, plus the few folders
that are not indexed yet, so the cost of an insert does not grow with the store.
"""

import posixpath
from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import conform_to_schema, empty, observe_metrics
from tallyhouse.functions.invoices import invoice_month
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.uniqueness import get_new_invoices
from tallyhouse.schemas import STORED_INVOICE_SCHEMA, STRING
from tallyhouse.settings import TARGET_PARTITION_BYTES, limit_partition_size
from tallyhouse.sources import folders
from tallyhouse.sources.live_tables import open_invoice_number_index
from tallyhouse.sources.tables import strict_reader

TIDY_AFTER = 12
SMALL_FOLDER_BYTES = 64 << 20

_MONTH_PREFIX = "invoice_month="
_STORE_FILE_PATTERN = rf"/(v\d+(?:/{_MONTH_PREFIX}[^/]+)?/[^/]+)$"


class StoreChanged(RuntimeError):
    """Raised when a write conflicts with another write that committed first."""


class StoreSnapshot(NamedTuple):
    """One version of the store: the active ``folders``, excluding their ``replaced`` files.

    ``corrections`` is the cumulative count of corrected invoices. ``corrected_months`` maps each
    invoice month to the latest version in which a correction added or removed one of its invoices.
    """

    version: int = 0
    folders: Sequence[str] = ()
    last_seq: int = 0
    corrections: int = 0
    replaced: Sequence[str] = ()
    corrected_months: Mapping[str, int] = {}

    def folders_since(self, version: int) -> list[str]:
        """Return the folders written after ``version``."""
        return [
            name for name in self.folders if int(name.partition("/")[0][1:]) > version
        ]


class PendingInsert(NamedTuple):
    """An uncommitted insert, with incoming rows split into new ``invoices`` and ``duplicates``."""

    state: StoreSnapshot
    invoices: DataFrame
    inserted: int
    duplicates: DataFrame


def month_of_folder(folder: str) -> str | None:
    """Return a folder's invoice month partition value, or None if it is unpartitioned."""
    return folder.partition(_MONTH_PREFIX)[2] or None


class InvoiceStore:
    """Reads and writes the invoice store at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = folders.Versions(spark, path)
        self._ledger = open_invoice_number_index(spark, f"{self.path}/numbers")

    def exists(self) -> bool:
        """Return whether the store has been created."""
        return self._versions.latest() > 0

    def create(self, invoices: DataFrame | None = None) -> "InvoiceStore":
        """Create the store, optionally seeded with stored invoices. Raise if it already exists."""
        if self.exists():
            raise FileExistsError(f"There is a store at {self.path} already")
        with self._versions.publish(1) as staging_path, limit_partition_size(
            self.spark
        ):
            snapshot = StoreSnapshot(version=1)
            if invoices is not None:
                df = conform_to_schema(
                    invoices, STORED_INVOICE_SCHEMA
                ).sortWithinPartitions("invoice_no")
                df, metrics = observe_metrics(df, last_seq=F.max("ingest_seq"))
                df.write.parquet(staging_path)
                snapshot = StoreSnapshot(
                    1, [self._versions.name(1)], metrics.get["last_seq"] or 0
                )
            folders.write_metadata(self.spark, staging_path, snapshot._asdict())
        return self

    def ensure(self) -> "InvoiceStore":
        """Create an empty store if none exists."""
        return self if self.exists() else self.create()

    def state(self) -> StoreSnapshot:
        """Return the latest snapshot. Raise ``FileNotFoundError`` if the store does not exist."""
        version = self._versions.latest()
        if not version:
            raise FileNotFoundError(f"There is no store at {self.path}")
        return StoreSnapshot(**self._versions.note(version))

    def read(self, snapshot: StoreSnapshot | None = None) -> DataFrame:
        """Read all invoices in ``snapshot``, which defaults to the latest."""
        snapshot = snapshot or self.state()
        return self.read_parts(snapshot, snapshot.folders).drop("file")

    def read_months(self, start: str, end: str) -> DataFrame:
        """Read invoices in an inclusive ``yyyy-MM`` range, pruning other month partitions."""
        snapshot = self.state()
        names = [
            name
            for name in snapshot.folders
            if start <= (month_of_folder(name) or end) <= end
        ]
        invoices = self.read_parts(snapshot, names).drop("file")
        return invoices.filter(invoice_month().between(start, end))

    def read_since(
        self, snapshot: StoreSnapshot, version: int, last_seq: int
    ) -> DataFrame:
        """Read invoices inserted after ``version``, whose max ``ingest_seq`` was ``last_seq``."""
        invoices = self.read_parts(snapshot, snapshot.folders_since(version)).drop(
            "file"
        )
        return invoices.filter(F.col("ingest_seq") > last_seq) if version else invoices

    def read_parts(self, snapshot: StoreSnapshot, names: Collection[str]) -> DataFrame:
        """Read the given folders or files of a snapshot, adding a source ``file`` column."""
        if not names:
            return self._scan([]).withColumn("file", F.lit(None).cast(STRING))
        invoices = self._scan([f"{self.path}/{name}" for name in names])
        source_file = F.regexp_extract("_metadata.file_path", _STORE_FILE_PATTERN, 1)
        return invoices.withColumn("file", source_file).filter(
            ~F.col("file").isin(*snapshot.replaced)
        )

    def taken_numbers(
        self, snapshot: StoreSnapshot, lookup_keys: DataFrame
    ) -> DataFrame:
        """Return stored invoice numbers in ``lookup_keys``, plus others from the files scanned."""
        unindexed_numbers = self._unentered(snapshot).select("invoice_no")
        return unindexed_numbers.union(self._ledger.candidates(lookup_keys))

    def plan_insert(
        self, incoming: DataFrame, order_by: Sequence[str]
    ) -> PendingInsert:
        """Select the first row for each new invoice number and assign it the next ``ingest_seq``.

        The ``order_by`` columns must be non-null and uniquely identify a row. ``incoming`` is
        evaluated more than once. Record the duplicates before calling :meth:`insert`, because a
        retry after the commit sees every row as a duplicate.
        """
        snapshot, order_by = self.state(), list(order_by)
        lookup_existing = partial(self.taken_numbers, snapshot)
        new_rows = get_new_invoices(
            incoming.select("invoice_no", *order_by), order_by, lookup_existing
        )
        first_seq = snapshot.last_seq + 1
        keys, count = number_rows(
            new_rows.select(order_by), order_by, "ingest_seq", first_seq, as_keys=True
        )
        return PendingInsert(
            snapshot,
            incoming.join(keys, order_by),
            count,
            incoming.join(keys, order_by, "left_anti"),
        )

    def insert(self, plan: PendingInsert) -> None:
        """Commit the plan's new invoices, if any."""
        if plan.inserted:
            self.write(plan.state, plan.invoices, inserted=plan.inserted)
            self.tidy()

    def tidy(self) -> None:
        """Compact the newest small folders and update the index to keep inserts cheap.

        Runs only when at least ``TIDY_AFTER`` folders are unindexed, or any of them is large.
        """
        snapshot = self.state()
        unindexed_folders = snapshot.folders_since(
            self._ledger.note().get("batch_id", 0)
        )
        if len(unindexed_folders) < TIDY_AFTER and all(
            map(self._is_small, unindexed_folders)
        ):
            return
        if len(small_folders := self.small_tail(snapshot)) > 1:
            num_files = (
                sum(map(self._size, small_folders)) // TARGET_PARTITION_BYTES + 1
            )
            # A concurrent compaction may merge these folders first, so a conflict is harmless.
            with suppress(StoreChanged), limit_partition_size(self.spark):
                self.write(
                    snapshot,
                    self.read_parts(snapshot, small_folders).coalesce(num_files),
                    replacing=small_folders,
                )
            snapshot = self.state()
        unindexed_invoices = self._unentered(snapshot)
        self._ledger.update(
            unindexed_invoices, snapshot.version, large=True, last_seq=snapshot.last_seq
        )

    def small_tail(self, snapshot: StoreSnapshot) -> list[str]:
        """Return the newest small unpartitioned folders, the only ones :meth:`tidy` compacts."""
        unpartitioned = (
            name for name in reversed(snapshot.folders) if not month_of_folder(name)
        )
        return list(takewhile(self._is_small, unpartitioned))

    def write(
        self,
        base: StoreSnapshot,
        invoices: DataFrame,
        *,
        replacing: Collection[str] = (),
        inserted: int = 0,
        corrected: int = 0,
        corrected_months: Collection[str] = (),
        by_month: bool = False,
    ) -> None:
        """Commit ``invoices``, derived from the ``base`` snapshot, as a new version.

        They must be the rows of the ``replacing`` folders or files (``corrected`` of them changed)
        plus ``inserted`` new rows. A replacement is aborted if the row count does not match. Files
        are sorted by invoice number to enable data skipping on lookups.
        """
        staging_path = folders.make_staging_path(self.path)
        df = conform_to_schema(invoices, STORED_INVOICE_SCHEMA)
        if by_month:
            suffixes = [f"/{month}" for month in self._write_months(df, staging_path)]
        else:
            df.sortWithinPartitions("invoice_no").write.parquet(staging_path)
            suffixes = [""]
        if replacing:
            expected_count = self.read_parts(base, replacing).count() + inserted
            written_count = self._scan([staging_path]).count()
            if written_count != expected_count:
                raise RuntimeError(
                    f"Wrote {written_count} invoices instead of {expected_count}"
                )

        current = self.state()
        if (inserted and current.last_seq != base.last_seq) or _has_write_conflict(
            base, current, replacing
        ):
            raise StoreChanged(
                f"Another job wrote to {self.path} meanwhile; run this one again"
            )
        version = current.version + 1
        active_folders, replaced_files = self._without(current, replacing)
        next_snapshot = StoreSnapshot(
            version,
            active_folders
            + [self._versions.name(version) + suffix for suffix in suffixes],
            current.last_seq + inserted,
            current.corrections + corrected,
            replaced_files,
            {**current.corrected_months, **dict.fromkeys(corrected_months, version)},
        )
        folders.write_metadata(self.spark, staging_path, next_snapshot._asdict())
        self._versions.adopt(staging_path, version)

    def _without(
        self, snapshot: StoreSnapshot, paths: Collection[str]
    ) -> tuple[list[str], list[str]]:
        """Return the active folders and their replaced files after removing ``paths``."""
        active_folders = set(snapshot.folders).difference(paths)
        removed = {*snapshot.replaced, *paths}
        for folder in active_folders.intersection(map(posixpath.dirname, paths)):
            names = folders.list_names(self.spark, f"{self.path}/{folder}")
            if all(
                f"{folder}/{name}" in removed
                for name in names
                if name.startswith("part-")
            ):
                active_folders.remove(folder)
        replaced_files = (
            name for name in removed if posixpath.dirname(name) in active_folders
        )
        return sorted(active_folders), sorted(replaced_files)

    def _unentered(self, snapshot: StoreSnapshot) -> DataFrame:
        """Read the invoices that are not yet in the invoice number index."""
        index_metadata = self._ledger.note()
        return self.read_since(
            snapshot,
            index_metadata.get("batch_id", 0),
            index_metadata.get("last_seq", 0),
        )

    def _is_small(self, folder: str) -> bool:
        return self._size(folder) < SMALL_FOLDER_BYTES

    def _size(self, folder: str) -> int:
        return folders.get_size_in_bytes(self.spark, f"{self.path}/{folder}")

    def _write_months(self, invoices: DataFrame, folder: str) -> list[str]:
        with_month = invoices.select("*", invoice_month())
        sorted_invoices = with_month.sortWithinPartitions("invoice_month", "invoice_no")
        sorted_invoices.write.partitionBy("invoice_month").parquet(folder)
        return [
            name
            for name in folders.list_names(self.spark, folder)
            if month_of_folder(name)
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty(self.spark, STORED_INVOICE_SCHEMA)
        return strict_reader(self.spark, STORED_INVOICE_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )


def read_invoices(spark: SparkSession, path: str) -> DataFrame:
    """Read invoices from a store or from a plain Parquet table with the same schema."""
    store = InvoiceStore(spark, path)
    return (
        store.read()
        if store.exists()
        else strict_reader(spark, STORED_INVOICE_SCHEMA).parquet(path)
    )


def _has_write_conflict(
    base: StoreSnapshot, current: StoreSnapshot, paths: Collection[str]
) -> bool:
    """Return whether any of ``paths``, or a file within them, was replaced since ``base``."""
    replaced_files = set(current.replaced).difference(base.replaced)
    removed = replaced_files | set(base.folders).difference(current.folders)
    modified = removed.union(map(posixpath.dirname, replaced_files))
    return any(path in modified or posixpath.dirname(path) in removed for path in paths)
