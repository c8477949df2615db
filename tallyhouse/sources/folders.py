"""Atomic writes of output folders.

Output is written to a hidden staging path and then renamed into place, so readers never see partial
results and an interrupted job is safe to rerun. Nothing is overwritten or deleted. Like Spark's
own streaming checkpoints, this requires a file system with atomic renames.
"""

import fnmatch
import json
import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

COMPRESSED = (".bz2", ".deflate", ".gz", ".gzip", ".lz4", ".snappy", ".zst", ".zstd")

_NOTE = "_note.json"
_VERSION_NAME = "v" + "[0-9]" * 10


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, as Spark would resolve it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def set_sequential_mtimes(spark: SparkSession, folder: str, clock: int) -> int:
    """Set part file mtimes 1 ms apart, starting at ``clock``, and return the next unused mtime."""
    part_files = [
        name for name in list_names(spark, folder) if name.startswith("part-")
    ]
    for mtime_ms, name in enumerate(sorted(part_files, key=len), clock):
        file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
        file_system.setTimes(hadoop_path, mtime_ms, -1)
    return clock + len(part_files)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, or raise ``FileExistsError`` if ``target`` already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    # FileSystem.rename would nest the folder inside an existing target; FileContext fails instead.
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    no_options = spark.sparkContext._gateway.new_array(
        _get_hadoop_class(spark, "Options$Rename"), 0
    )
    try:
        file_context.rename(source_path, target_path, no_options)
    except Py4JJavaError as error:
        if file_system.exists(target_path):
            raise FileExistsError(f"{target} exists already") from error
        raise


def make_staging_path(parent: str) -> str:
    """Return a unique staging path under ``parent`` that Spark ignores when reading ``parent``."""
    return posixpath.join(parent, "_staging", uuid.uuid4().hex)


@contextmanager
def staged(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path and, on success, rename it to ``folder``, which must not exist yet."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    staging_path = make_staging_path(posixpath.dirname(folder.rstrip("/")))
    yield staging_path
    move(spark, staging_path, folder)


def write_metadata(spark: SparkSession, folder: str, note: Mapping[str, Any]) -> None:
    """Write ``note`` to a JSON metadata file in ``folder``. Spark's readers ignore the file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{_NOTE}")
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the metadata written by :func:`write_metadata`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{_NOTE}")
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class Versions:
    """Version subfolders under one path, numbered from 1 and immutable once published.

    A stream adds thousands a day. Each is indexed by an empty marker folder in a shallow tree under
    ``_announced``, so finding the latest takes three small listings regardless of version count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @staticmethod
    def name(number: int) -> str:
        """Return the name of a version's folder."""
        return f"v{number:010d}"

    def folder(self, number: int) -> str:
        """Return the path of a version's folder."""
        return f"{self.path}/{self.name(number)}"

    def numbers(self) -> list[int]:
        """Return all published version numbers in ascending order."""
        names = fnmatch.filter(list_names(self.spark, self.path), _VERSION_NAME)
        return [int(name[1:]) for name in names]

    def latest(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        digits = []
        for _ in range(3):
            digits.append(
                self._last_match("/".join(["_announced", *digits, "[0-9]*"])) or "0"
            )
        indexed_version = int("".join(digits))
        # A writer may have failed after creating its marker but before committing.
        for number in (indexed_version, indexed_version - 1):
            if number > 0 and self._has(number) and not self._has(number + 1):
                return number
        return int(self._last_match(_VERSION_NAME)[1:] or 0)

    def note(self, number: int | None = None) -> dict[str, Any]:
        """Return the metadata of a version (the latest by default); empty for version 0."""
        number = self.latest() if number is None else number
        return read_metadata(self.spark, self.folder(number)) if number else {}

    def superseded(self) -> list[str]:
        """Return the paths that a retention job may delete once no reader is using them.

        These are the older versions, or parts of them, that the latest metadata does not list
        under ``folders``, plus the files it lists as ``replaced``. If the metadata has no
        ``folders`` key, as with a log, all versions are retained.
        """
        latest = self.latest()
        metadata = self.note(latest)
        if "folders" not in metadata:
            return []
        referenced = set(metadata["folders"])
        partially_referenced = {posixpath.dirname(name) for name in referenced}
        candidates = []
        for name in (self.name(number) for number in self.numbers() if number < latest):
            if name in partially_referenced:
                parts = list_names(self.spark, f"{self.path}/{name}")
                candidates += [
                    f"{name}/{part}"
                    for part in parts
                    if not part.startswith(("_", "."))
                ]
            else:
                candidates.append(name)
        candidates += metadata.get("replaced", [])
        return [f"{self.path}/{name}" for name in candidates if name not in referenced]

    @contextmanager
    def publish(self, number: int) -> Iterator[str]:
        """Stage and commit a version. If two writers use the same number, the second fails."""
        staging_path = make_staging_path(self.path)
        yield staging_path
        self.adopt(staging_path, number)

    def adopt(self, staging_path: str, number: int) -> None:
        """Commit a staged folder as a version; raise ``FileExistsError`` if the version exists."""
        digits = self.name(number)[1:]
        make_folder(
            self.spark,
            f"{self.path}/_announced/{digits[:5]}/{digits[5:8]}/{digits[8:]}",
        )
        move(self.spark, staging_path, self.folder(number))

    def _has(self, number: int) -> bool:
        return exists(self.spark, self.folder(number))

    def _last_match(self, pattern: str) -> str:
        file_system, hadoop_path = _resolve_hadoop_path(
            self.spark, f"{self.path}/{pattern}"
        )
        matches = file_system.globStatus(hadoop_path)
        return matches[-1].getPath().getName() if matches else ""


class Report:
    """A versioned set of tables that are replaced together atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = Versions(spark, path)

    def publish(self, tables: Mapping[str, DataFrame], **note: Any) -> None:
        """Write a new version, which becomes current once all its tables are written."""
        with self.edition(**note) as write_table:
            for name, rows in tables.items():
                write_table(name, rows)

    @contextmanager
    def edition(self, **note: Any) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
        """Yield a function that writes a table to a new version and reads it back.

        This lets later tables build on earlier ones, and lets all be validated before publishing.
        The version is committed only if the block succeeds.
        """

        def write_table(name: str, rows: DataFrame) -> DataFrame:
            rows.write.parquet(f"{folder}/{name}")
            return self.spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

        with self._versions.publish(self._versions.latest() + 1) as folder:
            yield write_table
            write_metadata(self.spark, folder, {**note, "folders": []})

    def read(self, table: str) -> DataFrame:
        """Read one table from the current version."""
        return self.read_together(table)[0]

    def read_together(self, *tables: str) -> list[DataFrame]:
        """Read several tables from the current version as a consistent snapshot."""
        version_path = self._versions.folder(self._versions.latest())
        return [self.spark.read.parquet(f"{version_path}/{table}") for table in tables]

    def note(self) -> dict[str, Any]:
        """Return the current version's metadata; empty if nothing has been published yet."""
        return self._versions.note()


def _get_hadoop_class(spark: SparkSession, name: str) -> Any:
    return _get_java_class(spark._jvm, f"org.apache.hadoop.fs.{name}")


@lru_cache(maxsize=8)
def _get_java_class(jvm: Any, name: str) -> Any:
    return getattr(jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
