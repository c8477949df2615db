"""Split CSV files into records in parallel, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in one task, because a reader that starts mid-file cannot know
whether it is inside quotes. Here each byte range is first scanned under both assumptions. Chaining
the results, one small row per range, gives the actual offset of each range's first record. A second
pass then reads from each of these offsets to the next.
"""

import csv
import posixpath
import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import arrow_files

RANGE_BYTES = 32 << 20
_MIN_RANGE_BYTES = 8 << 20

# A quote only opens a quoted field at the field's start; elsewhere it is a literal, as in 7" TRAY.
_OPEN_FIELD_PATTERN = rb'"(?<![^,\r\n]")[^"]*(?:""[^"]*)*'
_QUOTED_FIELD_PATTERN = re.compile(_OPEN_FIELD_PATTERN + rb'("?)')
_RECORD_PATTERN = re.compile(rb'(?:[^"\r\n]+|' + _OPEN_FIELD_PATTERN + rb'"?|")+')

_RANGE_SCAN_RESULT_TYPE = pa.struct(
    {"first_record": pa.int64(), "ends_inside": pa.bool_()}
)

Batches = Iterator[pa.RecordBatch]


class _ByteRange(NamedTuple):
    uri: str
    start: int
    end: int


def read_records(
    spark: SparkSession,
    uris: Sequence[str],
    header: Sequence[str],
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read each ``record`` as bytes, with its ``file_name``, ``file_block_start`` and ``row``.

    Every file must start with ``header``. The header row and empty lines are skipped. The encoding
    must be ASCII-compatible for quotes, commas and line endings.
    """
    sizes = {uri: _size(uri) for uri in uris}
    bytes_per_core = sum(sizes.values()) // spark.sparkContext.defaultParallelism
    range_bytes = min(range_bytes, max(bytes_per_core, _MIN_RANGE_BYTES))
    offsets = {uri: [0] for uri in uris}
    scan_ranges = [
        _ByteRange(uri, start, start + range_bytes)
        for uri, size in sizes.items()
        if size > range_bytes
        for start in range(0, size, range_bytes)
    ]
    if scan_ranges:
        result_type = "struct<first_record: long, ends_inside: boolean>"
        schema = f"uri string, start long, outside {result_type}, inside {result_type}"
        scans = sorted(
            _parallelize_ranges(spark, scan_ranges).mapInArrow(_scan, schema).collect()
        )
        for uri, file_scans in groupby(scans, key=lambda scan: scan.uri):
            in_quotes = False
            for scan in file_scans:
                first_record, in_quotes = scan.inside if in_quotes else scan.outside
                offsets[uri] += [first_record] if first_record else []

    aligned_ranges = [
        _ByteRange(uri, *bounds)
        for uri in uris
        for bounds in pairwise([*offsets[uri], sizes[uri]])
    ]
    return _parallelize_ranges(spark, aligned_ranges).mapInArrow(
        partial(_split_records, header=list(header)),
        "file_name string, file_block_start long, row long, record binary",
    )


def _size(uri: str) -> int:
    file_system, path = arrow_files.resolve_uri(uri)
    return file_system.get_file_info(path).size


def _parallelize_ranges(spark: SparkSession, ranges: Sequence[_ByteRange]) -> DataFrame:
    table = pa.table(list(map(list, zip(*ranges))), names=_ByteRange._fields)
    numbered = table.append_column("task", pa.array(range(len(ranges)), pa.int32()))
    return (
        spark.createDataFrame(numbered)
        .repartitionById(len(ranges), "task")
        .drop("task")
    )


def _open_ranges(batches: Batches) -> Iterator[tuple[_ByteRange, str, pa.NativeFile]]:
    for batch in batches:
        for byte_range in (_ByteRange(**row) for row in batch.to_pylist()):
            file_system, path = arrow_files.resolve_uri(byte_range.uri)
            with file_system.open_input_file(path) as file:
                yield byte_range, posixpath.basename(path), file


def _scan(batches: Batches) -> Batches:
    """Find each range's first record offset and final quote state, for both initial quote states.

    A range covers the lines that start within it.
    """
    for byte_range, _, file in _open_ranges(batches):
        start = _find_line_start(file, byte_range.start)
        end = _find_line_start(file, byte_range.end)
        lines = file.read_at(end - start, start)
        quote_prefixed = b'"' + lines
        record_end = start + _RECORD_PATTERN.match(quote_prefixed).end() - 1
        resume_offset = record_end if record_end < end else 0
        yield pa.record_batch(
            {
                "uri": [byte_range.uri],
                "start": [byte_range.start],
                "outside": pa.array(
                    [(start, _ends_inside_quotes(lines))], _RANGE_SCAN_RESULT_TYPE
                ),
                "inside": pa.array(
                    [(resume_offset, _ends_inside_quotes(quote_prefixed))],
                    _RANGE_SCAN_RESULT_TYPE,
                ),
            }
        )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        chunk = file.read_at(1 << 16, offset - 1)
        if b"\n" in chunk:
            return offset + chunk.index(b"\n")
        offset += len(chunk)
    return min(offset, file.size())


def _ends_inside_quotes(lines: bytes) -> bool:
    return any(
        not match[1] for match in deque(_QUOTED_FIELD_PATTERN.finditer(lines), maxlen=1)
    )


def _split_records(batches: Batches, header: list[str]) -> Batches:
    for byte_range, file_name, file in _open_ranges(batches):
        records = _RECORD_PATTERN.findall(
            file.read_at(byte_range.end - byte_range.start, byte_range.start)
        )
        if byte_range.start == 0 and records:
            file_header = next(csv.reader([records.pop(0).decode("latin-1")]))
            # Compare by prefix, since Spark adds an index to empty or duplicate column names.
            if len(file_header) != len(header) or not all(
                map(str.startswith, header, file_header)
            ):
                raise ValueError(
                    f"The header of {file_name} differs from that of the other files"
                )
        yield pa.record_batch(
            {
                "file_name": pa.repeat(file_name, len(records)),
                "file_block_start": pa.repeat(byte_range.start, len(records)),
                "row": pa.array(range(len(records)), pa.int64()),
                "record": pa.array(records, pa.binary()),
            }
        )
