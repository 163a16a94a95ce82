"""Split large CSV files into records in parallel, with support for multiline fields.

A line break ends a record unless it is preceded by an odd number of quotes. This module only tracks
quote parity; field parsing is left to Spark's CSV parser.
"""

import codecs
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doorstep.operators.joins import union_by_name
from doorstep.sources.byte_ranges import ScanResult, plan_splits, repartition_splits
from doorstep.sources.file_tree import Folder

_QUOTE, _COMMA, _LINE_BREAK = b'",\n'
_RECORDS_PER_BATCH = 10_000


def read_records(files_df: DataFrame, root: str, split_bytes: int) -> DataFrame:
    """Read each raw `record` of the listed files, with its line break and an `is_header` flag."""
    is_large = col("size_bytes") > split_bytes
    large_file_splits_df = plan_splits(
        files_df.filter(is_large), root, scan_quotes, split_bytes
    )
    splits_df = repartition_splits(
        union_by_name([large_file_splits_df, files_df.filter(~is_large)])
    )
    return splits_df.mapInArrow(
        partial(_read_record_batches, Folder(root)), "record binary, is_header boolean"
    )


def scan_quotes(file: BinaryIO, start: int, end: int) -> list[ScanResult]:
    """Scan the lines that start in a byte range from both initial states: unquoted and quoted."""
    if start:
        file.seek(start - 1)
        start += len(file.readline(end - start + 1)) - 1
    elif file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8:
        start = file.tell()
        end = max(end, file.tell() + 1)
    file.seek(start)
    lines = file.read(end - start - 1) + file.readline() if start < end else b""

    results = []
    for in_quotes in (0, 1):
        record_ends = find_record_ends(lines, in_quotes)
        boundaries = [
            offset
            for offset in ([0], record_ends[:1].tolist())[in_quotes]
            if offset < len(lines)
        ]
        ends_in_quotes = len(lines) not in record_ends[-1:] if lines else in_quotes
        results.append(
            ScanResult(
                int(ends_in_quotes), start + boundaries[0] if boundaries else None
            )
        )
    return results


def find_record_ends(lines: bytes, in_quotes: int = 0) -> np.ndarray:
    """Return the offset just after each unquoted line break.

    Escaped (doubled) quotes do not affect parity. A quote can only open a quoted field at the start
    of that field; elsewhere it resets the parity, so a stray quote, as in `5" disk`, is harmless.
    """
    data = np.frombuffer(lines, np.uint8)
    quote_offsets = np.flatnonzero(data == _QUOTE)
    newline_offsets = np.flatnonzero(data == _LINE_BREAK)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    odd_run_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    is_field_start = (odd_run_offsets == 0) | np.isin(
        data[odd_run_offsets - 1], (_COMMA, _LINE_BREAK)
    )

    run_counts = np.arange(len(odd_run_offsets) + 1)
    last_reset = np.maximum.accumulate(
        np.where(np.append(True, is_field_start), -in_quotes, run_counts)
    )
    is_quoted = (run_counts - last_reset) % 2
    return (
        newline_offsets[
            is_quoted[np.searchsorted(odd_run_offsets, newline_offsets)] == 0
        ]
        + 1
    )


def _read_record_batches(
    tree: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        split = row["stretch"] or {"start": 0, "end": row["size_bytes"]}
        start, end = split["start"], split["end"]
        with tree.open(row["file_path"]) as file:
            file.seek(start)
            lines = file.read(end - start)
        if start == 0:
            lines = lines.removeprefix(codecs.BOM_UTF8).lstrip(b"\r\n")
        offsets = np.union1d(find_record_ends(lines), [0, len(lines)]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(lines)]
        records = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        table = pa.table(
            {"record": records, "is_header": (offsets[:-1] == 0) & (start == 0)}
        )
        yield from table.to_batches(_RECORDS_PER_BATCH)
