"""Apply a small Python function to each row of a DataFrame that has one row per file."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 32 << 20
_SLICE_BYTES = 1 << 20


def flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    schema: str,
    keep_columns: Sequence[str] = (),
    max_batch_rows: int = 2048,
) -> DataFrame:
    """Apply `func` to each row and flatten the results, transferring data in Arrow batches.

    The result has the input columns in `keep_columns`, followed by the `schema` columns. Fields
    that `func` omits are null. Batches are flushed by byte size as well as row count, to limit
    the number of file bodies a task holds in memory.
    """
    fields = [df.schema[name] for name in keep_columns] + StructType.fromDDL(
        schema
    ).fields
    result_schema = StructType(fields).toNullable()
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in chain.from_iterable(map(_rows_of, batches)):
            passthrough = {name: row[name] for name in keep_columns}
            for output_row in func(row):
                buffer.append(passthrough | output_row)
                buffer_bytes += sum(
                    len(v) for v in output_row.values() if isinstance(v, bytes)
                )
                if len(buffer) >= max_batch_rows or buffer_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, result_schema)


def for_each_row(df: DataFrame, func: Callable[[dict], object]) -> None:
    """Call `func` on each row on the executors. It must be idempotent, as tasks can be retried."""

    def process_row(row: dict) -> Iterable[dict]:
        func(row)
        return ()

    flat_map_rows(df, process_row, "done boolean").collect()


def _rows_of(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield rows as dicts, converting in slices because Python objects are several times larger."""
    if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
        yield from _rows_of(batch[: len(batch) // 2])
        yield from _rows_of(batch[len(batch) // 2 :])
    else:
        yield from batch.to_pylist()
