"""Deduplicate a stream by id without a watermark, using one bit of state per id."""

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    from_json,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

RANGE_BITS = 15

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on a non-null integer column, like `dropDuplicates`.

    The state is one compressed bitmap per range of `2 ** RANGE_BITS` ids instead of one row per id.
    A fully populated range compresses to a few dozen bytes.
    """
    # Serialise rows as JSON, since pandas would alter null numbers and ambiguous local times.
    serialised = df.select(
        shiftright(id_column, RANGE_BITS).alias("range"),
        pmod(id_column, lit(1 << RANGE_BITS)).alias("bit"),
        to_json(struct("*"), _JSON_TIMESTAMP_OPTIONS).alias("row"),
    )
    deduplicated = serialised.groupBy("range").applyInPandasWithState(
        _filter_unseen_ids,
        "row string",
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated.select(
        inline(array(from_json("row", df.schema, _JSON_TIMESTAMP_OPTIONS)))
    )


def _filter_unseen_ids(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap = (
        zlib.decompress(state.get[0]) if state.exists else bytes(1 << RANGE_BITS - 3)
    )
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8))
    for batch in batches:
        new_rows = batch[seen[batch["bit"]] == 0].drop_duplicates("bit")
        seen[new_rows["bit"]] = 1
        yield new_rows[["row"]]
    state.update((zlib.compress(np.packbits(seen)),))
