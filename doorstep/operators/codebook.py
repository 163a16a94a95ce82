"""Decode stored answer codes using each file's value labels and missing-value codes."""

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    desc,
    greatest,
    lower,
    map_from_entries,
    octet_length,
    size,
    struct,
    when,
)

from doorstep.functions.answers import answer_code, answer_text
from doorstep.operators.joins import broadcast_if_small, join_null_safe

_MAX_MEASURED_NAMES = 1_000


class Codebook:
    """Variable metadata for all module files.

    `variables` has one row per `file_id` and `var`, with `survey`, `module`, the question text
    as `label`, `value_labels` and `missing_codes`. Variable names are case-insensitive; `name` is
    added as the lower-case form of `var`.
    """

    def __init__(self, variables: DataFrame):
        self.variables = variables.withColumn("name", lower("var"))

    def entries(self, names: Sequence[str], questions: bool = False) -> DataFrame:
        """Return `file_id`, `name` and the `entry` used by `doorstep.functions.answers` to decode."""
        return self._entries(names, (), questions)

    def with_entries(
        self,
        records: DataFrame,
        texts: Iterable[str],
        codes: Iterable[str] = (),
        questions: bool = False,
    ) -> DataFrame:
        """Add a `<name>_entry` column for each variable, using a single join on `file_id`.

        To minimise data transfer, entries hold only missing-value codes, labels for `texts`, and
        question texts if `questions` is set.
        """
        texts = sorted(set(texts))
        codes = sorted(set(codes).difference(texts))
        per_file = (
            self._entries(texts, codes, questions)
            .groupBy("file_id")
            .agg(
                map_from_entries(collect_list(struct("name", "entry"))).alias("entries")
            )
            .selectExpr(
                "file_id", *[f"entries.`{n}` AS `{n}_entry`" for n in texts + codes]
            )
        )
        lookup = broadcast_if_small(
            per_file, self.size_bytes(texts + codes) if texts else self._code_bytes
        )
        return join_null_safe(records, lookup, ["file_id"], "left")

    def decode(
        self, records: DataFrame, texts: Sequence[str] = (), codes: Sequence[str] = ()
    ) -> DataFrame:
        """Decode the `texts` columns to labels and set missing answers in `codes` to null."""
        return decode_with_entries(
            self.with_entries(records, texts, codes), texts, codes
        )

    def _entries(
        self, texts: Sequence[str], codes: Sequence[str], questions: bool
    ) -> DataFrame:
        """Build lookup entries, omitting empty ones because they do not affect decoding."""
        fields = [col("missing_codes").alias("missing")]
        entry_size = size("missing_codes")
        if texts:
            labels = when(col("name").isin(*texts), map_from_entries("value_labels"))
            fields.append(labels.alias("labels"))
            entry_size = greatest(entry_size, size(labels))
        selected = self.variables.filter(col("name").isin(*texts, *codes))
        if questions:
            fields.append(col("label").alias("question"))
        else:
            selected = selected.filter(entry_size > 0)
        return selected.select("file_id", "name", struct(fields).alias("entry"))

    def size_bytes(self, names: Sequence[str]) -> int:
        """Return an upper bound on the size of these variables' entries, in bytes."""
        sizes = self._largest_variables
        default_size = min(sizes.values()) if len(sizes) == _MAX_MEASURED_NAMES else 0
        return sum(sizes.get(name, default_size) for name in names)

    @cached_property
    def _code_bytes(self) -> int:
        """An upper bound on the entry size of any set of variables, excluding labels."""
        num_codes = size("missing_codes")
        entry_bytes = octet_length(col("file_id").cast("string")) + 64 + 8 * num_codes
        return (
            self.variables.filter(num_codes > 0).agg(F.sum(entry_bytes)).first()[0] or 0
        )

    @cached_property
    def _largest_variables(self) -> dict[str, int]:
        text_bytes = octet_length(
            concat_ws("", "file_id", "label", "value_labels.label")
        )
        overhead = 128 + 24 * size("value_labels") + 8 * size("missing_codes")
        sizes = self.variables.groupBy("name").agg(
            F.sum(text_bytes + overhead).alias("bytes")
        )
        return dict(sizes.orderBy(desc("bytes")).take(_MAX_MEASURED_NAMES))


def decode_with_entries(
    df: DataFrame, texts: Sequence[str] = (), codes: Sequence[str] = ()
) -> DataFrame:
    """Decode like `Codebook.decode` using already joined entry columns, then drop those columns.

    A variable listed in both `texts` and `codes` has its code stored in `<name>_code`.
    """
    decoded = {name: answer_text(name, f"{name}_entry") for name in texts}
    for name in codes:
        decoded[f"{name}_code" if name in texts else name] = answer_code(
            name, f"{name}_entry"
        )
    return df.withColumns(decoded).drop(
        *[name for name in df.columns if name.endswith("_entry")]
    )
