"""Detect passwords, keys and tokens in text using only built-in Spark functions.

Three regexes match well-known formats. Any other long token is a candidate that must pass a
battery of randomness tests, since keys are randomly generated while identifiers and slugs are not.
A readable prefix or URL path could mask a key, so long parts of tokens are also tested.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    floor,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from doorstep.llm.corpus import doc_id, store, text_or_empty
from doorstep.llm.randomness import with_randomness_p_value

# An assignment to a credential keyword, a cloud access key id, and a long hexadecimal string.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
KINDS = [*PATTERNS, "random"]
MIN_ASSIGNED_CHARS = 6

_ALPHANUMERIC, _SEPARATORS = "A-Za-z0-9", "+/_-"
_LEVELS_PER_DECADE = 20
_SMALLEST_P_VALUE = 1e-20


def find_secrets(
    docs: DataFrame, min_token_chars: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Return `doc_id` and `spans` of (kind, start, end) per input row, sorted by start, then kind.

    Offsets are in code points, end exclusive. Spans of the same kind are leftmost, non-overlapping
    matches. Kind `random` marks tokens of at least `min_token_chars` that pass the randomness
    tests, and qualifying separator-delimited parts of other tokens, unless a span of another kind
    covers them. The false discovery rate is controlled corpus-wide, per encoding and length: at
    most about `false_discovery_rate` of the rejected candidates are truly random.

    Null or empty text yields no spans. Tokens of any length, such as embedded images, are tested in
    full. Duplicate rows and rows with null ids each get their own result. Only positions are
    materialised or shuffled, never the secrets themselves.
    """
    kind, match = col("kind"), col("match")
    is_known_format = kind.isin(*PATTERNS)
    scored = with_randomness_p_value(
        _extract_matches(docs, min_token_chars), when(~is_known_format, match)
    )
    scored = _with_token_parts(scored, min_token_chars, false_discovery_rate)
    value_length = length(regexp_extract(match, PATTERNS["assign"], 2))
    is_pattern_match = is_known_format & (
        (kind != "assign") | (value_length >= MIN_ASSIGNED_CHARS)
    )
    candidates = store(
        scored.withColumns(
            {
                "by_pattern": is_pattern_match,
                "size": length(match),
                "band": floor(2 * log2(length(match))),
                "p_value": _quantise_p_value(col("p_value")),
            }
        ).drop("match")
    )

    # Safe to broadcast for any corpus: at most one row per encoding and log-scale length band.
    cutoffs = broadcast(_compute_fdr_cutoffs(candidates, false_discovery_rate))
    is_secret = col("by_pattern") | (col("p_value") > zeroifnull("cutoff"))
    partitioned = candidates.join(cutoffs, ["encoding", "band"], "left").repartition(
        "row_no"
    )
    return _collect_secret_spans(
        _with_span_offsets(partitioned).withColumn("is_secret", is_secret)
    )


def _with_span_offsets(matches: DataFrame) -> DataFrame:
    """Add `start` and `end` from gaps, measured in the text for matches and the token for parts."""
    size = col("size")
    is_full_match = isnull("part_no")
    frame = (Window.unboundedPreceding, 0)
    offset_delta = col("gap") + size
    kind_window = Window.partitionBy("row_no", "kind").orderBy("match_no", "part_no")
    match_window = Window.partitionBy("row_no", "kind", "match_no").orderBy("part_no")
    match_end = F.sum(when(is_full_match, offset_delta)).over(
        kind_window.rowsBetween(*frame)
    )
    relative_end = F.sum(when(is_full_match, -size).otherwise(offset_delta)).over(
        match_window.rowsBetween(*frame)
    )
    with_end = matches.withColumn(
        "end", match_end + when(is_full_match, 0).otherwise(relative_end)
    )
    return with_end.withColumn("start", col("end") - size)


def _collect_secret_spans(classified: DataFrame) -> DataFrame:
    """Collect each row's secret spans, dropping `random` spans contained in an earlier secret."""
    kind = col("kind")
    is_secret = col("is_secret")
    span_window = Window.partitionBy("row_no").orderBy(
        "start", desc("end"), desc("by_pattern")
    )
    preceding_spans = span_window.rowsBetween(Window.unboundedPreceding, -1)
    max_previous_end = F.max(when(is_secret, col("end"))).over(preceding_spans)
    should_report = col("by_pattern") | (col("end") > zeroifnull(max_previous_end))

    output_kind = when(kind.isin(*PATTERNS), kind).otherwise("random")
    span = struct(
        "start",
        array_position(lit(KINDS), output_kind),
        output_kind.alias("kind"),
        "end",
    )
    sorted_spans = sort_array(collect_list(when(is_secret, span)))
    spans = transform(sorted_spans, lambda s: struct(s.kind, s.start, s.end))
    return (
        classified.withColumn("is_secret", is_secret & should_report)
        .groupBy("row_no", "doc_id")
        .agg(
            spans.cast("array<struct<kind: string, start: long, end: long>>").alias(
                "spans"
            )
        )
        .drop("row_no")
    )


def _extract_matches(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per match, with the `gap` since the previous match of the same kind.

    A document without matches yields one row with null match columns.
    """
    patterns = PATTERNS | {"token": f"[{_ALPHANUMERIC}{_SEPARATORS}]{{{min_chars},}}"}

    def annotate_matches(kind: str) -> Column:
        return transform(
            _with_gaps(col("text"), col(kind), patterns[kind]),
            lambda match, i: match.withField("kind", lit(kind)).withField(
                "match_no", i
            ),
        )

    df = docs.select(
        monotonically_increasing_id().alias("row_no"), doc_id(), text_or_empty()
    )
    df = df.withColumns(
        {kind: regexp_extract_all("text", lit(patterns[kind]), 0) for kind in patterns}
    )
    all_matches = flatten(array_compact(array(*map(annotate_matches, patterns))))
    return df.select("row_no", "doc_id", inline_outer(all_matches))


def _with_token_parts(scored: DataFrame, min_chars: int, fdr: float) -> DataFrame:
    """Add a scored row, with a `part_no`, for each long part of a token that may be rejected."""
    pattern = f"[{_ALPHANUMERIC}]{{{min_chars},}}"
    match = col("match")
    should_split = (col("p_value") <= fdr) & match.rlike(f"[{_SEPARATORS}]")
    parts = _with_gaps(match, regexp_extract_all(match, lit(pattern), 0), pattern)
    match_and_parts = array(array(struct("gap", "match")), when(should_split, parts))
    exploded = scored.select(
        *scored.drop("gap", "match", "encoding", "p_value").columns,
        struct("encoding", "p_value").alias("whole"),
        posexplode(flatten(array_compact(match_and_parts))),
    ).selectExpr("*", "col.*", "nullif(pos, 0) AS part_no")
    rescored = with_randomness_p_value(
        exploded.drop("pos", "col"), when(isnotnull("part_no"), match)
    )
    result_cols = {
        name: coalesce(name, f"whole.{name}") for name in ("encoding", "p_value")
    }
    return rescored.withColumns(result_cols).drop("whole")


def _with_gaps(text: Column, matches: Column, pattern: str) -> Column:
    """Pair each `match` with the length of the preceding `gap`; return null if nothing matched."""
    gaps = transform(F.slice(split(text, pattern), 1, F.size(matches)), length)
    return when(
        F.size(matches) > 0, arrays_zip(gaps.alias("gap"), matches.alias("match"))
    )


def _quantise_p_value(p_value: Column) -> Column:
    """Round up to one of a few hundred log-scale levels to keep the p-value histogram small."""
    level = ceil(_LEVELS_PER_DECADE * log10(p_value + _SMALLEST_P_VALUE))
    return F.pow(10.0, level / _LEVELS_PER_DECADE)


def _compute_fdr_cutoffs(candidates: DataFrame, fdr: float) -> DataFrame:
    """Compute the Benjamini-Hochberg cutoff per encoding and length band, where one exists.

    The tests have little power on short tokens. Treating them as a separate family keeps the many
    clear discoveries among long tokens from affecting their cutoff.
    """
    family_window = Window.partitionBy("encoding", "band")
    cumulative_fraction = F.sum("count").over(family_window.orderBy("p_value")) / F.sum(
        "count"
    ).over(family_window)
    histogram = candidates.filter(isnotnull("p_value")).groupBy(
        "encoding", "band", "p_value"
    )
    return (
        histogram.count()
        .withColumn("share", cumulative_fraction)
        .filter(col("p_value") <= fdr * col("share"))
        .groupBy("encoding", "band")
        .agg(F.max("p_value").alias("cutoff"))
    )
