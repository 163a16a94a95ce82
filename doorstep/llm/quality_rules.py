"""Filter out documents whose text statistics are outliers for their language and source."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, log, sqrt

from doorstep.llm.corpus import doc_id, restore_rows, pack_row_without_text, store
from doorstep.llm.robust_covariance import RobustEstimates, chi_squared_quantile
from doorstep.llm.text_statistics import safe_ratio, compute_text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Ratios are square-root transformed to stabilise their variance. Each has a minimum spread: most
# prose has no symbols or duplicate lines, and a single occurrence must not make it an outlier.
_RATIO_MIN_SPREADS = {
    ("n_symbols", "word_chars"): 0.025,
    ("n_stops", "word_chars"): 0.03,
    ("n_marks", "word_chars"): 0.05,
    ("n_capitals", "word_chars"): 0.04,
    ("n_digits", "word_chars"): 0.08,
    ("n_dup_lines", "n_lines"): 0.1,
    ("n_repeat_words", "n_words"): 0.2,
    ("n_echo_words", "n_words"): 0.06,
}
_MIN_LOG_WORD_LENGTH_SPREAD = 0.06
# Word count at which sampling variance equals the variance between long documents.
_NOISY_WORDS = 30


@dataclass(frozen=True)
class OutlierRules:
    """Settings for outlier detection, with documents grouped by the `groups` columns.

    Each group's estimate uses the most concentrated `support` fraction of its rows. It is shrunk
    towards the parent group's estimate, weighted as `prior_rows` documents. A document is an
    outlier if its tail probability under a normal distribution is below `significance`.
    """

    groups: Sequence[str] = ("lang", "source")
    significance: float = 1e-6
    support: float = 0.6
    prior_rows: float = 10


def evaluate_quality(
    docs: DataFrame, rules: OutlierRules = OutlierRules()
) -> DataFrame:
    """Return `doc_id`, the group columns, text statistics and quality flags for each input row.

    `base_failed` flags documents with fewer than ten words or over 20% repeated words. The rest
    are used for a robust per-group covariance estimate of word length and the symbol, uppercase
    and repetition ratios. `distance` is the Mahalanobis distance from that estimate, scaled down
    for short documents. `kept` is true if a document passes the base checks and is not an outlier.

    Null text is treated as empty and fails. A null language or source forms its own group.
    Duplicate rows each count towards the estimate and get the same result.
    """
    corpus_stats = store(compute_text_statistics(docs, doc_id(), *rules.groups))
    return _apply_quality_rules(corpus_stats, corpus_stats, rules)


def drop_low_quality(
    docs: DataFrame, rules: OutlierRules = OutlierRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all their columns.

    One scan computes the estimates and a second applies them, so the text is not shuffled unless
    there are too many groups to broadcast their estimates.
    """
    corpus_stats = store(compute_text_statistics(docs, *rules.groups))
    doc_stats = compute_text_statistics(
        docs, pack_row_without_text().alias("row"), *rules.groups, keep_text=True
    )
    return restore_rows(
        _apply_quality_rules(doc_stats, corpus_stats, rules).filter("kept"),
        "row",
        col("text"),
    )


def _apply_quality_rules(
    doc_stats: DataFrame, corpus_stats: DataFrame, rules: OutlierRules
) -> DataFrame:
    """Evaluate `doc_stats` against estimates fitted on the materialised `corpus_stats`."""
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    features = [
        log(greatest(safe_ratio("word_chars", "n_words"), lit(1.0))),
        *(sqrt(safe_ratio(*count_cols)) for count_cols in _RATIO_MIN_SPREADS),
    ]
    min_spreads = [_MIN_LOG_WORD_LENGTH_SPREAD, *_RATIO_MIN_SPREADS.values()]
    estimates = RobustEstimates(
        corpus_stats,
        features,
        min_spreads,
        rules.groups,
        ~base_failed,
        rules.support,
        rules.prior_rows,
    )
    distance = sqrt(col("squared_distance") * n_words / (n_words + _NOISY_WORDS))
    max_distance = chi_squared_quantile(1 - rules.significance, len(features)) ** 0.5
    return (
        estimates.with_distance(doc_stats)
        .withColumns({"base_failed": base_failed, "distance": distance})
        .withColumn("kept", ~col("base_failed") & (col("distance") <= max_distance))
        .drop("squared_distance")
    )
