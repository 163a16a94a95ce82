"""Link women's interviews to roster members by their answers rather than their line numbers.

1. Records in a household with identical answers are grouped into a profile. Each record gets a slot
   number (the `seat` column), and a profile's slots are consecutive. The number of profiles is
   bounded by the possible answers, regardless of household size.
2. Profiles in a household form candidate pairs, whose comparison pattern says which answers agree.
3. A pattern's score is the fraction of its training pairs that are known matches.
4. Slots are matched greedily by descending score, so no record is used twice. An unmatched woman
   falls back to any unmatched roster member of interview age, regardless of the age gap.

Nearly all households are small. There, each record is its own profile and its ID is its slot.
This gives the same links with a single shuffle and no slot numbering.

An ordinary household is a single block. A skewed one (with many profiles) gets the same links from
one pass per pattern, highest score first. Each pass joins the unmatched profiles on the fields that
agree in its pattern, which splits them into blocks that can be distributed across executors.
Unmatched slots carry over to the next pass.

Line numbers are only used to label known training matches, and never for held-out clusters.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from doorstep.functions.text import plain_words
from doorstep.models.holdout import is_held_out
from doorstep.operators.codebook import Codebook
from doorstep.operators.grouping import estimate_num_partitions
from doorstep.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    salted_join,
    join_null_safe,
    union_by_name,
)
from doorstep.operators.modules import Modules
from doorstep.operators.numbering import number_rows
from doorstep.programme import FEMALE, HOUSEHOLD_KEY, INTERVIEW_AGES, MALE, MAX_AGE
from doorstep.session import materialise, materialise_wide

# Default score for a pattern with no training pairs, e.g. for a woman with no answers.
PRIOR_SCORE = 0.1
# Households with more profiles are treated as skewed. This affects execution, never the results.
ORDINARY_PROFILES = 64
# Maximum number of records in a small household. This also only affects execution.
SMALL_HOUSEHOLD = 128

_COMPARISON_FIELDS = ["ever", "level", "grade"]
_PROFILE_FIELDS = ["sex", "age", *_COMPARISON_FIELDS]
_MATCH_INDICATORS = [
    *(f"same_{name}" for name in _COMPARISON_FIELDS),
    "is_female",
    "has_age",
]
_PATTERN_COLUMNS = ["age_gap", *_MATCH_INDICATORS]
# Larger age gaps are too rare to score separately, so they share one pattern.
_MAX_AGE_GAP = 6
_BLOCKING_KEY = [*HOUSEHOLD_KEY, "block"]
_SLOT_COLUMNS = ["seat", "seats", "roster_seat", "roster_seats"]
_CANDIDATE_COLUMNS = [
    *_BLOCKING_KEY,
    *_SLOT_COLUMNS,
    "trains",
    "of_interview_age",
    "years_apart",
    *_PATTERN_COLUMNS,
]
_RUN_COLUMNS = ["profile", "roster_profile", "seat", "roster_seat", "seats"]
_SLOTS_PER_RUN = 10_000


class _LinkagePlan(NamedTuple):
    """The `possible` and `known` training pairs for a set of households, and its `link` function."""

    possible: DataFrame
    known: DataFrame
    link: Callable[[DataFrame, float], DataFrame]


def link_respondents(modules: Modules, min_score: float = 0.02) -> DataFrame:
    """Return each women's record with its matched `roster_record_id` and `score`, or nulls.

    Links that score below `min_score` are only made as a fallback.
    """
    household_key = list(HOUSEHOLD_KEY)
    records = union_by_name(
        modules.records[module].select(household_key) for module in ("wm", "hl")
    ).dropna()
    large_keys = broadcast_if_small(
        records.groupBy(household_key).count().filter(col("count") > SMALL_HOUSEHOLD)
    )
    normalised = replace(
        modules.on_all_cores(), codebook=_normalise_labels(modules.codebook)
    )
    sides = _extract_linkage_features(
        normalised, "wm", line="ln"
    ), _extract_linkage_features(normalised, "hl", line="hl7")

    small_sides = (side.join(large_keys, household_key, "left_anti") for side in sides)
    plans = [_plan_record_linkage(*small_sides, estimate_num_partitions(records))]
    if not large_keys.isEmpty():
        large_sides = (
            materialise(side.join(large_keys, household_key, "left_semi"))
            for side in sides
        )
        plans.append(_plan_profile_linkage(*large_sides))
    possible = union_by_name(plan.possible for plan in plans)
    known = union_by_name(plan.known for plan in plans)
    scores = materialise(_learn_pattern_scores(possible, known))
    links = union_by_name(plan.link(scores, min_score) for plan in plans)
    return (
        modules.of_rounds("wm")
        .join(links.hint("merge"), "record_id", "left")
        .select(
            "record_id",
            "survey",
            is_held_out().alias("held_out"),
            "roster_record_id",
            "score",
        )
    )


def _plan_record_linkage(
    women: DataFrame, roster: DataFrame, num_partitions: int
) -> _LinkagePlan:
    """Plan linkage for small households, each of which is paired and linked in one partition."""
    keys = ["block", *HOUSEHOLD_KEY]
    rank_window = Window.partitionBy(keys).orderBy(
        *map(asc_nulls_last, [*_PROFILE_FIELDS, "record_id"])
    )
    slot_columns = {
        "seat": col("record_id"),
        "seats": lit(1),
        "rank": row_number().over(rank_window),
    }
    women, roster = (
        side.withColumn("block", xxhash64(*HOUSEHOLD_KEY)).repartition(
            num_partitions, *keys
        )
        for side in (women, roster)
    )
    rows_per_line = F.count("*").over(Window.partitionBy(*keys, "line"))
    roster = _prefix_roster_columns(
        roster.withColumn("bearers", rows_per_line).withColumns(slot_columns), keys
    )
    is_known = _is_training_record() & expr("line = roster_line AND roster_bearers = 1")
    known_count = count_if("is_known").over(Window.partitionBy(*keys, "seat"))
    pairs = (
        women.withColumns(slot_columns)
        .join(roster.hint("merge"), keys)
        .withColumns(
            {"is_known": is_known, "is_linkable": ~col("roster_sex").eqNullSafe(MALE)}
        )
        .filter("is_known OR is_linkable")
        .withColumn("trains", known_count)
    )
    extra_columns = ["rank", "roster_rank", "is_known", "is_linkable"]
    pairs = materialise(
        _with_comparison_pattern(pairs).select(*_CANDIDATE_COLUMNS, *extra_columns)
    )
    candidates = pairs.filter("is_linkable")

    def link(scores: DataFrame, min_score: float) -> DataFrame:
        runs = _pair_seats(candidates, scores, min_score)
        return runs.selectExpr(
            "seat AS record_id", "roster_seat AS roster_record_id", "score"
        )

    known = pairs.filter("is_known").select(
        col("seat").alias("record_id"), *_PATTERN_COLUMNS
    )
    return _LinkagePlan(candidates.withColumn("possible", col("trains")), known, link)


def _plan_profile_linkage(women: DataFrame, roster: DataFrame) -> _LinkagePlan:
    """Plan linkage for households of any size by grouping their records into profiles."""
    known = materialise(_build_known_pairs(women, roster))
    linkable = union_by_name(
        [
            women.join(
                known.select("record_id", lit(1).alias("trains")), "record_id", "left"
            ),
            roster.filter(~col("sex").eqNullSafe(MALE)),
        ]
    ).dropna(subset=HOUSEHOLD_KEY)
    profile_key = [*HOUSEHOLD_KEY, "module", *_PROFILE_FIELDS]
    slots = number_rows(linkable.drop("line"), [*profile_key, "record_id"])
    profiles = materialise(
        slots.groupBy(profile_key).agg(
            F.min("row_no").alias("seat"),
            F.count("*").alias("seats"),
            F.count("trains").alias("trains"),
        )
    )
    household_key = list(HOUSEHOLD_KEY)
    profile_counts = profiles.groupBy(household_key).count()
    skewed_keys = broadcast_if_small(
        profile_counts.filter(col("count") > ORDINARY_PROFILES)
    )
    ordinary = profiles.join(skewed_keys, household_key, "left_anti")
    skewed = (
        None
        if skewed_keys.isEmpty()
        else materialise(profiles.join(skewed_keys, household_key, "left_semi"))
    )
    candidates = materialise(
        _build_candidates(_join_women_to_roster(ordinary, household_key), block=lit(0))
    )
    possible = [candidates.withColumn("possible", col("trains") * col("roster_seats"))]
    if skewed is not None:
        possible.append(_count_pairs_by_pattern(skewed))

    def link(scores: DataFrame, min_score: float) -> DataFrame:
        runs = [_pair_seats(candidates.repartition(*_BLOCKING_KEY), scores, min_score)]
        if skewed is not None:
            runs += _match_in_passes(skewed, scores, min_score)
        id_lookup = slots.select("row_no", "record_id")
        return (
            union_by_name(runs)
            .repartition("seat")
            .selectExpr("*", "explode(sequence(0, seats - 1)) AS n")
            .selectExpr("seat + n AS seat", "roster_seat + n AS roster_seat", "score")
            .join(id_lookup.toDF("seat", "record_id"), "seat")
            .join(id_lookup.toDF("roster_seat", "roster_record_id"), "roster_seat")
            .select("record_id", "roster_record_id", "score")
        )

    return _LinkagePlan(union_by_name(possible), known, link)


def _normalise_labels(codebook: Codebook) -> Codebook:
    """Normalise value labels once in the codebook, rather than once per record."""
    normalised = transform(
        "value_labels", lambda v: v.withField("label", plain_words(v.label))
    )
    return Codebook(codebook.variables.withColumn("value_labels", normalised))


def _extract_linkage_features(modules: Modules, module: str, line: str) -> DataFrame:
    """Select linkage features for records with a complete household key.

    Labels must already be normalised; unlabelled codes are normalised here.
    """
    is_roster = module == "hl"
    codes = ["age", "ever", "grade", *(["hl4"] if is_roster else [])]
    return (
        modules.answers(module, ["level"], codes)
        .dropna(subset=HOUSEHOLD_KEY)
        .select(
            *HOUSEHOLD_KEY,
            lit(module).alias("module"),
            "record_id",
            col(line).alias("line"),
            (col("hl4") if is_roster else lit(float(FEMALE))).alias("sex"),
            when(col("age").between(0, MAX_AGE), floor("age")).alias("age"),
            "ever",
            F.replace("level", lit("."), lit(" ")).alias("level"),
            "grade",
        )
    )


def _is_training_record() -> Column:
    return col("age").between(*INTERVIEW_AGES) & ~is_held_out()


def _build_known_pairs(women: DataFrame, roster: DataFrame) -> DataFrame:
    """Return comparison patterns for training records whose line matches exactly one roster row."""
    join_key = [*HOUSEHOLD_KEY, "line"]
    training = women.filter(_is_training_record()).dropna(subset=join_key)
    answer_aggs = [F.max(name).alias(f"roster_{name}") for name in _PROFILE_FIELDS]
    roster_by_line = roster.groupBy(join_key).agg(
        F.count("*").alias("bearers"),
        F.max("record_id").alias("roster_id"),
        *answer_aggs,
    )
    sides = {"record_id": training, "roster_id": roster_by_line.filter("bearers = 1")}
    pairs = salted_join(
        sides, join_key, "inner", find_hot_keys([training, None], join_key)
    )
    return _with_comparison_pattern(pairs).select("record_id", *_PATTERN_COLUMNS)


def _match_in_passes(
    unmatched: DataFrame, scores: DataFrame, min_score: float
) -> Iterator[DataFrame]:
    """Yield matched runs for the best remaining pattern until no eligible pairs are left."""
    while True:
        patterns = _filter_eligible_pairs(
            _count_pairs_by_pattern(unmatched), scores, min_score
        )
        best_pattern = patterns.orderBy(_pattern_sort_order()).first()
        if best_pattern is None:
            return
        candidates = _candidates_for_pattern(best_pattern, unmatched).repartition(
            *_BLOCKING_KEY
        )
        runs = materialise(_pair_seats(candidates, scores, min_score))
        yield runs
        matched = runs.select(
            explode(array("profile", "roster_profile")).alias("seat"), "seats"
        )
        usage = unmatched.join(
            matched.groupBy("seat").agg(F.sum("seats").alias("taken")), "seat", "left"
        )
        used_slots = zeroifnull("taken")
        remaining = usage.withColumns(
            {"seat": col("seat") + used_slots, "seats": col("seats") - used_slots}
        )
        # A checkpoint would retain Spark's size estimate, whose digit count multiplies each pass.
        unmatched = materialise_wide(remaining.filter(col("seats") > 0).drop("taken"))


def _candidates_for_pattern(pattern: Row, profiles: DataFrame) -> DataFrame:
    """Return all candidate pairs with `pattern`, split into blocks that share no profiles."""
    match_keys = {
        f"equal_{name}": col(name)
        for name in _COMPARISON_FIELDS
        if pattern[f"same_{name}"]
    }
    join_keys = dict(match_keys)
    age = col("age")
    gap = pattern["age_gap"]
    age_bucket = lit(0)
    if gap is not None and gap < _MAX_AGE_GAP:
        age_offsets = when(col("module") == "wm", lit(sorted({-gap, gap}))).otherwise(
            lit([0])
        )
        profiles = profiles.withColumn("shift", explode(age_offsets))
        join_keys["shifted_age"] = age + col("shift")
        # Women whose ages differ by twice the gap can match the same members, so share a block.
        age_bucket = age % (2 * gap) if gap else age
    pairs = _join_women_to_roster(
        profiles.withColumns(join_keys), [*HOUSEHOLD_KEY, *join_keys]
    )
    candidates = _build_candidates(pairs, block=xxhash64(age_bucket, *match_keys))
    for name in _PATTERN_COLUMNS:
        candidates = candidates.filter(col(name).eqNullSafe(pattern[name]))
    return candidates


def _count_pairs_by_pattern(profiles: DataFrame) -> DataFrame:
    """Count pairs and `possible` training pairs per observed pattern, without enumerating them.

    Profiles are aggregated with each answer both included and masked, then joined on the included
    values. Pairs that disagree on a field are those where both sides answered, minus those that agree.
    """
    keys = [*HOUSEHOLD_KEY, *(f"shown_{name}" for name in _COMPARISON_FIELDS)]
    for name in _COMPARISON_FIELDS:
        key_variants = explode(array_distinct(array(name, lit(None))))
        is_answered = when(isnotnull(name), True)
        profiles = profiles.withColumn(f"shown_{name}", key_variants).withColumn(
            name, is_answered
        )
    sums = [F.sum(name).alias(name) for name in ("seats", "trains")]
    totals = profiles.groupBy(*keys, "module", *_PROFILE_FIELDS).agg(*sums)
    pairs = _with_comparison_pattern(_join_women_to_roster(totals, keys))
    signed_count = col("roster_seats")
    for name in _COMPARISON_FIELDS:
        is_unmasked = isnotnull(f"shown_{name}")
        differs = ~col(f"same_{name}")
        outcomes = when(is_unmasked, lit([True, False])).otherwise(array(differs))
        pairs = pairs.withColumn(f"same_{name}", explode(outcomes))
        signed_count *= when(is_unmasked & differs, -1).otherwise(1)
    counts = pairs.groupBy(*_PATTERN_COLUMNS, "of_interview_age").agg(
        F.sum(col("seats") * signed_count).alias("pairs"),
        F.sum(col("trains") * signed_count).alias("possible"),
    )
    return counts.filter("pairs > 0")


def _join_women_to_roster(profiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join women's rows to roster rows on `keys`, using null-safe equality."""
    roster = _prefix_roster_columns(profiles.filter(col("module") == "hl"), keys)
    women = profiles.filter(col("module") == "wm")
    return join_null_safe(women, roster.hint("merge"), keys, "inner")


def _prefix_roster_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed(
        {c: f"roster_{c}" for c in df.columns if c not in keys}
    )


def _build_candidates(pairs: DataFrame, block: Column) -> DataFrame:
    compared = _with_comparison_pattern(pairs).withColumn("block", block)
    return compared.selectExpr(
        *_CANDIDATE_COLUMNS, "seat AS rank", "roster_seat AS roster_rank"
    )


def _with_comparison_pattern(pairs: DataFrame) -> DataFrame:
    roster_age = col("roster_age")
    gap = F.abs(col("age") - roster_age)
    return pairs.withColumns(
        {
            "is_female": col("roster_sex").eqNullSafe(FEMALE),
            "has_age": isnotnull("age"),
            "of_interview_age": isnull(roster_age)
            | roster_age.between(*INTERVIEW_AGES),
            "years_apart": gap,
            "age_gap": when(gap > _MAX_AGE_GAP, _MAX_AGE_GAP).otherwise(gap),
            **{
                f"same_{name}": col(name) == col(f"roster_{name}")
                for name in _COMPARISON_FIELDS
            },
        }
    )


def _learn_pattern_scores(possible: DataFrame, known: DataFrame) -> DataFrame:
    match_rate = (F.count("record_id") + PRIOR_SCORE) / (
        zeroifnull(F.sum("possible")) + 1
    )
    by_pattern = union_by_name([possible, known]).groupBy(_PATTERN_COLUMNS)
    return by_pattern.agg(least(match_rate, lit(1.0)).alias("score"))


def _filter_eligible_pairs(
    pairs: DataFrame, scores: DataFrame, min_score: float
) -> DataFrame:
    """Add `score` and keep the pairs that reach `min_score` or qualify for the fallback."""
    # Safe to broadcast: there are fewer than 1,000 possible patterns, regardless of data size.
    scored = join_null_safe(pairs, broadcast(scores), _PATTERN_COLUMNS, "left")
    is_eligible = (col("score") >= min_score) | col("of_interview_age")
    return scored.fillna(PRIOR_SCORE, "score").filter(is_eligible)


def _pattern_sort_order() -> list[Column]:
    """Order by descending score, breaking ties by age gap and then by the match indicators."""
    return [desc("score"), asc_nulls_last("age_gap"), *map(desc, _MATCH_INDICATORS)]


def _pair_seats(
    candidates: DataFrame, scores: DataFrame, min_score: float
) -> DataFrame:
    """Match slots greedily and return runs of consecutive matches with their two profiles.

    A run covers `seats` slots, starting at `seat` and `roster_seat`. Each block must be contained
    in one partition. The profiles' `rank` within their household is the final tie-breaker.
    """
    sort_order = [*_pattern_sort_order(), "years_apart", "rank", "roster_rank"]
    return (
        _filter_eligible_pairs(candidates, scores, min_score)
        .withColumn("block", xxhash64(*_BLOCKING_KEY))
        .sortWithinPartitions("block", *sort_order)
        .select("block", *_SLOT_COLUMNS, "score")
        .mapInArrow(_assign_greedily, " bigint, ".join([*_RUN_COLUMNS, "score double"]))
    )


def _assign_greedily(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each candidate, in sorted order, as many slots as both its profiles have left."""
    int_fields = [(name, pa.int64()) for name in _RUN_COLUMNS]
    run_type = pa.struct([*int_fields, ("score", pa.float64())])
    current_block = None
    offsets = {}
    roster_offsets = {}
    for batch in batches:
        runs = []
        columns = (column.to_numpy().tolist() for column in batch.columns)
        for block, slot, size, roster_slot, roster_size, score in zip(*columns):
            if block != current_block:
                current_block = block
                offsets = {}
                roster_offsets = {}
            offset = offsets.get(slot, 0)
            roster_offset = roster_offsets.get(roster_slot, 0)
            while offset < size and roster_offset < roster_size:
                count = min(size - offset, roster_size - roster_offset, _SLOTS_PER_RUN)
                runs.append(
                    (
                        slot,
                        roster_slot,
                        slot + offset,
                        roster_slot + roster_offset,
                        count,
                        score,
                    )
                )
                offset = offsets[slot] = offset + count
                roster_offset = roster_offsets[roster_slot] = roster_offset + count
        yield pa.RecordBatch.from_struct_array(pa.array(runs, run_type))
