"""Agreement statistics between individual interviews and the household roster.

The statistics are defined over pairs of records with the same person key, but the pairs are never
materialised. Rows are counted by key and answers, and the counts are multiplied. The cost of a
heavily duplicated key therefore depends on its distinct answers rather than its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    stack,
    struct,
    try_divide,
    upper,
    when,
)

from doorstep.functions.totals import sum_if
from doorstep.operators.joins import find_hot_keys, union_by_name
from doorstep.operators.modules import Modules, has_complete_key, person_key_hash
from doorstep.programme import PERSON_KEY, SHARED_VARIABLES
from doorstep.session import materialise

# The rounds in which the roster's `ed4a` and the women's `wb4` hold the highest school level.
LEVEL_ROUNDS = [4, 5]


def count_roster_pairs(
    respondents: DataFrame,
    roster: DataFrame,
    how: str,
    raw_records: Sequence[DataFrame] = (),
) -> DataFrame:
    """Null-safe join respondents to the roster on the person key, weighting each row by `pairs`.

    In a `left` join, an unmatched respondent counts once and has null `roster_rows`.

    Each side is shuffled once. Duplicate respondents are aggregated in the join task, so the result
    scales with the roster rather than the number of pairs. Only hot keys are pre-aggregated before
    the shuffle. They are detected from the two sides' `raw_records`, if provided.
    """
    person_key = struct(*PERSON_KEY).alias("person")
    hot_keys = find_hot_keys(raw_records or [respondents, roster], PERSON_KEY)
    hot_hashes = [
        row["scatter"] for row in hot_keys.select(person_key_hash()).collect()
    ]

    def prepare_side(df: DataFrame, count_col: str) -> DataFrame:
        df = df.select(person_key_hash(), person_key, *df.drop(*PERSON_KEY).columns)
        is_hot = col("scatter").isin(hot_hashes)
        hot_counts = (
            df.filter(is_hot).groupBy(df.columns).agg(F.count("*").alias(count_col))
        )
        return union_by_name(
            [hot_counts, df.filter(~is_hot).withColumn(count_col, lit(1))]
        )

    join_keys = ["scatter", "person"]
    left = prepare_side(respondents, "own_rows")
    grouped = left.repartition(*join_keys).groupBy(left.drop("own_rows").columns)
    left = grouped.agg(F.sum("own_rows").alias("own_rows"))
    joined = left.join(
        prepare_side(roster, "roster_rows").hint("merge"), join_keys, how
    )
    pair_count = col("own_rows") * coalesce("roster_rows", lit(1))
    return joined.select(
        "person.*", *joined.drop(*join_keys).columns, pair_count.alias("pairs")
    )


def disagreement_rates(
    modules: Modules, items: Sequence[str] = ("ever", "level")
) -> DataFrame:
    """Compute roster mismatch counts by type, and their rate, per survey, module and question."""
    respondents = union_by_name(
        modules.answers(module, items).select(
            lit(module).alias("module"), *PERSON_KEY, *items
        )
        for module in ("wm", "mn")
    )
    roster = modules.answers("hl", items).select(
        *PERSON_KEY, *[col(item).alias(f"roster_{item}") for item in items]
    )
    stack_args = [arg for item in items for arg in (lit(item), item, f"roster_{item}")]
    unpivoted = stack(lit(len(items)), *stack_args).alias("item", "own", "on_roster")
    is_unmatched = isnull("roster_rows")
    mismatch_count = col("no_roster_row") + col("roster_blank") + col("different")
    raw_records = [
        union_by_name(modules.records[module] for module in ("wm", "mn")),
        modules.records["hl"],
    ]
    return (
        count_roster_pairs(respondents, roster, "left", raw_records)
        .select("survey", "module", "pairs", "roster_rows", unpivoted)
        .dropna(subset="own")
        .groupBy("survey", "module", "item")
        .agg(
            F.sum("pairs").alias("compared"),
            sum_if(is_unmatched, "pairs").alias("no_roster_row"),
            sum_if(~is_unmatched & isnull("on_roster"), "pairs").alias("roster_blank"),
            sum_if(col("own") != col("on_roster"), "pairs").alias("different"),
        )
        .withColumn("rate", mismatch_count / col("compared"))
    )


def level_agreement(modules: Modules) -> DataFrame:
    """Compute Cohen's kappa and the most frequent mismatch of the two school levels per survey."""
    confusion_matrix = materialise(
        _count_level_pairs(modules)
        .groupBy("survey", "ed4a", "wb4")
        .agg(F.sum("pairs").alias("pairs"))
    )
    levels_match = col("ed4a") == col("wb4")
    totals = confusion_matrix.groupBy("survey").agg(
        F.sum("pairs").alias("pairs"),
        sum_if(levels_match, "pairs").alias("agreeing"),
        F.min(when(~levels_match, struct(-col("pairs"), "ed4a", "wb4"))).alias(
            "confused"
        ),
    )
    unpivoted = confusion_matrix.unpivot(
        ["survey", "pairs"], ["ed4a", "wb4"], "side", "level"
    )
    ed4a_total, wb4_total = (
        _to_decimal(sum_if(col("side") == side, "pairs")) for side in ("ed4a", "wb4")
    )
    chance_agreement = (
        unpivoted.groupBy("survey", "level")
        .agg((ed4a_total * wb4_total).alias("by_chance"))
        .groupBy("survey")
        .agg(F.sum("by_chance").alias("by_chance"))
    )
    # Use exact integer arithmetic until the final division, so chance agreement gives exactly 0.
    pairs = _to_decimal(col("pairs"))
    by_chance = col("by_chance")
    kappa_numerator = (_to_decimal(col("agreeing")) * pairs - by_chance).cast("double")
    return totals.join(chance_agreement, "survey").select(
        "survey",
        "pairs",
        (col("agreeing") / col("pairs")).alias("observed"),
        (by_chance.cast("double") / (pairs * pairs)).alias("expected"),
        try_divide(kappa_numerator, pairs * pairs - by_chance).alias("kappa"),
        col("confused.ed4a").alias("confused_ed4a"),
        col("confused.wb4").alias("confused_wb4"),
    )


def interviewer_disagreement(
    modules: Modules, top_n: int = 3, min_pairs: int = 10
) -> DataFrame:
    """Return each survey's `top_n` interviewers by rate of school-level mismatch with the roster."""
    rank_window = Window.partitionBy("survey").orderBy(
        desc("rate"), desc("pairs"), "interviewer"
    )
    return (
        _count_level_pairs(modules, women_codes=["hh3"])
        .groupBy("survey", col("hh3").alias("interviewer"))
        .agg(
            F.sum("pairs").alias("pairs"),
            sum_if(col("ed4a") != col("wb4"), "pairs").alias("disagreeing"),
        )
        .filter(col("pairs") >= min_pairs)
        .withColumn("rate", col("disagreeing") / col("pairs"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("survey", "place", "interviewer", "pairs", "disagreeing", "rate")
    )


def shared_column_conflicts(
    modules: Modules, variables: Sequence[str] = (*SHARED_VARIABLES, "ed4a")
) -> DataFrame:
    """Compare the roster's and women's values of each shared variable, per survey."""
    records = modules.on_all_cores().records
    decoded = union_by_name(
        modules.codebook.decode(records[module], variables).select(
            *PERSON_KEY, *variables, lit(module == "hl").alias("on_roster")
        )
        for module in ("hl", "wm")
    )
    ordinary, *hot_parts = modules.grouping(of=("hl", "wm")).split(decoded)
    key_window = Window.partitionBy("scatter", *PERSON_KEY)
    is_paired = F.min("on_roster").over(key_window) != F.max("on_roster").over(
        key_window
    )
    paired = (
        ordinary.select("*", person_key_hash())
        .withColumn("is_paired", is_paired)
        .filter("is_paired")
    )
    has_answer = isnotnull("answer")
    on_roster = col("on_roster")
    per_key = union_by_name(
        part.select(
            *PERSON_KEY, on_roster, posexplode(array(*variables)).alias("n", "answer")
        )
        .groupBy(*PERSON_KEY, "n", "answer")
        .agg(count_if(on_roster).alias("roster"), count_if(~on_roster).alias("women"))
        .groupBy(*PERSON_KEY, "n")
        .agg(
            sum_if(has_answer, col("roster") * col("women")).alias("same"),
            *[
                sum_if(has_answer, side).alias(f"{side}_filled")
                for side in ("roster", "women")
            ],
            *[
                sum_if(~has_answer, side).alias(f"{side}_blank")
                for side in ("roster", "women")
            ],
        )
        .filter("roster_filled + roster_blank > 0 AND women_filled + women_blank > 0")
        for part in (paired, *hot_parts)
    )
    var_name = upper(get(lit(list(variables)), "n"))
    return per_key.groupBy("survey", var_name.alias("var")).agg(
        F.sum("same").alias("agreeing"),
        expr("sum(roster_filled * women_filled - same) AS conflicting"),
        expr("sum(roster_filled * women_blank) AS roster_only"),
        expr("sum(roster_blank * women_filled) AS women_only"),
    )


def compare_line_keys(modules: Modules) -> DataFrame:
    """Compare HL1 and HL7 as roster join keys, per survey, by how many women's school levels match."""
    line_keys = {"hl1": "ln", "hl7": "hl7"}
    stack_args = [
        arg for key, column in line_keys.items() for arg in (lit(key), column)
    ]
    roster = modules.answers("hl", ["level"], rounds=LEVEL_ROUNDS).select(
        "survey", "hh1", "hh2", "level", stack(lit(2), *stack_args).alias("side", "ln")
    )
    women = modules.answers("wm", ["level"], rounds=LEVEL_ROUNDS).select(
        *PERSON_KEY, "level", lit("wm").alias("side")
    )
    side = col("side")
    per_key = (
        union_by_name([roster.filter(has_complete_key()), women])
        .groupBy(*PERSON_KEY, "level")
        .agg(
            count_if(side == "wm").alias("women"),
            *[bool_or(side == key).alias(key) for key in line_keys],
        )
        .groupBy(*PERSON_KEY)
        .agg(
            F.sum("women").alias("women"),
            *[bool_or(key).alias(key) for key in line_keys],
            *[
                sum_if(col(key) & isnotnull("level"), "women").alias(f"same_{key}")
                for key in line_keys
            ],
        )
    )
    better_key = when(col("agreeing_hl7") > col("agreeing_hl1"), "HL7").otherwise("HL1")
    return (
        per_key.filter(col("women") > 0)
        .groupBy("survey")
        .agg(
            F.sum("women").alias("women_rows"),
            *[sum_if(col(key), "women").alias(f"matched_{key}") for key in line_keys],
            *[F.sum(f"same_{key}").alias(f"agreeing_{key}") for key in line_keys],
        )
        .withColumn("better_key", better_key)
    )


def _count_level_pairs(modules: Modules, women_codes: Sequence[str] = ()) -> DataFrame:
    """Count pairs by the two school levels and `women_codes`, where all of these are non-null."""
    women = modules.answers("wm", ["wb4"], women_codes, LEVEL_ROUNDS)
    roster = modules.answers("hl", ["ed4a"], rounds=LEVEL_ROUNDS)
    return count_roster_pairs(
        women.select(*PERSON_KEY, "wb4", *women_codes).dropna(
            subset=["wb4", *women_codes]
        ),
        roster.select(*PERSON_KEY, "ed4a").dropna(subset="ed4a"),
        "inner",
        [modules.records["wm"], modules.records["hl"]],
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19, 0)")
