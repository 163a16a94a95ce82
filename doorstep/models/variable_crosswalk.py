"""Map variables to their base-round equivalents using question texts and value labels.

Each token in a description votes for the base variables it occurred with in training. Tokens
specific to one variable are weighted far higher than those shared by many. Tokens include character
n-grams, so truncated, reworded or annotated texts still match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    upper,
    when,
)

from doorstep.functions.surveys import round_number
from doorstep.functions.text import plain_words
from doorstep.operators.codebook import Codebook
from doorstep.operators.joins import broadcast_if_small, join_null_safe
from doorstep.programme import MERGED_ROUNDS
from doorstep.session import materialise

_ANY_DESCRIPTION = "any description"
_RUN_LENGTH = 5
# An out-of-vocabulary token votes for no target but still lowers the confidence.
_UNSEEN_WEIGHT = 0.25


def learn_crosswalk(codebook: Codebook, base_round: int = 5) -> DataFrame:
    """Predict the base-round variable for each variable in other rounds that has a question text.

    Returns `round<base>_var` and its share of the votes as `confidence`. A variable's own name is
    never used as a feature. Duplicate descriptions are very common, so each is scored only once.
    """
    text, answers = col("text"), col("answers")
    variables = (
        codebook.variables.filter(
            isnotnull("label") & round_number().isin(MERGED_ROUNDS)
        )
        .withColumns(
            {
                "text": lower("label"),
                "answers": col("value_labels.label"),
                "target": when(round_number() == base_round, upper("var")),
            }
        )
        .withColumn("description", sha2(to_json(struct("module", text, answers)), 256))
    )
    descriptions = materialise(
        variables.groupBy("module", "description", text, answers, "target")
        .count()
        .withColumn("text", plain_words(text))
        .select(
            "module",
            "description",
            "target",
            "count",
            _tokenize(text, answers).alias("tokens"),
        )
    )
    tokens = descriptions.withColumn("token", explode("tokens")).drop("tokens")
    predictions = _predict(
        tokens.filter(isnull("target")), _compute_token_weights(tokens.dropna())
    )
    joined = join_null_safe(
        variables.filter(isnull("target")),
        broadcast_if_small(predictions),
        ["description"],
        "left",
    )
    predicted = col("predicted").alias(f"round{base_round}_var")
    return joined.select("file_id", "var", "survey", "module", predicted, "confidence")


def _tokenize(text: Column, answers: Column) -> Column:
    """Return distinct tokens: character n-grams, the full text, answer labels and a bias token."""
    padded = concat(lit("<"), text, lit(">"))
    starts = sequence(lit(1), greatest(length(padded) - _RUN_LENGTH + 1, lit(1)))
    ngrams = transform(starts, lambda start: substring(padded, start, _RUN_LENGTH))
    labels = transform(
        answers, lambda label: concat(lit("answer: "), plain_words(label))
    )
    return array_distinct(concat(ngrams, labels, array(padded, lit(_ANY_DESCRIPTION))))


def _compute_token_weights(tokens: DataFrame) -> DataFrame:
    """Compute each token's `vote` for a `target`: its share of occurrences times the token's weight.

    The bias token, present in every row, votes only for its module's most frequent target, as a
    fallback.
    """
    token_key = ["module", "token"]
    counts = tokens.groupBy(*token_key, "target").agg(
        F.sum("count").cast("double").alias("uses")
    )
    totals = counts.groupBy(token_key).agg(
        F.sum("uses").alias("total"),
        F.sum(col("uses") ** 2).alias("squares"),
        F.max(struct("uses", "target"))["target"].alias("commonest"),
    )
    purity = col("squares") / col("total") ** 2
    vote = purity**2 * col("uses") / (col("total") + 1)
    can_vote = (col("token") != _ANY_DESCRIPTION) | (col("target") == col("commonest"))
    return (
        counts.join(totals, token_key)
        .filter(can_vote)
        .select(*token_key, "target", vote.alias("vote"))
    )


def _predict(tokens: DataFrame, token_weights: DataFrame) -> DataFrame:
    vote_totals = (
        tokens.drop("target")
        .join(token_weights, ["module", "token"], "left")
        .groupBy("description", "target")
        .agg(F.round(F.sum(coalesce("vote", lit(_UNSEEN_WEIGHT))), 9).alias("votes"))
    )
    best = F.max(when(isnotnull("target"), struct("votes", "target")))
    return vote_totals.groupBy("description").agg(
        best["target"].alias("predicted"),
        F.round(best["votes"] / greatest(F.sum("votes"), lit(1e-9)), 6).alias(
            "confidence"
        ),
    )
