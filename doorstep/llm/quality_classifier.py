"""Score document quality with a sparse rule ensemble (Friedman and Popescu, 2008).

Shallow trees are trained on text statistics, and each path from a root becomes a rule such as
`symbol_share > 0.04 and word_length <= 6.1`. Lasso logistic regression selects a small subset of
the rules. The model is a short, human-readable list, and scoring is a column expression.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    when,
    xxhash64,
)

from doorstep.llm.corpus import doc_id, store
from doorstep.llm.text_statistics import safe_ratio, compute_text_statistics
from doorstep.session import create_scratch_dir

_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "stop_share": ("n_stops", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "echo_share": ("n_echo_words", "n_words"),
}
FEATURES = ["n_words", *_RATIOS]

# A condition is (feature, "<=" or ">", threshold). A rule matches if all its conditions are true.
Condition = tuple[str, str, float]
Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 are `intercept` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Return the probability of label 1, using the columns from `extract_quality_features`."""
        terms = (
            when(_rule_predicate(rule), w).otherwise(0.0)
            for rule, w in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `FEATURES` for each input row. Features depend only on the text."""
    ratios = [
        safe_ratio(*count_cols).alias(name) for name, count_cols in _RATIOS.items()
    ]
    return compute_text_statistics(docs, doc_id()).select("doc_id", "n_words", *ratios)


def score_quality(docs: DataFrame, labels: DataFrame, **fit_kwargs) -> DataFrame:
    """Train a model on `labels` and return `doc_id` and `score` for each input row.

    `labels` has `doc_id` and `quality` (0 or 1); other values and unmatched ids are ignored. An id
    with conflicting labels counts as 0. Null text is scored as empty, and duplicate rows and null
    ids are scored like any other row. `fit_kwargs` are passed to `fit_rule_ensemble`.
    """
    features = store(extract_quality_features(docs))
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy(doc_id())
    examples = store(
        features.join(labels_by_doc.agg(F.min("quality").alias("label")), "doc_id")
    )
    return features.select(
        "doc_id", fit_rule_ensemble(examples, **fit_kwargs).score().alias("score")
    )


def fit_rule_ensemble(
    examples: DataFrame,
    max_examples: int = 50_000,
    num_trees: int = 24,
    depth: int = 3,
    penalty: float = 5e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to rows of `doc_id`, `FEATURES` and `label`.

    At most `max_examples` rows are sampled by id hash, which bounds memory use during fitting. A
    larger `penalty` selects fewer rules. Unless both classes are present, the model predicts the
    smoothed positive rate, which is 0.5 when there are no examples.
    """
    sampled = _sample_by_hash(examples, max_examples, seed)
    train_df = store(sampled.select(*FEATURES, col("label").cast("double")))
    n_rows, n_positive = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    rules = (
        _extract_tree_rules(train_df, num_trees, depth, seed)
        if 0 < n_positive < n_rows
        else []
    )
    if not rules:
        return RuleEnsemble(
            float(np.log((n_positive + 1) / (n_rows - n_positive + 1))), {}
        )

    by_pattern = train_df.groupBy(array(*map(_rule_predicate, rules)).alias("holds"))
    pattern_counts = by_pattern.agg(
        count("*").alias("n"), F.sum("label").alias("good")
    ).sort("holds")
    rule_matches, counts, positive_counts = (
        column.to_numpy() for column in pattern_counts.toArrow().columns
    )
    intercept, weights = fit_lasso_logistic(
        np.stack(rule_matches), counts, positive_counts, penalty
    )
    return RuleEnsemble(intercept, {r: w for r, w in zip(rules, weights.tolist()) if w})


def _sample_by_hash(examples: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the `size` lowest-hash rows, prefiltering so only about twice as many are sorted."""
    id_hash = xxhash64("doc_id", lit(seed))
    fraction = (2 * size + 100) / max(examples.count(), 1)
    return (
        examples.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, *FEATURES)
        .limit(size)
    )


def fit_lasso_logistic(
    rule_matches: np.ndarray,
    counts: np.ndarray,
    positive_counts: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Minimise mean log loss plus `penalty` times the L1 norm; return the intercept and weights.

    Row `i` of `rule_matches` represents `counts[i]` examples, `positive_counts[i]` of them with
    label 1. Runs accelerated proximal gradient descent with restarts until convergence.
    """
    row_weights = counts / counts.sum()
    positive_weights = positive_counts / counts.sum()
    means = row_weights @ rule_matches
    design = np.column_stack([np.ones(len(rule_matches)), rule_matches - means])
    penalties = np.append(0, np.full(len(means), penalty))

    def log_loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return row_weights @ np.logaddexp(0, log_odds) - positive_weights @ log_odds

    weights = lookahead = np.zeros(len(penalties))
    step, momentum_iters = 1.0, 0
    while True:
        gradient = (
            row_weights * (1 + np.tanh(design @ lookahead / 2)) / 2 - positive_weights
        ) @ design
        updated = lookahead - step * gradient
        proximal = np.sign(updated) * np.maximum(np.abs(updated) - step * penalties, 0)
        delta = proximal - lookahead
        if np.abs(delta).max() <= step * penalty / 100:
            return float(proximal[0] - means @ proximal[1:]), proximal[1:]
        if log_loss(proximal) > log_loss(
            lookahead
        ) + gradient @ delta + delta @ delta / (2 * step):
            step /= 2
            continue
        momentum_iters = momentum_iters + 1 if delta @ (proximal - weights) > 0 else 0
        weights, lookahead, step = (
            proximal,
            proximal + momentum_iters / (momentum_iters + 3) * (proximal - weights),
            step * 1.05,
        )


def _rule_predicate(rule: Rule) -> Column:
    return expr(
        " AND ".join(f"{name} {op} {threshold!r}D" for name, op, threshold in rule)
    )


def _extract_tree_rules(
    train_df: DataFrame, num_trees: int, depth: int, seed: int
) -> list[Rule]:
    """Fit a random forest and return its distinct paths. Only the saved model exposes its nodes."""
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=depth,
        maxBins=128,
        featureSubsetStrategy="0.5",
        seed=seed,
    ).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train_df))
    forest.save(model_dir := create_scratch_dir(train_df.sparkSession, "forest"))
    node_rows = train_df.sparkSession.read.parquet(f"{model_dir}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

    def iter_paths(tree_id: int, node_id: int, rule: Rule) -> Iterator[Rule]:
        node = nodes[tree_id, node_id]
        if node.leftChild >= 0:
            feature_index, (threshold,) = (
                node.split.featureIndex,
                node.split.leftCategoriesOrThreshold,
            )
            for child_id, op in ((node.leftChild, "<="), (node.rightChild, ">")):
                yield (
                    child_rule := tuple(
                        sorted((*rule, (FEATURES[feature_index], op, threshold)))
                    )
                )
                yield from iter_paths(tree_id, child_id, child_rule)

    return sorted(
        {rule for tree_id in range(num_trees) for rule in iter_paths(tree_id, 0, ())}
    )
