"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage consumes the full output of the previous stage. Every stage except the last preserves
its input schema, including extra columns of any name. Texts are never truncated, and an empty
input produces an empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorstep.llm.corpus import read_corpus, store
from doorstep.llm.exact_dedup import drop_exact_duplicates
from doorstep.llm.jaccard_join import drop_near_duplicates
from doorstep.llm.quality_rules import drop_low_quality
from doorstep.llm.queries import SOURCE_WEIGHTS, packing_plan
from doorstep.llm.source_mixing import assign_cyclic_weights, mix_sources
from doorstep.session import run_with_scratch_cleanup


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers within their group.

    Null and empty texts are dropped. A null language or source forms its own group. Duplicate
    rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id.

    Null text is treated as empty, and null ids sort first. Only one row is kept on a tie.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% Jaccard similarity and keep the smallest id per cluster.

    Null ids sort last. Texts without words never match and are kept. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to reach the target source weights.

    A null source forms its own group, and null text has zero words. Duplicate rows are each
    sampled.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk a position in a 2,048-token sequence.

    Null or empty text yields only the EOS token. Duplicate rows and rows with null ids each
    produce their own chunks.
    """
    return packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = run_with_scratch_cleanup(partial(stage, spark, docs, sf_dir), store)
    return docs
