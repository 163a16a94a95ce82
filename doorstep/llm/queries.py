"""Queries that run each corpus operator on a full table in a directory, with production settings.

The results are compact reports: long texts, span lists and token ids are replaced by digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from doorstep.llm import filter_audit
from doorstep.llm.conversation_trie import ConversationTrie
from doorstep.llm.corpus import read_corpus, text_or_empty
from doorstep.llm.exact_dedup import find_exact_duplicates
from doorstep.llm.id_digests import digest_ids
from doorstep.llm.jaccard_join import JaccardJoin
from doorstep.llm.main_text import extract_main_text
from doorstep.llm.packing import pack_pieces
from doorstep.llm.personal_data import CORE_KINDS, find_personal_data
from doorstep.llm.quality_classifier import score_quality
from doorstep.llm.quality_rules import evaluate_quality
from doorstep.llm.secret_scan import PATTERNS, find_secrets
from doorstep.llm.sentence_pieces import SentencePieceModel, encode_texts
from doorstep.llm.source_mixing import assign_cyclic_weights, plan_mix
from doorstep.llm.substring_dedup import remove_repeated_substrings
from doorstep.llm.tokenising import tokenise_in_pieces, resolve_tokenizer_path

SOURCE_WEIGHTS = (3, 1, 2)
VOCABULARY = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
QUALITY_SCORE_THRESHOLD = 0.7


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for known patterns, plus all spans."""
    return _build_span_report(
        find_secrets(read_corpus(spark, data_dir)), list(PATTERNS)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the core kinds, plus all spans."""
    return _build_span_report(
        find_personal_data(read_corpus(spark, data_dir)), CORE_KINDS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 35-grams repeated anywhere, and hash the remaining text."""
    deduplicated = remove_repeated_substrings(read_corpus(spark, data_dir))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article text and its length for each web page."""
    articles = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality flags relative to its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = evaluate_quality(read_corpus(spark, data_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score, holding out the labels for a quarter of the ids."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    train_labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    scores = score_quality(read_corpus(spark, data_dir), train_labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicates per document: the canonical copy, copy count and text digest."""
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    return find_exact_duplicates(read_corpus(spark, data_dir), carried=[digest])


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's edge count at 80% Jaccard similarity and its component's lowest id."""
    components = JaccardJoin(read_corpus(spark, data_dir)).components(count_links=True)
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size."""
    docs = read_corpus(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenised document chunk in a 2,048-token sequence."""
    return packing_plan(read_corpus(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenise and pack `docs`, replacing each chunk's token ids with their checksum."""
    chunks = tokenise_in_pieces(docs, resolve_tokenizer_path(VOCABULARY))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = SentencePieceModel.read(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    return encode_texts(read_corpus(spark, data_dir), model, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def trie_report(trie: ConversationTrie) -> DataFrame:
    """Return each node's counts and a digest of the ids of the conversations that end there."""
    node_digests = digest_ids(trie.endings(), "node", "conv_id").hint("merge")
    digest = coalesce("sha256", sha2(lit(""), 256))
    nodes = trie.nodes().join(node_digests, "node", "left")
    return nodes.withColumn("ends_sha256", digest).drop("node", "sha256")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five common filters keep, remove and lose, by source, filter order and step."""
    labels = read_corpus(spark, data_dir, "labels")
    audit = filter_audit.FilterAudit(read_corpus(spark, data_dir), common_filters())
    return audit.report(
        {"good": labels.filter("quality = 1"), "toxic": labels.filter("toxic = 1")}
    )


def common_filters() -> dict[str, filter_audit.Filter]:
    """Return the length, repetition, uppercase, symbol and duplicate filters, keyed A to E."""
    return {
        "A": filter_audit.too_short(200),
        "B": filter_audit.too_repetitive(50),
        "C": filter_audit.too_many_capitals(2),
        "D": filter_audit.matches_pattern("[#$%&*|]"),
        "E": filter_audit.exact_duplicate(),
    }


def _build_span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
