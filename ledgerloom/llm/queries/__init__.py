"""Queries that run the text operators with standard parameters on the tables in a folder."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import mark_contamination
from ledgerloom.llm.expressions import text_or_empty
from ledgerloom.llm.line_dedup import remove_duplicate_lines
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.pseudonyms import pseudonymize
from ledgerloom.llm.quality import evaluate_quality
from ledgerloom.llm.simhash import fingerprint_components
from ledgerloom.llm.suffix_dedup import remove_repeated_substrings
from ledgerloom.llm.token_counts import count_tokens, load_vocabulary
from ledgerloom.llm.toxicity import score_toxicity, train_toxicity_model
from ledgerloom.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from ledgerloom.sources.files import join_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
TOXICITY_THRESHOLD = 0.7
# Rebalance the sources to a near-uniform distribution, with at most two epochs per source.
TARGET_ENTROPY, MAX_EPOCHS = 0.999, 2.0
PSEUDONYM_SECRET_CONF = "spark.ledgerloom.pseudonym.secret"
# For demos only: this secret is public, so anyone can reverse the pseudonyms it produces.
DEMO_SECRET = "demonstration only"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return whether a row is in the evaluation split, one third of the ids selected by hash."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def _n_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes; return counts and a hash of the remaining bytes."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, folder, "documents"), 100
    )
    zero = F.lit(0).cast("bigint")
    n_removed = F.aggregate(
        "removed_spans", zero, lambda acc, span: acc + span["stop"] - span["start"]
    )
    return deduplicated.select(
        "doc_id",
        _n_bytes(),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matching URL rule and the allow/block verdict for each page."""
    verdicts = apply_url_rules(read_table(spark, folder, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return mark_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that have at least 80% word similarity to an earlier line."""
    docs = read_table(spark, folder, "documents")
    return remove_duplicate_lines(docs, threshold=0.8).select(
        "doc_id",
        "text",
        "removed_lines",
        F.size("removed_lines").cast("bigint").alias("n_removed"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 512-token context window."""
    with_counts = count_tokens(
        read_table(spark, folder, "documents"), load_vocabulary(VOCABULARY_FILE)
    )
    is_over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return with_counts.select(
        "doc_id", _n_bytes(), "n_tokens", is_over_limit.alias("over_limit")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus to nearly equal word counts per source, preserving its total size."""
    return mix_sources(
        read_table(spark, folder, "documents"), TARGET_ENTROPY, MAX_EPOCHS
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, training on two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(
        docs, train_toxicity_model(docs, read_training_labels(spark, folder))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document, keyed by `spark.ledgerloom.pseudonym.secret`."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, DEMO_SECRET)
    if secret == DEMO_SECRET:
        warnings.warn(
            f"using a public secret; set {PSEUDONYM_SECRET_CONF}", stacklevel=2
        )
    return pseudonymize(read_table(spark, folder, "documents"), secret).select(
        "doc_id",
        "text",
        "replacements",
        F.size("replacements").cast("bigint").alias("n_replaced"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it passes its language's cutoffs."""
    docs = read_table(spark, folder, "documents")
    return evaluate_quality(docs, read_training_labels(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
        "cutoffs",
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and connected component id at Hamming distance <= 3."""
    docs = read_table(spark, folder, "documents")
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    components = fingerprint_components(docs, shingle=3, max_distance=3)
    return components.select("doc_id", fingerprint, "component_id")
