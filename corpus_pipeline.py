"""Build a training mixture from raw documents in five stages, each written to Parquet.

`sf_dir` is a directory containing the `documents`, `labels` and `benchmark` tables. Each stage fits
models and computes statistics on its own input only, and all but the last preserve the input
schema. See each operator for how it handles null, empty and long texts, duplicate rows and empty
tables. Rows with a null id are never treated as duplicates. Extra columns pass through regardless
of their names.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import mark_contamination
from ledgerloom.llm.documents import unique_column_name
from ledgerloom.llm.line_dedup import remove_duplicate_lines
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.queries import (
    MAX_EPOCHS,
    TARGET_ENTROPY,
    TOXICITY_THRESHOLD,
    read_table,
    read_training_labels,
)
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.llm.toxicity import score_toxicity, train_toxicity_model
from ledgerloom.session import build_session
from ledgerloom.sources.files import join_path
from ledgerloom.sources.scratch import new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# By default Spark sends Python workers batches of up to 64 MB, and each side holds two copies.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "4m"


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting all columns in a `row` struct so operators can't overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.7 or higher.

    As the first stage, this also lowers the session's Arrow batch size unless it is already set.
    """
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    )
    model = train_toxicity_model(docs, read_training_labels(spark, sf_dir))
    scored_df = score_toxicity(_wrap_rows(docs), model)
    return scored_df.filter(F.col("toxicity") < TOXICITY_THRESHOLD).select("row.*")


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become blank as a result."""
    is_changed = F.size("removed_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return (
        remove_duplicate_lines(_wrap_rows(docs), threshold=0.8)
        .filter(~is_changed | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate cluster (Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    flagged_df = mark_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark"), window=10
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents into a mixture of the same size with nearly balanced sources.

    Adds `epoch`, `source_weight` and `block_order`, appending underscores on a name collision.
    """
    wrapped_df = _wrap_rows(docs).withColumn("source", F.col("row.source"))
    mixed_df = mix_sources(wrapped_df, TARGET_ENTROPY, MAX_EPOCHS)
    added_columns = [
        name for name in mixed_df.columns if name not in wrapped_df.columns
    ]
    return mixed_df.select(
        "row.*",
        *(F.col(name).alias(unique_column_name(docs, name)) for name in added_columns)
    )


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_duplicate_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, each reading the previous output, and return the final table.

    Stage tables are written under `output_dir` (by default, in the checkpoint directory) and must
    not already exist.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(join_path(output_dir, name))
        docs = spark.read.schema(result_df.schema).parquet(join_path(output_dir, name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    args = parser.parse_args()
    run(build_session(), args.source, args.output)


if __name__ == "__main__":
    main()
