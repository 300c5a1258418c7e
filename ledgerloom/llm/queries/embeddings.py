"""Queries that run the embedding operators with standard parameters on the table in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.embedding_dedup import mark_similar_embeddings
from ledgerloom.llm.hard_negatives import mine_hard_negatives
from ledgerloom.llm.queries import read_table
from ledgerloom.llm.vectors import quantize
from ledgerloom.llm.whitening import CenteringStats, fit_whitening, whiten

ANCHOR_ID_INTERVAL = 50
SCORE_SCALE = 256
SIMILARITY_THRESHOLD = 0.93
WHITENING_SCALE = 64
WHITENING_OFFSET = 1_000_000
COMPONENTS = 16


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine training triples, using every 50th id as an anchor.

    Each anchor gets five positives, each with three hard negatives at 50-95% of its score.
    """
    quantized = quantize(embeddings, SCORE_SCALE)
    return mine_hard_negatives(
        quantized, F.col("vec_id") % ANCHOR_ID_INTERVAL == 0, 5, 3, (0.5, 0.95)
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster same-label vectors at cosine similarity 0.93; return edge counts and component ids."""
    components = mark_similar_embeddings(
        read_table(spark, folder, "embeddings"), SIMILARITY_THRESHOLD
    )
    return components.select(
        "vec_id", "n_links", "component_id", "kept", "audited_recall"
    )


def _scaled_squared_deviation(stats: CenteringStats) -> Column:
    """Sum `(n * x - sum) ** 2` over all dimensions, returning null on bigint overflow."""
    # With sum = n * quotient + remainder, no intermediate value overflows unless the result does.
    divmods = [divmod(int(total), stats.n) for total in stats.sums]
    quotients, remainders = (
        F.lit([pair[i] for pair in divmods]).cast("array<bigint>") for i in range(2)
    )

    def scaled_deviation(x: Column, index: Column) -> Column:
        scaled = F.try_multiply(F.try_subtract(x, quotients[index]), F.lit(stats.n))
        return F.try_subtract(scaled, remainders[index])

    zero = F.lit(0).cast("bigint")
    deviations = F.transform("embedding", scaled_deviation)
    return F.aggregate(
        deviations, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project each quantized vector onto the top 16 whitened components."""
    quantized = quantize(
        read_table(spark, folder, "embeddings"), WHITENING_SCALE, WHITENING_OFFSET
    )
    model = fit_whitening(quantized, COMPONENTS)
    deviation = F.when(
        F.col("whitened").isNotNull(), _scaled_squared_deviation(model.centre)
    )
    explained_variance = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        whiten(quantized, model)
        .withColumn("deviation", deviation)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(model.centre.n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            explained_variance[F.col("at")].alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
