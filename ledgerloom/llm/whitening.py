"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The mean and covariance are computed in two passes, so a large common offset causes no loss of
precision. Only the covariance matrix is collected and only the projection matrix is broadcast. The
size of both depends on the embedding dimension, not on the row count.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerloom.llm.kernels.batches import matrix_to_lists, lists_to_matrix
from ledgerloom.llm.kernels.eigen import leading_eigenpairs
from ledgerloom.llm.vectors import has_dimension, most_common_dimension
from ledgerloom.llm.workspace import workspace

# Variances below this fraction of the largest are rounding noise, which whitening would amplify.
MIN_VARIANCE_RATIO = 1e-11

# Sums are serialized as fraction strings because no numeric type represents all of them exactly.
_MODEL_SCHEMA = (
    "n bigint, sums array<string>, components array<double>, variances array<double>, "
    "total_variance double, identity_error double"
)


@dataclass(frozen=True)
class CenteringStats:
    """Vector count and per-dimension sums. The sums are exact for integer vectors."""

    n: int
    sums: tuple[Fraction, ...]

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean in two steps (float value, then residual) to avoid rounding error."""
        means = [total / self.n for total in self.sums]
        residuals = [mean - Fraction(float(mean)) for mean in means]
        return vectors - np.array(means, float) - np.array(residuals, float)


@dataclass(frozen=True)
class WhiteningModel:
    """Fitted whitening model. `components` holds unit column vectors by descending `variances`.

    `total_variance` covers all dimensions. `identity_error` is the maximum absolute difference
    between the identity matrix and the measured covariance of the whitened training vectors.
    """

    centre: CenteringStats
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def projection(self) -> np.ndarray:
        """Projection matrix that whitens centered vectors."""
        return self.components / np.sqrt(self.variances)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centre.centred(vectors) @ self.projection


def _compute_centering_stats(vectors_df: DataFrame) -> CenteringStats:
    is_integer = isinstance(
        vectors_df.schema["embedding"].dataType.elementType, IntegralType
    )
    value = F.col("value").cast("decimal(28)" if is_integer else "double")
    totals = sorted(
        vectors_df.select(F.posexplode("embedding").alias("at", "value"))
        .groupBy("at")
        .agg(F.count("*").alias("n"), F.sum(value).alias("total"))
        .collect()
    )
    return CenteringStats(
        totals[0].n if totals else 0, tuple(Fraction(row.total) for row in totals)
    )


def _compute_covariance(
    vectors_df: DataFrame,
    n: int,
    dimension: int,
    center_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute the covariance after applying `center_fn`. Each task sums only the upper triangle."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((dimension, dimension))
        for batch in batches:
            centered = center_fn(lists_to_matrix(batch["embedding"]))
            products += centered.T @ centered
        indices = np.flatnonzero(np.triu(products))
        yield pa.record_batch({"cell": indices, "product": products.ravel()[indices]})

    partial_sums_df = vectors_df.mapInArrow(
        compute_partial_sums, "cell bigint, product double"
    )
    indices, sums = partial_sums_df.groupBy("cell").sum("product").toArrow().columns
    upper = np.zeros((dimension, dimension))
    upper.ravel()[indices.to_numpy()] = sums.to_numpy() / n
    return upper + np.triu(upper, 1).T


def fit_whitening(df: DataFrame, n_components: int = 16) -> WhiteningModel:
    """Fit the leading principal components to the distinct vectors in `embedding`.

    Vectors are deduplicated so that duplicates do not bias the components. Vectors that are null,
    contain a null or non-finite value, or differ from the most common dimension are ignored.
    Zero-variance directions are dropped, so rank-deficient input yields fewer components and empty
    input yields none. Components with equal variance form an arbitrary orthonormal basis of their
    eigenspace.
    """
    if n_components < 1:
        raise ValueError("n_components must be positive")
    dimension = most_common_dimension(df)
    with workspace(df.sparkSession, "whitening") as ws:
        vectors_df = ws.table(
            df.filter(has_dimension(dimension)).select("embedding").distinct()
        )
        stats = _compute_centering_stats(vectors_df)
        covariance = _compute_covariance(vectors_df, stats.n, dimension, stats.centred)
        variances, components = leading_eigenpairs(covariance, n_components)
        rank = int((variances > MIN_VARIANCE_RATIO * variances.max(initial=0)).sum())
        model = WhiteningModel(
            stats, components[:, :rank], variances[:rank], covariance.trace()
        )
        errors = _compute_covariance(vectors_df, stats.n, rank, model.project) - np.eye(
            rank
        )
        return replace(model, identity_error=float(np.abs(errors).max(initial=0)))


def write_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write the model as a single-row Parquet table. Fails if the path already exists.

    Whitened vectors are only comparable under the same model, so later batches and search queries
    must use the model that whitened the corpus.
    """
    row = (
        model.centre.n,
        [str(total) for total in model.centre.sums],
        model.components.ravel().tolist(),
        model.variances.tolist(),
        float(model.total_variance),
        model.identity_error,
    )
    spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(path)


def read_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model saved by `write_whitening`. The round trip is bit-exact."""
    row = spark.read.parquet(path).first()
    stats = CenteringStats(row.n, tuple(map(Fraction, row.sums)))
    components = np.reshape(row.components, (len(row.sums), len(row.variances)))
    variances = np.array(row.variances)
    return WhiteningModel(
        stats, components, variances, row.total_variance, row.identity_error
    )


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add `whitened`, the projection of `embedding` onto the model's components, without a shuffle.

    The result is null for vectors that are null, non-finite or of the wrong dimension. Rows are
    projected independently, so IDs and duplicates have no effect. An existing `whitened` column is
    overwritten, and empty input yields empty output.
    """
    stats = model.centre
    projection_bc = df.sparkSession.sparkContext.broadcast(model.projection)

    @F.arrow_udf("array<double>")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        if not is_valid.any():
            return pa.nulls(len(vectors), pa.list_(pa.float64()))
        whitened = matrix_to_lists(
            stats.centred(lists_to_matrix(vectors.drop_null())) @ projection_bc.value
        )
        return whitened.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    valid_embedding = F.when(has_dimension(len(model.components)), F.col("embedding"))
    return df.withColumn("whitened", whiten_udf(valid_embedding))
