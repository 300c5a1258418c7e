"""Helpers for projecting documents into narrow tables and joining results back to their rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import text_or_empty

# Composite key that identifies and orders documents. `variant` distinguishes texts sharing an id.
DOCUMENT_KEY = ("doc_id", "variant")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `variant` and `text` for every row."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.hash(text_or_empty()).alias("variant"),
        text_or_empty().alias("text"),
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Like `select_keyed_texts`, but drop rows with a null id."""
    return select_keyed_texts(docs.filter(F.col("doc_id").isNotNull()))


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `results` and add the columns `build_columns` derives from each result (null if unmatched)."""
    result_col = unique_column_name(docs, "finding")
    variant_col = unique_column_name(docs, "variant")
    result = F.col(result_col)
    id_matches = F.col("doc_id").cast("bigint").eqNullSafe(result["doc_id"])
    # Hash the text before the join so that it is only shuffled if it is used downstream.
    keyed_docs = docs.withColumn(variant_col, F.hash(text_or_empty()))
    result_structs = results.select(F.struct("*").alias(result_col))
    joined = keyed_docs.join(
        result_structs, id_matches & (F.col(variant_col) == result["variant"]), "left"
    )
    return joined.withColumns(dict(build_columns(result))).drop(result_col, variant_col)


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct expression as a column, evaluating the struct only once."""
    struct_col = unique_column_name(docs, "record")
    # Unlike a projection, a generator is never inlined into the expressions that reference it.
    with_struct = docs.withColumn(struct_col, F.explode_outer(F.array(struct_expr)))
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent half-open intervals [`start`, `stop`) for each key."""
    ordered_window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        prev_max_stop.isNull() | (F.col("start") > prev_max_stop), F.col("start")
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.withColumn("opening", group_start)
        .select(*keys, F.max("opening").over(cumulative_window).alias("start"), "stop")
        .groupBy(*keys, "start")
        .agg(F.max("stop").alias("stop"))
    )
