"""Decode text obfuscated by leetspeak, spacing or repeated letters with a noisy channel model."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import text_or_empty
from ledgerloom.llm.kernels import lattice
from ledgerloom.llm.kernels.batches import iter_text_chunks
from ledgerloom.llm.kernels.characters import (
    CharacterModel,
    count_ngrams,
    estimate_model,
    build_char_type_table,
    build_symbol_table,
)

_CHUNK_BYTES = 2**20


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a model on letter 4-gram counts. There are at most 64**4 4-grams, regardless of corpus size."""
    char_type_table = build_char_type_table()
    symbol_table = build_symbol_table(char_type_table)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                yield pa.record_batch(
                    list(count_ngrams(texts, symbol_table)), names=["gram", "count"]
                )

    counts = (
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(count_partition_ngrams, "gram int, count bigint")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("gram")
    )
    return estimate_model(
        counts["gram"].to_numpy(), counts["count"].to_numpy(), char_type_table
    )


def deobfuscate_text(model: CharacterModel) -> Column:
    """Return the most likely decoding of `text` as lowercase words separated by single spaces.

    Numbers and punctuation are dropped, and null text yields an empty string.
    """

    @F.arrow_udf("string")
    def deobfuscate_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, _CHUNK_BYTES)
        decoded = [
            pa.array(lattice.deobfuscate_texts(chunk, model)) for chunk in chunks
        ]
        return pa.chunked_array(decoded, pa.string()).combine_chunks()

    return deobfuscate_udf(text_or_empty())
