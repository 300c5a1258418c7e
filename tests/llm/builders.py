"""Helpers for building small synthetic corpora."""

import random

import numpy as np
from pyspark.sql import functions as F

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "variant finding record plan calibration row words key count start line".split()
)


def documents(spark, texts):
    """Build a documents DataFrame from texts (with IDs starting at 0) or (ID, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def with_colliding_columns(df, *output_cols):
    """Add a column with the sentinel value 'mine' for each internal and given output name."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*INTERNAL_COLUMN_NAMES, *output_cols]}
    )


def assert_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def prose(seed, n_words, vocab_size=5000):
    """Generate random text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        str(word_id).translate(str.maketrans("0123456789", "aneoritusl"))
        for word_id in word_ids
    )


def replace_random_words(text, seed, n_edits):
    """Replace randomly chosen words in the text with new tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def embeddings(spark, rows, element_type="double"):
    """Build an embeddings DataFrame from (ID, vector, label) tuples."""
    rows = [
        (vec_id, v.tolist() if isinstance(v, np.ndarray) else v, label)
        for vec_id, v, label in rows
    ]
    schema = f"vec_id bigint, embedding array<{element_type}>, label int"
    return spark.createDataFrame(rows, schema).coalesce(3)
