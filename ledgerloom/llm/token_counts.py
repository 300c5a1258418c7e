"""Token counting for byte-level BPE vocabularies, without materializing individual tokens.

Each task pre-tokenizes a few megabytes of text at a time and applies the BPE merges to all distinct
pre-tokens at once, as ragged arrays. There is no shuffle, and only the merge table is shipped with
the tasks.
"""

import json
import os
from collections import defaultdict
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import text_or_empty
from ledgerloom.llm.kernels.batches import iter_text_chunks
from ledgerloom.llm.kernels.pair_merging import (
    MergeTable,
    build_merge_table,
    count_symbols_after_merges,
)

# The standard pre-tokenizer regex for byte-level BPE.
PRE_TOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_BPE_BATCH_SIZE = 4 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's BPE merges and its added tokens, which always count as one token each."""

    merges: MergeTable
    added_tokens: tuple[str, ...] = ()


def _byte_to_unicode_table() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 unchanged, the rest from U+0100 up."""
    placeholders = map(chr, count(0x100))
    characters = map(chr, range(0x100))
    return [
        c if c.isprintable() and c != " " else next(placeholders) for c in characters
    ]


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a byte-level BPE from a `tokenizers` JSON file, by default in `$TOKENIZER_DIR`.

    The file is read on the driver. Raises `ValueError` for any other tokenizer type.
    """
    path = Path(folder or os.environ["TOKENIZER_DIR"], name)
    config = json.loads(path.read_text(encoding="utf-8"))
    if not _is_plain_byte_level_bpe(config):
        raise ValueError(f"{name} is not a plain byte-level BPE")
    token_ids = config["model"]["vocab"]
    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    merges = [
        (token_ids[left], token_ids[right], token_ids[left + right])
        for left, right in pairs
    ]
    return Vocabulary(
        build_merge_table(
            [token_ids[char] for char in _byte_to_unicode_table()], merges
        ),
        tuple(token["content"] for token in config["added_tokens"]),
    )


def _count_batch_tokens(texts: list[str], vocabulary: Vocabulary) -> list[int]:
    longest_first = sorted(vocabulary.added_tokens, key=len, reverse=True)
    added_token_re = regex.compile("|".join(map(regex.escape, longest_first)) or "(?!)")
    pre_token_re = regex.compile(
        PRE_TOKENIZER_PATTERN.replace(r"\s", r"\p{WSpace}").replace(
            r"\S", r"\P{WSpace}"
        )
    )
    pre_token_ids = defaultdict(count().__next__)
    ids_per_text, added_counts = [], []
    for text in texts:
        segments, ids = added_token_re.split(text), []
        for segment in segments:
            ids += map(pre_token_ids.__getitem__, pre_token_re.findall(segment))
        ids_per_text.append(np.array(ids, np.int32))
        added_counts.append(len(segments) - 1)
    token_counts = count_symbols_after_merges(
        vocabulary.merges, [pre_token.encode() for pre_token in pre_token_ids]
    )
    return [
        token_counts[ids].sum() + n_added
        for ids, n_added in zip(ids_per_text, added_counts)
    ]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the number of tokens in `text`, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens, and long texts are not truncated. Rows are counted
    independently, regardless of ids or duplicates. An existing `n_tokens` column is overwritten,
    and empty input produces an empty result.
    """

    @F.arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, _BPE_BATCH_SIZE)
        return pa.array(
            [n for chunk in chunks for n in _count_batch_tokens(chunk, vocabulary)],
            pa.int64(),
        )

    return docs.withColumn("n_tokens", token_count(text_or_empty()))
