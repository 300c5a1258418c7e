"""Tests that compare token counts with the Hugging Face `tokenizers` library."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import queries
from ledgerloom.llm.kernels.pair_merging import (
    build_merge_table,
    count_symbols_after_merges,
)
from ledgerloom.llm.token_counts import count_tokens, load_vocabulary
from tests.llm.builders import (
    assert_columns_preserved,
    documents,
    prose,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def expected_count():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_bpe_merges_lowest_rank_first_and_resolves_overlaps_left_to_right():
    a, b, c = b"abc"
    merge_table = build_merge_table(
        range(256), [(b, c, 256), (a, b, 257), (a, a, 258), (257, c, 259)]
    )
    counts = count_symbols_after_merges(
        merge_table, [b"abc", b"", b"aaa", b"a", b"a", b"aaaa", b"abab"]
    )
    assert counts.tolist() == [2, 0, 2, 1, 1, 2, 2]


def test_edge_case_texts_match_reference_tokenizer(spark, expected_count):
    rng = random.Random(1)
    fragments = [
        *" \n\t\r\x00\x1c\x85\xa0\u180e\u2028\u3000aZ9é字😀²\u0301-'",
        "'ll",
        "'S",
        "  ",
        "the",
    ]
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=30)) for _ in range(300)
    ]
    texts += [
        None,
        "",
        "same",
        "same",
        "a" * 50_001,
        " " * 5000,
        "<|endoftext|",
        prose(1, 200_000),
    ]
    docs_df = with_colliding_columns(
        documents(spark, [(None, text) for text in texts]), "n_tokens"
    )
    vocabulary = load_vocabulary(queries.VOCABULARY_FILE)
    rows = count_tokens(docs_df, vocabulary).collect()
    assert [row.n_tokens for row in rows] == list(map(expected_count, texts))
    assert_columns_preserved(rows)
    assert count_tokens(docs_df.limit(0), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


def test_query_matches_reference_tokenizer_on_sample_corpus(
    spark, corpus, column_of, expected_count
):
    texts = column_of("documents", "text")
    counts = {doc_id: expected_count(text) for doc_id, text in texts.items()}
    expected = {
        n: (len(texts[n].encode()), count, count > 512) for n, count in counts.items()
    }
    assert {
        row[0]: row[1:] for row in queries.token_counts(spark, corpus).collect()
    } == expected
