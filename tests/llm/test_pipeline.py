"""End-to-end tests for the corpus pipeline. The toxic texts are synthetic test data."""

import pytest

import corpus_pipeline
from tests.llm.builders import (
    assert_columns_preserved,
    replace_random_words,
    prose,
    with_colliding_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = prose(900, 15)
LONG_TEXT = " ".join(prose(seed, 2000).replace(" ", ",") for seed in range(300, 380))
OUTPUT_COLUMNS = (
    "toxicity",
    "removed_lines",
    "n_words",
    "epoch",
    "source_weight",
    "block_order",
)


def write_inputs(spark, input_dir, texts, labels):
    rows = [
        (n, text, None, "rare" if n and n % 5 == 0 else "web", 7) for n, text in texts
    ]
    tables = {
        "documents": with_colliding_columns(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA), *OUTPUT_COLUMNS
        ),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(input_dir / f"{name}.parquet"))
    return tables["documents"].dtypes


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [(n, prose(n, 80)) for n in range(100)]
    texts += [(n, f"idiot {prose(n, 80)} moron") for n in range(100, 130)]
    labels = [(n, int(n >= 100)) for n, _ in texts]
    texts += [
        (200, f"1d10t {prose(200, 80)} m o r o n"),
        (201, f"{prose(201, 80)}\n{replace_random_words(prose(1, 80), 1, 2)}"),
        (202, prose(2, 80)),
        (203, prose(3, 80).upper()),
        (204, f"{prose(204, 80)} {QUESTION}"),
        (205, None),
        (206, ""),
        (None, prose(207, 80)),
        (4, prose(4, 80)),
        (208, LONG_TEXT),
    ]
    input_dtypes = write_inputs(spark, tmp_path, texts, labels)
    mixture = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    remaining_ids = [n for n, _ in texts]
    dropped_per_stage = []
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        assert stage_df.dtypes == input_dtypes
        stage_rows = stage_df.collect()
        for row in stage_rows:
            remaining_ids.remove(row.doc_id)
        dropped_per_stage = [*dropped_per_stage, sorted(remaining_ids)]
        remaining_ids = [row.doc_id for row in stage_rows]
    assert dropped_per_stage == [[*range(100, 130), 200], [202], [4, 203, 206], [204]]
    deduplicated_row = next(row for row in stage_rows if row.doc_id == 201)
    assert (deduplicated_row.text, deduplicated_row.n_chars) == (
        prose(201, 80),
        len(prose(201, 80)),
    )
    assert [row.text for row in stage_rows if row.doc_id == 208] == [LONG_TEXT]

    def rare_source_fraction(rows):
        return sum(row.source == "rare" for row in rows) / len(rows)

    assert rare_source_fraction(mixture) == pytest.approx(
        2 * rare_source_fraction(stage_rows), abs=0.02
    )
    assert {row[name] for row in mixture for name in OUTPUT_COLUMNS} == {"mine"}
    assert {row.epoch_ for row in mixture} == {0, 1}
    assert_columns_preserved(mixture)


def test_empty_corpus_returns_empty_mixture(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
