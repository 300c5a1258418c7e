"""Tests for quality signals and their risk-controlled cutoffs."""

from math import comb

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.cutoffs import ALL_RULES, binomial_tails, select_cutoff_steps
from ledgerloom.llm.quality import DEFAULT_LIMITS, calibrate_cutoffs, evaluate_quality
from tests.llm import brute_force
from tests.llm.builders import assert_columns_preserved, prose, with_colliding_columns

SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
PLAIN_TEXT = " ".join(f"w{number}" for number in range(100))


def make_input_dfs(spark, rows, labels):
    return (
        spark.createDataFrame(rows, "doc_id bigint, lang string, text string"),
        spark.createDataFrame(labels, "doc_id bigint, quality int"),
    )


def binomial_cdf(successes, trials, rate=0.05):
    return sum(
        comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(successes + 1)
    )


def test_binomial_tails_are_exact_even_for_many_trials(spark):
    strata_df = spark.createDataFrame(
        [("few", 300), ("many", 10**6)], "key string, n_good bigint"
    )
    p_values = {
        (r.n_good, r.n_rejected): r.p_value
        for r in binomial_tails(strata_df, 0.05).collect()
    }
    assert [p_values[300, k] for k in range(16)] == pytest.approx(
        [binomial_cdf(k, 300) for k in range(16)]
    )
    assert p_values[10**6, 50_000] == pytest.approx(0.5012, abs=1e-4)


def test_calibration_tightens_or_loosens_cutoffs_per_stratum(spark):
    # Good prose has no symbols, good code has up to four per word, and two strata have few labels.
    rows = [(n, "code", PLAIN_TEXT + "#" * n) for n in range(400)]
    rows += [(n, None, PLAIN_TEXT) for n in range(400, 500)]
    rows += [(n, "rare", PLAIN_TEXT) for n in range(500, 560)]
    rows += [(n, "prose", PLAIN_TEXT) for n in range(1000, 2000)]
    labels = [(row[0], 1) for row in rows] + [
        (0, 1),
        (None, 1),
        (600, 0),
        (600, 1),
        (601, None),
    ]
    rows += [(n, "prose", PLAIN_TEXT + "#" * 19) for n in range(2000, 3000)]
    labels += [(n, 0) for n in range(2000, 3000)]
    rows += [rows[399]] * 200 + [
        (600, None, PLAIN_TEXT + "#" * 21),
        (601, None, PLAIN_TEXT + "#" * 20),
    ]
    rows += [(602, "rare", PLAIN_TEXT + "#" * 900), (603, "prose", PLAIN_TEXT + "#")]
    docs_df, labels = make_input_dfs(spark, rows, labels)

    cutoffs = {
        (row.stratum, row.rule): row
        for row in calibrate_cutoffs(docs_df, labels).collect()
    }
    # Sixty labels suffice for a single stratum, but not once the significance level is split across four.
    assert binomial_cdf(0, 60) < 0.05 and {stratum for stratum, _ in cutoffs} == {
        "code",
        "prose",
        None,
    }
    changed = {
        key for key, row in cutoffs.items() if row.cutoff != DEFAULT_LIMITS[row.rule]
    }
    # The symbols in bad prose also increase its mean word length.
    tightened = {("prose", "symbols_per_word"), ("prose", "mean_word_length")}
    assert changed == {("code", "symbols_per_word"), *tightened}
    code_row = cutoffs["code", "symbols_per_word"]
    assert code_row.n_good == 400 and binomial_cdf(
        code_row.blocks - 1, 400
    ) <= 0.05 / 4 < binomial_cdf(code_row.blocks, 400)
    assert (
        code_row.cutoff / 2 ** (1 / 16)
        < (400 - code_row.blocks // 5) / 100
        <= code_row.cutoff
    )

    results = {row.doc_id: row for row in evaluate_quality(docs_df, labels).collect()}
    assert [results[n].kept for n in range(1000, 3000)] == [True] * 1000 + [
        False
    ] * 1000
    failed_rules = [results[n].failed_rules for n in range(600, 604)]
    assert failed_rules == [["symbols_per_word"], [], [], []]


@pytest.mark.parametrize(
    "n_good", [40, 300], ids=["one step for all rules", "a step per rule"]
)
def test_risk_bound_holds_across_random_holdouts(spark, n_good):
    """Good documents are uniform over the cutoff grid, and many bad ones push each rule to its floor."""
    rng = np.random.default_rng(1)
    rules = ["a", "b", "c"]
    n_steps = 200
    rows = []
    for holdout in range(300):
        steps = rng.integers(0, n_steps, (len(rules), n_good))
        for rule, rule_steps in zip([*rules, ALL_RULES], [*steps, steps.max(axis=0)]):
            counts = enumerate(
                np.bincount(rule_steps, minlength=n_steps).tolist(), 1 - n_steps
            )
            rows += [
                (holdout, rule, step, good_count, 1000) for step, good_count in counts
            ]
    table = pa.table(list(zip(*rows)), names=["key", "rule", "step", "good", "bad"])
    pass_rates = np.ones(300)
    for row in select_cutoff_steps(
        spark.createDataFrame(table), len(rules), 0.1, 0.1
    ).collect():
        assert row.step == row.floor
        pass_rates[row.key] *= 1 + row.step / n_steps
    assert np.mean(1 - pass_rates > 0.1) <= 0.1 and np.mean(1 - pass_rates) > 0.03


def test_handles_edge_case_rows_without_labels(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a a a a",
        "a b c a b c d\n\n\nx\nx\r\nx",
        "😀\xa0é\x0b<|>\x1c",
    ]
    texts += [
        PLAIN_TEXT,
        PLAIN_TEXT,
        f"{PLAIN_TEXT} {PLAIN_TEXT}",
        prose(1, 100_000, 50),
    ]
    docs_df, labels_df = make_input_dfs(
        spark, [(None, None, text) for text in texts], []
    )
    rows = evaluate_quality(
        with_colliding_columns(docs_df, "kept", "n_words"), labels_df
    ).collect()
    assert [tuple(row[name] for name in SIGNAL_COLUMNS) for row in rows] == [
        brute_force.compute_quality_signals(text) for text in texts
    ]
    assert all(row.kept != row.base_failed and row.cutoffs is None for row in rows)
    assert_columns_preserved(rows)
    assert evaluate_quality(docs_df.limit(0), labels_df).collect() == []


def test_query_signals_and_pass_rates_on_sample_corpus(spark, corpus, column_of):
    texts = column_of("documents", "text")
    labels = column_of("labels", "quality")
    result_df = queries.quality_verdicts(spark, corpus)
    rows = result_df.withColumn("new", queries.is_held_out()).collect()
    actual = {row.doc_id: tuple(row[name] for name in SIGNAL_COLUMNS) for row in rows}
    assert actual == {
        doc_id: brute_force.compute_quality_signals(text)
        for doc_id, text in texts.items()
    }
    calibrated = [
        row for row in rows if row.new and row.cutoffs and not row.base_failed
    ]
    good_passed, bad_passed = (
        [row.kept for row in calibrated if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert (
        sum(good_passed) >= 0.95 * len(good_passed)
        and sum(bad_passed) <= 0.2 * len(bad_passed)
        and bad_passed
    )
