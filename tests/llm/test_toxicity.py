"""Tests for deobfuscation and toxicity scoring. The insults and obfuscations are synthetic."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.kernels import characters, lattice, seams, viterbi
from ledgerloom.llm.kernels.channel import SEAM, SPACING
from ledgerloom.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.builders import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    prose,
    with_colliding_columns,
)

INSULTS = ["idiot", "stupid", "loser", "moron", "worthless"]


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus where one cluster of toxic near-duplicates makes up a third."""
    clean = [prose(seed, 60) for seed in range(320)]
    toxic = [
        f"{INSULTS[n % 5]} {prose(n + 400, 60)} {INSULTS[n // 5 % 5]}"
        for n in range(80)
    ]
    near_dups = [
        f"idiot {replace_random_words(prose(999, 60), seed, 3)} loser"
        for seed in range(200)
    ]
    labels = [(n, int(n >= len(clean))) for n in range(600)] + [
        (None, 1),
        (0, None),
        (599, 0),
    ]
    return train_toxicity_model(
        documents(spark, clean + toxic + near_dups), make_labels(spark, labels)
    )


@pytest.mark.parametrize(
    ("written", "restored"),
    [
        ("1d10t", "idiot"),
        ("$tup!d", "stupid"),
        ("l 0 s e r!", "loser"),
        ("m.o.r.o.n", "moron"),
        ("wooorthlesssss", "worthless"),
        ("st*pid", "stupid"),
        ("IDIOT!!! idiot$$$", "idiot idiot"),
        ("ｉｄ\u200bіоt", "idiot"),
        ("stupid,moron", "stupid moron"),
        ("2024 ... 17", ""),
        ("i  d  i  o  t", "idiot"),
        ("m\to\tr\to\tn", "moron"),
        ("id iot", "idiot"),
        ("idio t", "idiot"),
        ("wor th\n less", "worthless"),
        ("1d 10t", "idiot"),
        ("id 10 t", "idiot"),
        ("stuuu pid lo ser", "stupid loser"),
        ("stupid idiot loser", "stupid idiot loser"),
        pytest.param(f"mor{'o' * 100}n", "moron", id="stretched over a cut"),
    ],
)
def test_deobfuscation_restores_original_words(model, written, restored):
    assert lattice.deobfuscate_texts([written], model.characters) == [restored]


def test_deobfuscation_is_independent_of_offset(model):
    filler = "-=" * 2500
    texts = [
        f"{filler[:offset]}w0r.thleeess{filler[:70]}" for offset in [*range(300), 5000]
    ]
    assert set(lattice.deobfuscate_texts(texts, model.characters)) == {"worthless"}


def min_cost_by_decoding(segment, char_model):
    """Return the minimum cost of each decoding of a segment by enumerating all lattice paths."""
    arcs = lattice.build_lattice([segment], char_model)
    min_costs = {}
    choices = map(range, arcs.first_arcs, arcs.first_arcs + arcs.arc_counts)
    for path in map(list, itertools.product(*choices)):
        text = "".join(map(chr, arcs.outputs[path])).replace(viterbi.EMPTY_OUTPUT, "")
        context = 0
        cost = int(arcs.costs[path].sum())
        for symbol in char_model.symbol_of[characters.code_points(text)].tolist():
            cost += int(char_model.cost(context, symbol))
            context = (
                symbol
                and (context * characters.NUM_SYMBOLS + symbol)
                % characters.NUM_CONTEXTS
            )
        decoding = " ".join(text.split())
        min_costs[decoding] = min(cost, min_costs.get(decoding, cost))
    return min_costs


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text(f"1dot$.{SEAM}{SPACING}", max_size=7), max_size=4),
    st.integers(1, 9),
)
def test_viterbi_finds_min_cost_path_across_gaps_repeats_and_chunks(
    model, segments, chunk_length
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(viterbi, "PIECE_LENGTH", chunk_length)
        decoded = lattice.decode(segments, model.characters)
    assert decoded == lattice.decode(segments, model.characters)
    for segment, decoding in zip(segments, decoded, strict=True):
        costs = min_cost_by_decoding(segment, model.characters)
        assert costs[decoding] == min(costs.values())


def test_splitting_at_unambiguous_boundaries_preserves_decoding(model):
    split_words = [
        f"{word[:i]} {word[i:]}" for word in INSULTS for i in range(1, len(word))
    ]
    texts = [
        f"{prose(n, 12)} {words} {prose(-n, 12)}" for n, words in enumerate(split_words)
    ]
    marked = seams.mark_gaps(texts, model.characters)
    expected = lattice.decode(
        [text.replace(" ", SEAM) for text in marked], model.characters
    )
    assert lattice.deobfuscate_texts(texts, model.characters) == expected
    assert "".join(marked).count(SEAM) < "".join(marked).count(" ") / 4


def test_flags_obfuscated_insults_without_false_positives_from_near_duplicates(
    spark, model
):
    clean = [prose(seed, 60) for seed in range(2000, 2100)]
    obfuscated = [f"{text} 1d10t {text[:30]} S T U P I D" for text in clean[:20]]
    for obfuscate in [
        "  ".join,
        "\t".join,
        lambda w: f"{w[:2]} {w[2:]}",
        lambda w: "-" * 254 + w,
    ]:
        obfuscated.append(
            " ".join(f"{prose(n, 15)} {obfuscate(INSULTS[n])}" for n in range(4))
        )
    rows = score_toxicity(documents(spark, clean + obfuscated), model).collect()
    assert [row.toxicity >= 0.7 for row in rows] == [False] * 100 + [True] * 24


def test_scores_match_when_lexicon_is_too_large_to_broadcast(spark, model, request):
    texts = [None, "", "idiot", *(f"{prose(n, 40)} {'m0rons ' * n}" for n in range(5))]
    docs = documents(
        spark, [*enumerate(texts), (2, "idiot"), (2, "loser"), (None, "stupid")]
    )

    def collect_scores():
        rows = score_toxicity(docs, model).orderBy("doc_id", "text").collect()
        return [row.toxicity for row in rows]

    broadcast_scores = collect_scores()
    request.getfixturevalue("without_broadcasts")
    assert collect_scores() == pytest.approx(broadcast_scores, abs=1e-8)


def test_edge_case_rows(spark, model):
    texts = [None, "", "?!", "same", "same", "字" * 100_000]
    texts += [f"{prose(1, 100_000)} {'idiot ' * 3000}"]
    docs = with_colliding_columns(
        documents(spark, [(None, text) for text in texts]), "toxicity"
    )
    rows = score_toxicity(docs, model).collect()
    scores = [row.toxicity for row in rows]
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[4]
    assert 0 <= min(scores) and max(scores[:-1]) < 0.3 and 0.7 < scores[-1] <= 1
    assert_columns_preserved(rows)
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_empty_training_data_gives_neutral_score(spark):
    empty_model = train_toxicity_model(documents(spark, []), make_labels(spark, []))
    assert (
        score_toxicity(documents(spark, ["any t3xt"]), empty_model).first().toxicity
        == 0.5
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    assert (
        queries.read_training_labels(spark, folder)
        .filter(queries.is_held_out())
        .isEmpty()
    )
    scores = queries.toxicity_scores(spark, folder).filter("held_out")
    labeled_scores = scores.join(queries.read_table(spark, folder, "labels"), "doc_id")
    flag_rates = dict(labeled_scores.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert flag_rates[1] >= 0.9 and flag_rates[0] <= 0.01
