"""Learn a lexicon of toxic terms from labeled documents and match it against restored text.

Labels are per document, not per word. The lexicon holds the words and stems that occur almost
exclusively in toxic documents. Each toxic document votes only for its few most discriminative
words. Otherwise a large cluster of toxic near-duplicates would mark all of its words as toxic.

A lexicon is a table of `term` and `weights`, the probabilities that the term is toxic. The first
weight is for unseen documents. The other two are leave-one-out estimates that exclude one clean and
one toxic document respectively, so a training document can be scored without label leakage.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_texts,
)
from ledgerloom.llm.expressions import split_words
from ledgerloom.llm.kernels.batches import byte_lengths, chunk_slices, release_memory
from ledgerloom.llm.workspace import Workspace
from ledgerloom.operators.skew import broadcast_if_small, fits_broadcast
from ledgerloom.sources.scratch import materialize

STEM_LENGTHS = (4, 5)
NEW, CLEAN_LEFT_OUT, TOXIC_LEFT_OUT = range(3)

# Priors: how often a toxic term's documents are toxic, and the fraction of terms that are toxic.
_TOXIC_TERM_PRECISION = 0.9
_TOXIC_TERM_SHARE = 0.002
# A document votes for `_WITNESSES` words, plus one for every `_WORDS_PER_WITNESS` words it contains.
_WITNESSES, _WORDS_PER_WITNESS = 2, 60
_CHUNK_BYTES = 2**19
_EVIDENCE_FIELDS = ("strongest", "hits", "size")


def _word_terms(word: Column) -> Column:
    return F.array(
        word, *(F.concat(F.left(word, F.lit(n)), F.lit("-")) for n in STEM_LENGTHS)
    )


def _toxic_probability(
    toxic_count: Column, clean_count: Column, base_rate: float
) -> Column:
    """Return the posterior probability that a term is toxic, given its document counts per label."""
    precision = base_rate + (1 - base_rate) * _TOXIC_TERM_PRECISION
    toxic_log_ratio, clean_log_ratio = np.log(
        [precision / base_rate, 1 - _TOXIC_TERM_PRECISION]
    ).tolist()
    log_odds = (
        toxic_count * toxic_log_ratio
        + clean_count * clean_log_ratio
        + F.log(F.lit(_TOXIC_TERM_SHARE))
    )
    return 1 / (1 + F.exp(-log_odds))


def learn_lexicon(work: Workspace, training: DataFrame) -> DataFrame:
    """Learn a lexicon from restored texts, each with a unique `doc_id` and a `toxic` label."""
    word, toxic, clean, votes, purity = map(
        F.col, ("word", "toxic", "clean", "votes", "purity")
    )
    base_rate = training.agg((F.count_if(toxic) + 1) / (F.count("*") + 2)).first()[0]
    documents = training.select(
        "doc_id", "toxic", split_words(F.col("text"), " ").alias("words")
    )
    doc_terms = F.array_distinct(
        F.flatten(F.transform(F.array_distinct("words"), _word_terms))
    )
    candidates = work.table(
        documents.select("toxic", F.explode(doc_terms).alias("term"))
        .groupBy("term")
        .agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean"))
        .filter(toxic > 0)
        .select("term", "clean", (toxic / (toxic + clean + 2)).alias("purity"))
    )
    purity_window = Window.partitionBy("doc_id").orderBy(purity.desc(), word)
    view_counts = [
        (votes, clean),
        (votes, F.greatest(clean - 1, F.lit(0))),
        (votes - 1, clean),
    ]
    return materialize(
        documents.filter(toxic)
        .select("doc_id", F.size("words"), F.explode(F.array_distinct("words")))
        .toDF("doc_id", "size", "word")
        .withColumn("term", F.explode(_word_terms(word)))
        .join(broadcast_if_small(candidates, 40 + F.octet_length("term")), "term")
        .withColumn("purest", F.max(purity).over(Window.partitionBy("doc_id", word)))
        .filter(purity == F.col("purest"))
        .withColumn("rank", F.dense_rank().over(purity_window))
        .filter(F.col("rank") <= _WITNESSES + F.col("size") / _WORDS_PER_WITNESS)
        .groupBy("term", "clean")
        .agg(F.count_distinct("doc_id").alias("votes"))
        .select(
            "term",
            F.array(
                *(_toxic_probability(*counts, base_rate) for counts in view_counts)
            ).alias("weights"),
        )
    )


def _evidence_via_broadcast(restored: Column, lexicon: DataFrame) -> Column:
    """Compute the evidence for each text, using a lexicon that is small enough to broadcast."""
    broadcast_lexicon = lexicon.sparkSession.sparkContext.broadcast(lexicon.toArrow())

    @F.arrow_udf(", ".join(f"{name} double" for name in _EVIDENCE_FIELDS))
    def compute_evidence(texts: pa.Array) -> pa.Array:
        vocab = broadcast_lexicon.value["term"]
        weights = np.append(broadcast_lexicon.value["weight"].to_numpy(), 0)
        results = np.empty((len(_EVIDENCE_FIELDS), len(texts)))
        for chunk in chunk_slices(byte_lengths(texts), _CHUNK_BYTES):
            tokenized = pc.split_pattern(texts[chunk], " ")
            words, offsets = (
                tokenized.flatten().dictionary_encode(),
                tokenized.offsets.to_numpy(),
            )
            distinct_words = words.dictionary.cast(pa.string())
            stems = (
                pc.utf8_slice_codeunits(distinct_words, 0, length)
                for length in STEM_LENGTHS
            )
            terms = [
                distinct_words,
                *(pc.binary_join_element_wise(stem, "-", "") for stem in stems),
            ]
            term_indices = [
                pc.index_in(term, vocab).fill_null(-1).to_numpy() for term in terms
            ]
            word_weights = weights[np.array(term_indices)].max(axis=0)[
                words.indices.to_numpy()
            ]
            aggregates = (
                ufunc.reduceat(word_weights, offsets[:-1])
                for ufunc in (np.maximum, np.add)
            )
            results[:, chunk] = *aggregates, np.diff(offsets)
        release_memory()
        return pa.StructArray.from_arrays(list(results), list(_EVIDENCE_FIELDS))

    return compute_evidence(restored)


def _evidence_via_join(
    docs: DataFrame, restored: Column, lexicon: DataFrame
) -> DataFrame:
    """Compute the evidence for each document with a join, which supports a lexicon of any size."""
    weight = F.coalesce("weight", F.lit(0.0))
    count = F.col("count")
    return (
        select_keyed_texts(docs)
        .distinct()
        .select(*DOCUMENT_KEY, F.explode(F.split(restored, " ")).alias("word"))
        .groupBy(*DOCUMENT_KEY, "word")
        .count()
        .withColumn("term", F.explode(_word_terms(F.col("word"))))
        .join(lexicon, "term", "left")
        .groupBy(*DOCUMENT_KEY, "word", "count")
        .agg(F.max(weight).alias("weight"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.max(weight), F.sum(weight * count), F.sum(count))
        .toDF(*DOCUMENT_KEY, *_EVIDENCE_FIELDS)
    )


def with_evidence(
    docs: DataFrame,
    restored: Column,
    lexicon: DataFrame,
    weight_index: int,
    build_outputs: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add the columns that `build_outputs` derives from the lexicon evidence in `restored`.

    `restored` is an expression over `text`. The evidence is a struct of `strongest` (maximum word
    weight), `hits` (sum of word weights) and `size` (word count). `weight_index` selects one of the
    lexicon's weights. Falls back to a join if the lexicon is too large to broadcast.
    """
    lexicon = lexicon.select("term", F.col("weights")[weight_index].alias("weight"))
    if fits_broadcast(lexicon, 16 + F.octet_length("term")):
        return docs.withColumns(
            build_outputs(_evidence_via_broadcast(restored, lexicon))
        )
    return join_document_results(
        docs, _evidence_via_join(docs, restored, lexicon), build_outputs
    )
