"""Toxicity scoring on deobfuscated text.

A character model trained on the whole corpus deobfuscates the text, a lexicon learned from labelled
documents matches the predictive words, and a logistic regression maps those hits to a probability.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.deobfuscation import deobfuscate_text, train_character_model
from ledgerloom.llm.expressions import text_or_empty
from ledgerloom.llm.kernels.characters import CharacterModel
from ledgerloom.llm.lexicon import (
    CLEAN_LEFT_OUT,
    NEW,
    TOXIC_LEFT_OUT,
    learn_lexicon,
    with_evidence,
)
from ledgerloom.llm.workspace import Workspace, workspace

MAX_TRAINING_ROWS = 30_000

_RIDGE_PENALTY, _NEWTON_STEPS = 0.5, 50
_NUM_FEATURES = 5


class ToxicityModel(NamedTuple):
    characters: CharacterModel
    lexicon: DataFrame
    coefficients: np.ndarray


def _sample_training_texts(
    ws: Workspace, docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled ids by hash and return one text per id."""
    sampled_labels = ws.table(
        labels.filter(F.col("toxic").isNotNull())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    return labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _build_features(evidence: Column) -> list[Column]:
    """Return the intercept, the strongest word's weight, and log1p of hits, hit rate and length."""
    hits, size = evidence["hits"], evidence["size"]
    raw_features = hits, 100 * hits / (size + 50), size / 100
    return [F.lit(1.0), evidence["strongest"], *map(F.log1p, raw_features)]


def _fit_coefficients(train_df: DataFrame, lexicon: DataFrame) -> np.ndarray:
    """Fit an L2-regularized logistic regression on the sample's leave-one-out features."""

    def build_output_columns(evidence: Column) -> dict[str, Column]:
        return {"features": F.array(*_build_features(evidence))}

    clean_df, toxic_df = (
        with_evidence(
            train_df.filter(label_filter),
            F.col("text"),
            lexicon,
            view,
            build_output_columns,
        )
        for label_filter, view in (
            (~F.col("toxic"), CLEAN_LEFT_OUT),
            (F.col("toxic"), TOXIC_LEFT_OUT),
        )
    )
    sample = clean_df.union(toxic_df).drop("text").toArrow().sort_by("doc_id")
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    labels = sample["toxic"].to_numpy()
    coefficients = np.zeros(_NUM_FEATURES)
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (labels - probabilities) - _RIDGE_PENALTY * coefficients
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        coefficients += np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(_NUM_FEATURES), gradient
        )
    return coefficients


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train the character model on all documents and the classifier on a labelled sample.

    `labels` must have `doc_id` and `toxic` columns. At most `max_training_rows` documents are
    sampled, ignoring null labels and ids. Documents with the same id or the same deobfuscated text
    are deduplicated and treated as toxic if any of their labels is toxic. With no labels, every
    score is 0.5.
    """
    char_model = train_character_model(docs)
    with workspace(docs.sparkSession, "toxicity") as ws:
        train_df = ws.table(
            _sample_training_texts(ws, docs, labels, max_training_rows)
            .groupBy(deobfuscate_text(char_model).alias("text"))
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("doc_id", F.xxhash64("text"))
        )
        lexicon = learn_lexicon(ws, train_df)
        return ToxicityModel(char_model, lexicon, _fit_coefficients(train_df, lexicon))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, the probability that a document is toxic given only its deobfuscated text.

    Long texts are not truncated, and null or empty texts score as texts with no lexicon hits.
    Identical texts get the same score regardless of id. There is no shuffle unless the lexicon is
    too large to broadcast. An existing `toxicity` column is overwritten, and empty input produces
    an empty result.
    """
    char_model, lexicon, coefficients = model

    def build_output_columns(evidence: Column) -> dict[str, Column]:
        log_odds = sum(
            x * weight
            for x, weight in zip(_build_features(evidence), coefficients.tolist())
        )
        return {"toxicity": F.round((1 + F.tanh(log_odds / 2)) / 2, 9)}

    return with_evidence(
        docs, deobfuscate_text(char_model), lexicon, NEW, build_output_columns
    )
