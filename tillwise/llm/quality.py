"""Document quality filtering with two heuristic rules and boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillwise.llm.blocks import iter_text_blocks
from tillwise.llm.monotone_trees import Forest, TreeSettings, fit_forest
from tillwise.llm.text_statistics import (
    FEATURES,
    build_feature_matrix,
    compute_text_counts,
)
from tillwise.workspace import prepare_lookup_table

Batches = Iterator[pa.RecordBatch]

_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualitySettings:
    """Heuristic rule thresholds, the minimum passing score and training settings.

    Features in ``harmful`` have a monotonic constraint: increasing one never raises the score, even
    with noisy labels. Training uses at most ``max_training_rows`` labelled documents, sampled by a
    hash of their ids.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = 0.5
    harmful: tuple[str, ...] = (
        "symbol_share",
        "punctuation_share",
        "capital_share",
        "duplicate_line_share",
        "repeated_word_share",
        "stutter_share",
    )
    max_training_rows: int = 40_000
    trees: TreeSettings = TreeSettings()


@dataclass(frozen=True)
class QualityModel:
    """Fitted trees and heuristic rules. Inference takes a single pass with no shuffle."""

    forest: Forest
    settings: QualitySettings

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, five counts, ``base_failed``, ``kept`` and model ``score`` per row.

        Words are delimited by ASCII whitespace. ``n_repeat_words`` counts the words in any 5-gram
        that repeats within the text. ``base_failed`` flags too few words or too many repeated ones,
        so null and empty texts fail. Each row's own text is scored in full, regardless of its
        length or id. Other columns are ignored, and empty input returns no rows.
        """

        def score_batches(batches: Batches) -> Batches:
            for block in iter_text_blocks(batches):
                yield pa.record_batch(
                    {"doc_id": block["doc_id"]} | self._verdicts(block["text"])
                )

        count_fields = ", ".join(f"{name} long" for name in _REPORTED_COUNTS)
        schema = f"doc_id long, {count_fields}, base_failed boolean, kept boolean, score double"
        return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
            score_batches, schema
        )

    def keep(self, documents: DataFrame) -> DataFrame:
        """Filter to the rows that `judge` marks as ``kept``, leaving all columns unchanged."""

        def filter_batches(batches: Batches) -> Batches:
            for block in iter_text_blocks(batches):
                yield block.filter(self._verdicts(block["text"])["kept"])

        return documents.mapInArrow(filter_batches, documents.schema)

    def _verdicts(self, texts: pa.Array) -> dict[str, np.ndarray]:
        counts = compute_text_counts(texts)
        settings = self.settings
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > settings.max_repeat_percent * counts["n_words"]
        )
        fails_rules = (counts["n_words"] < settings.min_words) | is_repetitive
        score = self.forest.probabilities(build_feature_matrix(counts))
        keep_mask = ~fails_rules & (score >= settings.min_score)
        reported_counts = {name: counts[name] for name in _REPORTED_COUNTS}
        return reported_counts | {
            "base_failed": fails_rules,
            "kept": keep_mask,
            "score": score,
        }


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a document quality classifier on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Null labels and labels with no matching document are ignored. Examples are deduplicated by id,
    taking the lower label on conflict. With no examples, only the heuristic rules reject documents.
    """
    if unknown := set(settings.harmful) - set(FEATURES):
        raise ValueError(f"Unknown features: {', '.join(sorted(unknown))}")
    texts = documents.select(col("doc_id").cast("long"), "text")
    sampled_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).cast("double").alias("label"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(settings.max_training_rows)
    )
    schema = ", ".join(
        ["doc_id long", *(f"{name} double" for name in ("label", *FEATURES))]
    )
    with_features = texts.join(
        prepare_lookup_table(sampled_labels), "doc_id"
    ).mapInArrow(_extract_features, schema)
    examples = with_features.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    features = np.column_stack([examples[name].to_numpy() for name in FEATURES])
    monotone_constraints = [-1 if name in settings.harmful else 0 for name in FEATURES]
    forest = fit_forest(
        features, examples["label"].to_numpy(), monotone_constraints, settings.trees
    )
    return QualityModel(forest, settings)


def _extract_features(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        features = dict(
            zip(FEATURES, build_feature_matrix(compute_text_counts(block["text"])).T)
        )
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "label": block["label"]} | features
        )
