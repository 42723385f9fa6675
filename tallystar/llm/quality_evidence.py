"""Logistic regression models that predict a document's quality and toxicity from its text.

The quality model uses surface features, such as all-caps words, symbols and repetition, which
generalize across languages. The toxicity model uses marker words learned from the labels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, make_valid_utf8, sqrt, xxhash64

from tallystar.llm.arrays import offsets_to_segment_ids, sorted_unique
from tallystar.llm.batches import ColumnBatch, map_text_chunks
from tallystar.llm.documents import join_findings, select_texts
from tallystar.llm.words import TokenizedTexts
from tallystar.sources.scratch import materialize, scratch_scope

MAX_MARKER_WORDS = 400

# Minimum number of toxic documents in the sample that must contain a marker word.
_MIN_MARKER_DOCUMENTS = 3

# L1 penalties. The higher marker penalty drops words that merely co-occur with true markers.
_SURFACE_PENALTY = 0.05
_MARKER_PENALTY = 0.5


class LogisticModel(NamedTuple):
    """A fitted logistic regression model and the ``base_rate`` of its training labels."""

    weights: np.ndarray
    intercept: float
    base_rate: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        l1_penalty: float,
        prior: float,
        n_iterations: int = 40,
    ) -> LogisticModel:
        """Fit an L1-regularized model by coordinate descent, ignoring rows with a NaN label.

        One pseudo-observation with label ``prior`` keeps the intercept finite, even without labels.
        """
        features, labels = features[~np.isnan(labels)], labels[~np.isnan(labels)]
        base_rate = (labels.sum() + prior) / (len(labels) + 1)
        weights = np.zeros(features.shape[1])
        intercept = np.log(base_rate / (1 - base_rate))
        sparse_columns = [
            (rows := np.flatnonzero(column), column[rows]) for column in features.T
        ]
        logits = np.full(len(labels), intercept)
        for _ in range(n_iterations):
            for index, (rows, values) in enumerate(sparse_columns):
                probabilities = _sigmoid(logits[rows])
                hessian = (probabilities * (1 - probabilities)) @ values**2 + 1e-3
                unpenalized = (
                    weights[index] + (labels[rows] - probabilities) @ values / hessian
                )
                thresholded = np.sign(unpenalized) * max(
                    abs(unpenalized) - l1_penalty / hessian, 0
                )
                step = np.clip(thresholded - weights[index], -2, 2)
                weights[index] += step
                logits[rows] += step * values
            probabilities = _sigmoid(np.append(logits, intercept))
            residual = labels.sum() + prior - probabilities.sum()
            step = np.clip(residual / (probabilities @ (1 - probabilities)), -1, 1)
            intercept = intercept + step
            logits = logits + step
        return cls(weights, float(intercept), float(base_rate))

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of the positive class for each row."""
        return _sigmoid(features @ self.weights + self.intercept)


class TextClassifier(NamedTuple):
    """The quality and toxicity models, and the ``markers`` used as toxicity features."""

    quality: LogisticModel
    toxicity: LogisticModel
    markers: list[str]

    def judge(self, texts: pa.Array) -> ColumnBatch:
        """Predict ``text_quality`` and ``toxicity`` for non-null texts.

        A text with no words has quality 0.
        """
        words = TokenizedTexts.split(texts)
        return {
            "text_quality": self.quality.chances(_surface_features(words))
            * (words.counts > 0),
            "toxicity": self.toxicity.chances(_marker_features(words, self.markers)),
        }


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_samples: int = 20_000
) -> TextClassifier:
    """Train the classifier on at most ``max_samples`` labelled documents, sampled by hash.

    ``labels`` has ``doc_id`` and the flags ``quality`` and ``toxic``. Null flags are ignored and
    duplicate labels are averaged. If there are no labels, every text is classified as clean.
    """
    mean_labels = labels.groupBy(col("doc_id").cast("bigint").alias("doc_id")).agg(
        *(avg((col(name) > 0).cast("int")).alias(name) for name in ("quality", "toxic"))
    )
    with scratch_scope():
        texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
        matched_labels = mean_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
        sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_samples)
        sample = materialize(
            join_findings(texts, sampled_labels, "inner").filter(r"text RLIKE '\\S'"),
            "sample",
        )
        markers = _select_marker_words(sample.filter("toxic IS NOT NULL"))

        def extract_features(chunk: pa.RecordBatch) -> ColumnBatch:
            words = TokenizedTexts.split(chunk["text"])
            marker_ids = [
                np.flatnonzero(row).astype(np.int32)
                for row in _marker_features(words, markers)
            ]
            label_columns = {
                name: chunk[name] for name in ("doc_id", "quality", "toxic")
            }
            return label_columns | {
                "form": list(_surface_features(words)),
                "marked": marker_ids,
            }

        schema = "doc_id bigint, quality double, toxic double, form array<double>, marked array<int>"
        table = (
            map_text_chunks(sample, extract_features, schema)
            .toArrow()
            .sort_by("doc_id")
        )

    n_surface_features = _surface_features(TokenizedTexts.split(pa.array([""]))).shape[
        1
    ]
    surface_matrix = (
        pc.list_flatten(table["form"]).to_numpy().reshape(-1, n_surface_features)
    )
    marker_matrix = np.zeros((len(table), len(markers)), np.uint8)
    marker_matrix[
        pc.list_parent_indices(table["marked"]), pc.list_flatten(table["marked"])
    ] = 1
    return TextClassifier(
        LogisticModel.fit(
            surface_matrix, table["quality"].to_numpy(), _SURFACE_PENALTY, prior=0.9
        ),
        LogisticModel.fit(
            marker_matrix, table["toxic"].to_numpy(), _MARKER_PENALTY, prior=0.1
        ),
        markers,
    )


def _select_marker_words(sample: DataFrame) -> list[str]:
    """Return the words most overrepresented in toxic documents, most significant first."""

    def count_word_documents(chunk: pa.RecordBatch) -> ColumnBatch:
        words = TokenizedTexts.split(chunk["text"]).fold()
        rows, codes = _distinct_text_word_pairs(words)
        vocab_size = len(words.vocabulary)
        toxic_labels = chunk["toxic"].to_numpy()[rows]
        return {
            "word": words.vocabulary,
            "n": np.bincount(codes, minlength=vocab_size),
            "k": np.bincount(codes, toxic_labels, vocab_size),
        }

    toxic_rate = (
        sample.agg((F.sum("toxic") + 0.5) / (F.count("*") + 1)).first()[0] or 0.5
    )
    counts = map_text_chunks(
        sample, count_word_documents, "word string, n bigint, k double"
    )
    counts = counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    significance = (col("k") - toxic_rate * col("n")) / sqrt("n")
    candidates = counts.filter((col("k") >= _MIN_MARKER_DOCUMENTS) & (significance > 0))
    return [
        row.word
        for row in candidates.orderBy(desc(significance), "word").take(MAX_MARKER_WORDS)
    ]


def _distinct_text_word_pairs(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word code) pairs as two parallel arrays."""
    return np.divmod(
        sorted_unique((offsets_to_segment_ids(words.bounds) << 32) + words.codes),
        1 << 32,
    )


def _marker_features(words: TokenizedTexts, markers: list[str]) -> np.ndarray:
    """Return a binary matrix indicating which marker words occur in each text."""
    words = words.fold()
    vocab_to_marker = pc.index_in(
        words.vocabulary, pa.array(markers, words.vocabulary.type)
    )
    marker_ids = vocab_to_marker.fill_null(-1).to_numpy()[words.codes]
    positions = np.flatnonzero(marker_ids >= 0)
    features = np.zeros((len(words.counts), len(markers)), np.uint8)
    features[
        np.searchsorted(words.bounds, positions, "right") - 1, marker_ids[positions]
    ] = 1
    return features


def _surface_features(words: TokenizedTexts) -> np.ndarray:
    """Compute per-text ratios of anomalous words. All features are near 0 for ordinary prose."""
    vocabulary = words.vocabulary
    n_words = np.maximum(words.counts, 1)
    stripped = pc.utf8_trim(vocabulary, ".,;:?'\"()")
    anomaly_masks = (
        pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(stripped), 1)),
        pc.invert(pc.utf8_is_alnum(stripped)),
        pc.utf8_is_numeric(stripped),
        pc.greater(pc.utf8_length(vocabulary), 25),
    )
    anomaly_counts = [
        words.totals(mask.to_numpy(zero_copy_only=False)[words.codes])
        for mask in anomaly_masks
    ]
    repeats_previous = (
        np.diff((offsets_to_segment_ids(words.bounds) << 32) + words.codes, prepend=-1)
        == 0
    )
    n_distinct = np.bincount(
        _distinct_text_word_pairs(words)[0], minlength=len(n_words)
    )
    short_word_ratio = (
        words.totals((pc.utf8_length(stripped).to_numpy() <= 3)[words.codes]) / n_words
    )
    return np.column_stack(
        [
            *(
                count / n_words
                for count in (*anomaly_counts, words.totals(repeats_previous))
            ),
            1 - np.log1p(n_distinct) / np.log1p(n_words),
            np.maximum(1 - 5 * short_word_ratio, 0),
            1 / n_words,
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
