"""Document quality classifier using supervised subword embeddings (Joulin et al., "Bag of Tricks", 2016).

A document is represented by the mean embedding of its hashed word and character n-grams, with each
n-gram type weighted equally. A softmax layer maps that vector to class probabilities.

Spark takes a bounded sample of the labelled rows, a single task fits the model with stochastic gradient
descent in NumPy, and Spark scores the whole corpus without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.batches import slice_batches, sliced_udf
from reelwise.llm.corpus import text_bytes
from reelwise.llm.subwords import Subwords
from reelwise.operators.joins import semi_join

THRESHOLD = 0.5

# Skip the gradient update when the prediction error is this small, as it would barely change the weights.
_NEGLIGIBLE_ERROR = 1e-3

# A document's label, distinct hash buckets and normalised n-gram frequency per bucket.
_Example = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Up to `sample_rows` labelled documents are sampled by hashing their ids. Sampling stops early
    once the total text size reaches `sample_bytes`, without truncating the last document.
    """

    sample_rows: int = 5_000
    sample_bytes: int = 32 * 2**20
    dimensions: int = 16
    epochs: int = 8
    learning_rate: float = 1.0
    seed: int = 0
    subwords: Subwords = Subwords()


@dataclass(frozen=True)
class QualityModel:
    """Trained classifier with one `embeddings` row per hash bucket and one `output` row per label (0 and 1)."""

    subwords: Subwords
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, text_column: str = "text") -> Column:
        """Return the probability of label 1, based only on the full text. Nulls are treated as empty strings."""
        # Averaging commutes with the output layer, so executors need only one scalar per bucket.
        subwords = self.subwords
        log_odds = self.embeddings @ (self.output[1] - self.output[0])

        def score_batch(texts: pa.Array) -> pa.Array:
            total = np.zeros(len(texts))
            for buckets, offsets in subwords.of(texts):
                total += np.add.reduceat(
                    log_odds[buckets].astype(np.float64), offsets[:-1]
                ) / np.diff(offsets)
            return pa.array(np.exp(-np.logaddexp(0, -total / subwords.kinds)))

        return sliced_udf(score_batch, "double")(text_column)


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, a deterministic third reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on documents with `labels` (`doc_id`, `quality`). Training is deterministic.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored, as are all
    other columns. Rows are deduplicated, and a document with both labels gives one example per label.
    With no training examples, every text scores 0.5.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "weights": [
                    _run_sgd(
                        _build_examples(batches, config.subwords), config
                    ).tobytes()
                ]
            }
        )

    sample = _sample_training_docs(docs, labels, config).select("turn", "label", "text")
    model_rows = sample.coalesce(1).mapInArrow(fit, "weights binary").collect()
    weights = (
        np.frombuffer(model_rows[0].weights, np.float32)
        if model_rows
        else _run_sgd([], config)
    )
    return QualityModel(
        config.subwords, *np.split(weights.reshape(-1, config.dimensions), [-2])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `score` for every row. Identical texts get the same score; empty input gives empty output."""
    return docs.withColumn("score", model.score())


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least `threshold`, preserving all columns and duplicates."""
    return docs.filter(model.score() >= threshold)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample rows with `label`, `text` and row number `turn`. Sampling by id avoids shuffling unsampled texts."""
    sort_keys = F.xxhash64(F.lit(config.seed), F.col("doc_id").cast("bigint")), "label"
    valid = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").alias("label"))
        .distinct()
    )
    sampled_labels = (
        semi_join(valid, docs, "doc_id").orderBy(*sort_keys).limit(config.sample_rows)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )

    window = Window.orderBy(*sort_keys, F.xxhash64("text"))
    size = F.length(text_bytes())
    sample = sample.withColumns(
        {"turn": F.row_number().over(window), "before": F.sum(size).over(window) - size}
    )
    return sample.filter(
        (F.col("turn") <= config.sample_rows) & (F.col("before") < config.sample_bytes)
    )


def _build_examples(
    batches: Iterator[pa.RecordBatch], subwords: Subwords
) -> list[_Example]:
    examples = {}
    for docs in slice_batches(batches):
        by_kind = [
            np.split(buckets, offsets[1:-1])
            for buckets, offsets in subwords.of(docs["text"])
        ]
        for row_num, label, *ngrams in zip(
            docs["turn"].to_pylist(), docs["label"].to_pylist(), *by_kind, strict=True
        ):
            buckets, inverse = np.unique(np.concatenate(ngrams), return_inverse=True)
            ngram_counts = np.array(list(map(len, ngrams)))
            freqs = np.bincount(
                inverse, np.repeat(1 / (ngram_counts * subwords.kinds), ngram_counts)
            )
            examples[row_num] = (
                label,
                buckets.astype(np.int32),
                freqs.astype(np.float32),
            )
    return [examples[row_num] for row_num in sorted(examples)]


def _run_sgd(examples: list[_Example], config: TrainingConfig) -> np.ndarray:
    """Train with SGD and return the embedding matrix stacked on top of the output layer weights."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros(
        (2**config.subwords.bucket_bits, config.dimensions), np.float32
    )
    output = rng.normal(0, config.dimensions**-0.5, (2, config.dimensions)).astype(
        np.float32
    )

    indices = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(config.epochs)]
    )
    for idx, lr in zip(
        indices,
        np.linspace(
            config.learning_rate, 0, len(indices), endpoint=False, dtype=np.float32
        ),
    ):
        label, buckets, freqs = examples[idx]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = freqs @ vectors
        logits = output @ doc_vector
        error = (np.arange(2) == label) - np.exp(logits - np.logaddexp(*logits))
        if error[label] > _NEGLIGIBLE_ERROR:
            # Divide by the squared norm of `freqs` so the document vector's step size is independent of text length.
            embeddings[buckets] = vectors + np.outer(
                freqs * (lr / (freqs @ freqs)), error @ output
            )
            output += np.outer(error, doc_vector) * (lr / (1 + doc_vector @ doc_vector))
    return np.vstack([embeddings, output])
