"""A toxicity classifier that applies a linear softmax layer to averaged subword embeddings.

Each word is represented by itself and its character n-grams, so an unseen misspelling still shares
most embeddings with the known word (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2017). The embeddings and softmax layer are trained jointly in NumPy on a bounded
sample. The model has a fixed maximum size and is shipped with tasks, so scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gapwatch.llm.batches import make_scalar_udf
from gapwatch.llm.corpus import sample_labelled_texts, utf8
from gapwatch.llm.words import pieces, shingle_hashes

THRESHOLD = 0.5
_SHORTEST, _LONGEST = 3, 6
_BUCKET_BITS = 22
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# A text is a near-duplicate if this fraction of its bottom-k shingle sketch has already been seen.
_SHINGLE_WORDS = 5
_SKETCH_HASHES = 20
_COPIED_SHARE = 0.8
# Every non-alphanumeric ASCII byte is a separator; a single space marks each word boundary.
_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The first two fields cap the sample size, the next two the model size."""

    max_documents: int = 10_000
    max_bytes: int = 48 << 20
    max_subwords: int = 20_000
    dimensions: int = 16
    min_evidence: float = 8.0
    min_log_odds: float = 1.0
    steps: int = 200
    learning_rate: float = 0.05
    weight_decay: float = 0.003
    seed: int = 0


def subword_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield arrays of hash buckets for a text's lower-cased words and their character n-grams."""
    for chunk in pieces(text):
        words = (
            chunk.decode(errors="replace")
            .lower()
            .encode()
            .translate(_SEPARATORS_TO_SPACES)
            .split()
        )
        padded = (b" %b " % b" ".join(words)).decode().encode("utf-32-le")
        code_points = np.frombuffer(padded, "<u4").astype(np.uint64)
        in_word = code_points != 0x20
        hashes = (
            code_points[:-1] * _HASH_MULTIPLIER + code_points[1:]
        ) * _HASH_MULTIPLIER
        valid_ngram = np.ones(len(hashes), bool)
        subword_hashes = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)]
        for length in range(_SHORTEST, _LONGEST + 1):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
            valid_ngram = valid_ngram[:-1] & in_word[length - 2 : -1]
            subword_hashes.append(hashes[valid_ngram])
        yield (np.concatenate(subword_hashes) >> (64 - _BUCKET_BITS)).astype(np.int32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class _Vocabulary:
    """Buckets that have an embedding. Out-of-vocabulary buckets are averaged in as zero vectors."""

    buckets: np.ndarray

    def bag(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's embedding indices and their frequencies relative to all its subwords."""
        indices, num_subwords = [np.empty(0, np.int32)], 0
        for buckets in subword_buckets(text):
            chunk_indices = self._row_of_bucket[buckets]
            indices.append(chunk_indices[chunk_indices >= 0])
            num_subwords += len(buckets)
        unique_indices, counts = np.unique(np.concatenate(indices), return_counts=True)
        return unique_indices, counts / max(num_subwords, 1)

    @cached_property
    def _row_of_bucket(self) -> np.ndarray:
        indices = np.full(1 << _BUCKET_BITS, -1, np.int32)
        indices[self.buckets] = np.arange(len(self.buckets))
        return indices


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for selected subword buckets and a softmax layer applied to their average."""

    buckets: np.ndarray
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    @classmethod
    def from_table(cls, table: DataFrame) -> ToxicityModel:
        """Load a model from a DataFrame produced by ``to_table``."""
        row = table.first()
        embeddings = np.reshape(row.vectors, (len(row.buckets), len(row.layer)))
        return cls(
            np.array(row.buckets, int),
            embeddings,
            np.array(row.layer),
            np.array(row.bias),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame for storage and reuse on other corpora."""
        vector_type = pa.list_(pa.float64())
        columns = {
            "buckets": pa.array([self.buckets], pa.list_(pa.int64())),
            "vectors": pa.array([list(self.vectors)], pa.list_(vector_type)),
            "layer": pa.array([list(self.layer)], pa.list_(vector_type)),
            "bias": pa.array([self.bias], vector_type),
        }
        return spark.createDataFrame(pa.table(columns))

    def probability(self, text: bytes) -> float:
        """Return the probability that a text is toxic."""
        indices, frequencies = self._vocabulary.bag(text)
        return float(
            _softmax(frequencies @ self.vectors[indices] @ self.layer + self.bias)[1]
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with each full text's toxicity probability, treating null as empty."""
        return make_scalar_udf(self.probability, "double")(utf8(text))

    @cached_property
    def _vocabulary(self) -> _Vocabulary:
        return _Vocabulary(self.buckets)


def _near_dedup_mask(texts: Sequence[bytes], labels: np.ndarray) -> np.ndarray:
    """Return a mask of texts that are not near-duplicates of earlier texts with the same label.

    Otherwise, every subword of a heavily duplicated text would appear to predict its label.
    """
    seen_by_label, keep_mask = (set(), set()), []
    for text, label in zip(texts, labels):
        hashes = np.concatenate(
            [np.empty(0, np.uint64), *shingle_hashes(text, _SHINGLE_WORDS)]
        )
        sketch = set(np.unique(hashes)[:_SKETCH_HASHES].tolist())
        keep_mask.append(
            not sketch
            or len(sketch & seen_by_label[label]) < _COPIED_SHARE * len(sketch)
        )
        seen_by_label[label].update(sketch)
    return np.array(keep_mask)


def _select_informative_buckets(
    texts: Sequence[bytes], labels: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most associated with the label and their absolute log odds ratios.

    A few insults can make a long text toxic. Without this likelihood-ratio feature selection,
    noise from the remaining subwords would dominate the average.
    """
    doc_counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for text, label in zip(texts, labels):
        doc_counts[label][
            np.concatenate([np.empty(0, np.int32), *subword_buckets(text)])
        ] += 1
    buckets = np.flatnonzero(doc_counts.sum(axis=0) > 1)
    class_prior = (doc_counts.sum(axis=1, keepdims=True) + 1) / (doc_counts.sum() + 2)
    observed = doc_counts[:, buckets] + class_prior
    log_ratio = np.log(observed / (class_prior * observed.sum(axis=0)))
    g_statistic = 2 * (observed * log_ratio).sum(axis=0)
    log_odds = np.abs(log_ratio[1] - log_ratio[0])
    candidates = np.flatnonzero(
        (g_statistic >= config.min_evidence) & (log_odds >= config.min_log_odds)
    )
    selected = candidates[
        np.argsort(-g_statistic[candidates], kind="stable")[: config.max_subwords]
    ]
    return buckets[selected], log_odds[selected]


def _scatter_add_rows(
    indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum the rows of ``values`` that share an output index."""
    return np.stack(
        [np.bincount(indices, column, num_rows) for column in values.T], axis=1
    )


def _fit_with_adam(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    vocab_size: int,
    config: TrainingConfig,
) -> list[np.ndarray]:
    """Fit the embeddings, output weights and bias using full-batch Adam on cross-entropy loss."""
    doc_indices = np.repeat(np.arange(len(bags)), [len(indices) for indices, _ in bags])
    indices, frequencies = map(np.concatenate, zip(*bags))
    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.01, (vocab_size, config.dimensions))
    weights = rng.normal(0, 0.1, (config.dimensions, 2))
    bias = np.zeros(2)
    parameters = [embeddings, weights, bias]
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, config.steps + 1):
        # Averaging is linear, so the embeddings can be projected first, which is cheaper.
        logits = (
            _scatter_add_rows(
                doc_indices,
                frequencies[:, None] * (embeddings @ weights)[indices],
                len(bags),
            )
            + bias
        )
        errors = _softmax(logits) - np.eye(2)[labels]
        projected_grad = _scatter_add_rows(
            indices, frequencies[:, None] * errors[doc_indices], vocab_size
        )
        gradients = [
            projected_grad @ weights.T + config.weight_decay * embeddings,
            embeddings.T @ projected_grad + config.weight_decay * weights,
            errors.sum(axis=0),
        ]
        step_size = config.learning_rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return parameters


def fit(
    texts: Sequence[bytes],
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on texts labelled 0 or 1, removing near-duplicates within each class.

    The empty text is always included as a non-toxic example.
    """
    texts = [*texts, b""]
    labels = np.append(labels, 0).astype(int)
    keep_mask = _near_dedup_mask(texts, labels)
    texts = list(compress(texts, keep_mask))
    labels = labels[keep_mask]
    buckets, log_odds = _select_informative_buckets(texts, labels, config)
    # Scale features by squared log odds so weight decay penalises informative ones less.
    scales = log_odds**2
    bags = map(_Vocabulary(buckets).bag, texts)
    scaled_bags = [
        (indices, frequencies * scales[indices]) for indices, frequencies in bags
    ]
    embeddings, weights, bias = _fit_with_adam(
        scaled_bags, labels, len(buckets), config
    )
    return ToxicityModel(buckets, embeddings * scales[:, None], weights, bias)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a bounded sample of documents with a 0/1 ``toxic`` label in ``labels``.

    Null labels and IDs are ignored, conflicting labels resolve to toxic, and duplicate rows and
    texts count once. With no toxic examples, the model classifies every text as non-toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sample = sample_labelled_texts(
        docs, doc_labels.dropna(), config.max_documents, config.max_bytes
    )
    table = (
        sample.select("draw", utf8().alias("text"), "toxic").toArrow().sort_by("draw")
    )
    return fit(table["text"].to_pylist(), table["toxic"].to_numpy(), config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if toxic, else 0).

    The score depends only on the full, untruncated text, so duplicate rows, null IDs and other
    columns have no effect. Null and empty texts score the same as a text with no known subwords.
    The threshold is inclusive. Empty input produces empty output.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` classifies as toxic, preserving all columns."""
    return docs.filter(model.score() < threshold)
