"""A toxicity classifier: FTRL-proximal logistic regression over hashed n-grams and skip-grams.

The features are unigrams, stems, bigrams, and skip-grams with a gap of one or two words. The model
is trained in a single task on a bounded sample. L1 regularization leaves nearly all weights at
exactly zero, so only the nonzero weights are broadcast, and scoring is a single pass over the full
texts without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesift.llm.frames import sample_per_class
from tradesift.llm.kernels.arrays import counts_to_run_ids, hash_uint64
from tradesift.llm.kernels.ftrl import Ftrl, sigmoid
from tradesift.llm.kernels.words import (
    Alphabet,
    TokenizedWords,
    split_words,
    unicode_alphabet,
)
from tradesift.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    iter_text_chunks,
)
from tradesift.sources.scratch import stage_as_parquet

DEFAULT_LEARNER = Ftrl(alpha=4.0, beta=1.0, l1=4.0)

# Single-word features have even indices and word pairs have odd ones. The intercept comes last.
_FEATURE_BITS = 22
_INTERCEPT_INDEX = 2**_FEATURE_BITS

_STEM_LENGTHS = (4, 6)
_MAX_SKIPPED_WORDS = 2

# A feature's value is the square root of its frequency per 100 words, smoothed for short texts.
# Word pairs are numerous and mostly unique, so they are downweighted to avoid overfitting.
_EXTRA_WORDS = 20
_PAIR_SCALE = 0.3

# Small samples are trained for more epochs, aiming for this many update steps.
_MIN_STEPS = 16_000
_MIN_EPOCHS = 2
_MAX_EPOCHS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: ascending feature indices, their nonzero weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_per_class: int = 4000,
        max_bytes: int = 2**25,
        learner: Ftrl = DEFAULT_LEARNER,
    ) -> "ToxicityModel":
        """Train on the documents' ``text`` and the binary ``toxic`` column of ``labels``.

        The sample is capped at ``max_per_class`` documents per class and ``max_bytes`` in total;
        texts are never truncated. ``doc_id`` is only a join and sampling key. Null labels are
        ignored, and a document with conflicting labels is treated as toxic. With no labels, every
        text scores 0.5.
        """
        doc_labels = stage_as_parquet(
            labels.select("doc_id", (F.col("toxic").cast("int") > 0).alias("toxic"))
            .join(documents.select("doc_id"), "doc_id", "semi")
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        sampled_labels, _ = sample_per_class(
            doc_labels, "toxic", "doc_id", max_per_class, 2
        )
        sample = (
            documents.select("doc_id", F.col("text").cast("binary"))
            .join(F.broadcast(sampled_labels), "doc_id")
            .repartition(1)
            .sortWithinPartitions(F.hash("doc_id"), "doc_id", "text")
        )
        alphabet = unicode_alphabet()

        def train(batches: Batches) -> Iterator[Columns]:
            examples = list(_iter_examples(batches, alphabet, max_bytes))
            weights = learner.fit(
                _iter_shuffled_examples(examples), _INTERCEPT_INDEX + 1
            )
            yield {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}

        coefficients = map_batches(
            sample, train, "feature int, weight double"
        ).toArrow()
        features, weights = (
            column.to_numpy() for column in coefficients.sort_by("feature").columns
        )
        n_features = np.searchsorted(features, _INTERCEPT_INDEX)
        return cls(
            features[:n_features],
            weights[:n_features],
            float(weights[n_features:].sum()),
        )

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that the full ``text`` is toxic.

        Null texts and texts with no words are scored using only the intercept.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.features, self.weights)
        )
        alphabet = unicode_alphabet()
        intercept = self.intercept

        def toxicity(texts: list[bytes]) -> np.ndarray:
            active_features, weights = broadcast_model.value
            feature_mask = np.zeros(_INTERCEPT_INDEX, bool)
            feature_mask[active_features] = True
            text_ids, features, values = _vectorize(
                split_words(texts, alphabet), feature_mask
            )
            terms = weights[np.searchsorted(active_features, features)] * values
            return sigmoid(intercept + np.bincount(text_ids, terms, len(texts)))

        return documents.withColumn(output_col, map_texts("text", toxicity, "double"))


def _iter_examples(
    batches: Batches, alphabet: Alphabet, max_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield (features, values, label) for each text that fits in the remaining byte budget."""
    for batch in batches:
        for row_slice, chunk in iter_text_chunks(batch["text"]):
            texts, labels = [], []
            for text, label in zip(chunk, batch["toxic"][row_slice].to_pylist()):
                if len(text) < max_bytes:
                    max_bytes -= len(text) + 1
                    texts.append(text)
                    labels.append(int(label))
            text_ids, features, values = _vectorize(split_words(texts, alphabet))
            boundaries = np.searchsorted(text_ids, np.arange(1, len(texts)))
            downcast_arrays = features.astype(np.int32), values.astype(np.float16)
            yield from zip(
                *[np.split(array, boundaries) for array in downcast_arrays], labels
            )


def _iter_shuffled_examples(
    examples: list[tuple],
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the examples with the intercept feature appended, reshuffling every epoch."""
    rng = np.random.default_rng(0)
    for _ in range(
        np.clip(_MIN_STEPS // max(len(examples), 1), _MIN_EPOCHS, _MAX_EPOCHS)
    ):
        for index in rng.permutation(len(examples)):
            features, values, label = examples[index]
            yield np.append(features, _INTERCEPT_INDEX), np.append(values, 1.0), label


def _vectorize(
    words: TokenizedWords, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (text index, feature, value) arrays, filtered by ``feature_mask`` if given."""
    key_arrays = []
    for text_ids, hashes, is_pair in _hash_ngrams(words):
        features = (hashes >> np.uint64(64 - _FEATURE_BITS)).view(
            np.int64
        ) & ~1 | is_pair
        selected = (
            slice(None)
            if feature_mask is None
            else np.flatnonzero(feature_mask.take(features))
        )
        key_arrays.append(text_ids[selected] << _FEATURE_BITS | features[selected])
    keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
    text_ids, features = np.divmod(keys, _INTERCEPT_INDEX)
    values = np.sqrt(100 * counts / (words.counts[text_ids] + _EXTRA_WORDS))
    return text_ids, features, np.where(features & 1, _PAIR_SCALE * values, values)


def _hash_ngrams(
    words: TokenizedWords,
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield (text indices, hashes, is_pair) for unigrams, stems, bigrams and skip-grams."""
    text_ids = counts_to_run_ids(words.counts)
    hashes = words.hashes().take(words.kinds)
    yield text_ids, hashes, False
    for stem_length in _STEM_LENGTHS:
        has_stem = (words.lengths >= stem_length).take(words.kinds)
        stems = hash_uint64(words.hashes(stem_length) + np.uint64(stem_length))
        yield text_ids[has_stem], stems.take(words.kinds[has_stem]), False
    for distance in range(1, _MAX_SKIPPED_WORDS + 2):
        same_text = text_ids[distance:] == text_ids[:-distance]
        pairs = hash_uint64(
            hash_uint64(hashes[:-distance] + np.uint64(distance > 1))
            + hashes[distance:]
        )
        yield text_ids[distance:][same_text], pairs[same_text], True
