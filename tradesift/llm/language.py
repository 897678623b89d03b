"""Language identification with span detection for mixed-language text.

A word's script excludes languages that do not use it. The remaining languages are scored with
naive Bayes over the word's hashed character n-grams. Viterbi decoding then assigns a language to
each word, with a penalty per switch, and consecutive words in one language are merged into spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.llm.frames import sample_per_class
from tradesift.llm.kernels.arrays import (
    counts_to_offsets,
    to_list_array,
    counts_to_run_ids,
    find_runs,
    hash_uint64,
    spans,
)
from tradesift.llm.kernels.viterbi import viterbi_decode
from tradesift.llm.kernels.words import (
    N_SCRIPTS,
    Alphabet,
    TokenizedWords,
    split_words,
    unicode_alphabet,
)
from tradesift.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    map_batches,
    map_texts,
    iter_text_chunks,
)

UNDETERMINED = "und"

_RESULT_SCHEMA = (
    "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"
)
_MAX_NGRAM_LENGTH = 4

# Minimum share of a language's letters for a script to count as used by that language.
_MIN_SCRIPT_SHARE = 0.02

# Interpolation weight of the feature distribution pooled across all languages.
_SMOOTHING = 0.01

# Cap one word's evidence against a language so that a proper name cannot force a switch.
_MAX_WORD_EVIDENCE = 6.0

# Limit on text bytes times number of languages processed per chunk.
_BATCH_WORK_LIMIT = 2**24


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by feature and language, and the scripts each language uses.

    Model size depends only on the number of features and languages, not on the training set size.
    """

    languages: list[str]
    log_odds: np.ndarray
    uses_script: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_documents: int = 5000,
        max_languages: int = 256,
        n_features: int = 2**17,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` of up to ``max_documents`` rows per language.

        ``doc_id`` is used only for sampling. Rows without a language or id are ignored.
        """
        labelled_df = documents.select("doc_id", F.col("lang").cast("string"), "text")
        sample_df, languages = sample_per_class(
            labelled_df, "lang", "doc_id", max_documents, max_languages
        )
        alphabet = unicode_alphabet()

        def count_partition_features(batches: Batches) -> Iterator[Columns]:
            return _count_features(batches, languages, alphabet, n_features)

        texts_df = sample_df.select("lang", F.col("text").cast("binary"))
        partial_counts_df = map_batches(
            texts_df, count_partition_features, "feature int, language int, n double"
        )
        totals = (
            partial_counts_df.groupBy("feature", "language")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((n_features + N_SCRIPTS, len(languages)))
        counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
            "n"
        ].to_numpy()

        feature_probs, script_shares = (
            part / part.sum(axis=0).clip(1) for part in np.split(counts, [n_features])
        )
        pooled_probs = feature_probs.sum(axis=1, keepdims=True) / max(len(languages), 1)
        ratios = np.divide(
            feature_probs,
            pooled_probs,
            out=np.ones_like(feature_probs),
            where=pooled_probs > 0,
        )
        log_odds = np.log((1 - _SMOOTHING) * ratios + _SMOOTHING) / _MAX_NGRAM_LENGTH
        return cls(
            languages, log_odds.astype(np.float32), script_shares >= _MIN_SCRIPT_SHARE
        )

    def identify(self, text: Column | str, switch_penalty: float = 10.0) -> Column:
        """Return a struct of each text's primary ``lang``, ``score`` from 0 to 1, and ``spans``.

        The primary language is the one whose spans contain the most letters; ties go to the
        language with the most training rows. The score is its share of the letters, with each span
        weighted by its label confidence. Each span has a ``lang`` and covers the code point range
        ``[start, end)``.

        Null texts and texts without letters are ``und`` with score 0, as are all texts if the model
        has no languages. Words in a script that no known language uses form ``und`` spans and lower
        the score.
        """
        predictor = _LanguagePredictor(
            **vars(self), alphabet=unicode_alphabet(), penalty=switch_penalty
        )
        chunk_bytes = min(CHUNK_BYTES, _BATCH_WORK_LIMIT // (len(self.languages) + 1))
        return map_texts(text, predictor.label_texts, _RESULT_SCHEMA, chunk_bytes)


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose ``text`` is in a known language with a score of at least ``min_score``.

    A model with no languages cannot distinguish known from unknown ones, so in that case only null
    texts and texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.identify("text")
    return documents.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


@dataclass(frozen=True)
class _LanguagePredictor:
    """Model parameters and lookup tables for running inference on executors."""

    languages: list[str]
    log_odds: np.ndarray
    uses_script: np.ndarray
    alphabet: Alphabet
    penalty: float

    def word_scores(self, words: TokenizedWords) -> np.ndarray:
        """Return a language-by-word score matrix, with ``und`` as the last row."""
        scores = np.zeros((len(words.lengths), len(self.languages) + 1), np.float32)
        for features, offsets in _extract_features(words, len(self.log_odds)):
            scores[:, :-1] += np.add.reduceat(
                self.log_odds.take(features, axis=0), offsets[:-1]
            )
        candidates = np.column_stack([self.uses_script, ~self.uses_script.any(axis=1)])
        is_excluded = ~candidates[_get_word_scripts(words, self.alphabet)]
        scores[is_excluded] = -np.inf
        scores = np.maximum(
            scores - scores.max(axis=1, keepdims=True), -_MAX_WORD_EVIDENCE
        )
        scores[is_excluded] = -np.inf
        return np.ascontiguousarray(scores.T).take(words.kinds, axis=1)

    def label_texts(self, texts: list[bytes]) -> pa.Array:
        """Predict the primary language, score and spans of each text."""
        words = split_words(texts, self.alphabet)
        scores = self.word_scores(words)
        labels = viterbi_decode(scores, words.counts, self.penalty)
        text_ids = counts_to_run_ids(words.counts)
        lengths = words.lengths[words.kinds]
        first_words, n_words = find_runs(text_ids, labels)
        text_ids = text_ids[first_words]
        labels = labels[first_words]
        last_words = first_words + n_words - 1

        span_scores = np.add.reduceat(scores, first_words, axis=1, dtype=np.float64)
        confidence = 1 / np.exp(span_scores - span_scores.max(axis=0)).sum(axis=0)
        span_letter_counts = np.add.reduceat(lengths, first_words)
        letter_counts, weighted_counts = np.zeros((2, len(words.counts), len(scores)))
        np.add.at(letter_counts, (text_ids, labels), span_letter_counts)
        np.add.at(weighted_counts, (text_ids, labels), span_letter_counts * confidence)

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        known_lang_counts = letter_counts[:, : max(len(self.languages), 1)]
        primary_lang = np.where(
            words.counts > 0, known_lang_counts.argmax(axis=1), len(self.languages)
        )
        score = weighted_counts[
            np.arange(len(primary_lang)), primary_lang
        ] / letter_counts.sum(axis=1).clip(1)
        score[primary_lang == len(self.languages)] = 0
        lang_spans = pa.StructArray.from_arrays(
            [
                words.starts[first_words],
                words.starts[last_words] + lengths[last_words],
                lang_codes.take(labels),
            ],
            ["start", "end", "lang"],
        )
        return pa.StructArray.from_arrays(
            [
                lang_codes.take(primary_lang),
                score,
                to_list_array(
                    lang_spans, np.bincount(text_ids, minlength=len(primary_lang))
                ),
            ],
            ["lang", "score", "spans"],
        )


def _count_features(
    batches: Batches, languages: list[str], alphabet: Alphabet, n_features: int
) -> Iterator[Columns]:
    """Yield feature and script counts per language. Script ids are offset by ``n_features``."""
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            counts = np.zeros(n_features + N_SCRIPTS)
            for _, texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = split_words(texts, alphabet)
                word_freqs = np.bincount(words.kinds, minlength=len(words.lengths))
                for features, offsets in _extract_features(words, n_features):
                    counts += np.bincount(
                        features, np.repeat(word_freqs, np.diff(offsets)), len(counts)
                    )
                script_counts = np.bincount(
                    _get_word_scripts(words, alphabet),
                    word_freqs * words.lengths,
                    N_SCRIPTS,
                )
                counts[n_features:] += script_counts
            feature_ids = np.flatnonzero(counts[1:]) + 1
            language_ids = np.full(len(feature_ids), languages.index(language.as_py()))
            yield {
                "feature": feature_ids,
                "language": language_ids,
                "n": counts[feature_ids],
            }


def _extract_features(
    words: TokenizedWords, n_features: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature ids and offsets for the distinct words: whole words, then each n-gram length.

    For n-grams, words are padded with a boundary marker on each side. Id 0 means no feature.
    """

    def to_feature_ids(hashes: np.ndarray) -> np.ndarray:
        high_bits = (hashes >> np.uint64(32)).view(np.int64)
        return (high_bits * (n_features - 1) >> 32) + 1

    yield to_feature_ids(words.hashes()), np.arange(len(words.bounds))
    padded_lengths = words.lengths + 2
    offsets = counts_to_offsets(padded_lengths)
    padded = np.ones(offsets[-1] + _MAX_NGRAM_LENGTH, np.uint64)
    padded[spans(offsets[:-1] + 1, words.lengths)] = words.letters
    remaining_chars = -spans(-padded_lengths, padded_lengths)
    hashes = np.zeros(offsets[-1], np.uint64)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = hash_uint64(hashes + padded[length - 1 :][: len(hashes)])
        yield to_feature_ids(hashes) * (remaining_chars >= length), offsets


def _get_word_scripts(words: TokenizedWords, alphabet: Alphabet) -> np.ndarray:
    return alphabet.script[words.letters[words.bounds[:-1]]]
