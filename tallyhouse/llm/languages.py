"""Identifies the languages in a document and estimates their proportions.

Each language is modelled as a distribution over hashed byte n-grams, counted across all labelled
documents. A word's n-grams give its likelihood in each language, and a document is a mixture in
which every word has one language (compare Lui, Lau and Baldwin, 2014). Expectation-maximisation
(EM) estimates the mixture weights, and a language is selected only if its log-likelihood gain
exceeds a penalty.

An extra background component is uniform over all n-grams. It absorbs words that fit no trained
language, such as those in another script, which would otherwise be assigned to the closest one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import GOLDEN_GAMMA, counts_to_offsets, slices_by_size
from tallyhouse.llm.columns import with_struct_fields

UNDETERMINED = "und"

# The model is collected and broadcast, so these bound its size (half a megabyte per language).
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS

_MAX_NGRAM_LENGTH = 4
_UNSEEN_SHARE = 0.01
# Likelihood floor: any word may be a name or noise, so limit how much it can penalise a language.
_NOISE = 1e-3
_MAX_EM_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-3
_SLICE_BYTES = 2 << 20

_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_PREDICTION_ARROW_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model, with one row of n-gram ``counts`` per language."""

    languages: tuple[str, ...]
    counts: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        text_column: str = "text",
        lang_column: str = "lang",
    ) -> "LanguageModel":
        """Fit by counting n-grams per language. Rows with a null text or language are ignored."""
        training_df = labelled_df.select(
            F.col(lang_column).cast("string"), _to_valid_utf8(text_column)
        )
        counts_df = (
            training_df.toDF("lang", "text")
            .dropna(subset="lang")
            .mapInArrow(_count_ngrams, "lang string, bucket long, count long")
            .groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
        )
        return cls._from_counts(counts_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        return cls._from_counts(spark.read.parquet(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the counts as Parquet to ``path``, which must not already exist."""
        lang_ids, buckets = self.counts.nonzero()
        labels = pa.array(self.languages, pa.string()).take(lang_ids)
        table = pa.table(
            {"lang": labels, "bucket": buckets, "count": self.counts[lang_ids, buckets]}
        )
        spark.createDataFrame(table).write.parquet(path)

    def identify(
        self, docs: DataFrame, *, penalty: float = 5.0, text_column: str = "text"
    ) -> DataFrame:
        """Add ``languages`` (each with its share of the words), ``lang_pred`` and ``score``.

        ``lang_pred`` is the trained language with the largest share. ``score`` is that share times
        its posterior probability against the unselected languages. Each additional language must
        raise the log-likelihood by ``penalty`` plus half the log of the word count. Words that fit
        no trained language are reported as ``und``; a text with only such words gets the closest
        language and a score near 0.

        Predictions depend only on the text, so duplicate rows get the same result. A text that is
        null or has no letters is ``und`` with score 0, as is every text if the model is empty. Ties
        go to the language that sorts first. Empty input returns an empty DataFrame.
        """
        ngram_probs = self.counts / self.counts.sum(axis=1, keepdims=True)
        ngram_probs = np.vstack([ngram_probs, np.full(_NUM_BUCKETS, 1 / _NUM_BUCKETS)])
        log_odds = np.log(
            (1 - _UNSEEN_SHARE) * ngram_probs + _UNSEEN_SHARE / _NUM_BUCKETS
        )
        broadcast_log_odds = docs.sparkSession.sparkContext.broadcast(
            log_odds.astype(np.float32)
        )
        predict_batch = partial(
            _predict_batch, languages=self.languages, penalty=penalty
        )

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(predict_batch(texts, broadcast_log_odds.value)),
                _PREDICTION_ARROW_TYPE,
            )

        return with_struct_fields(
            docs, F.arrow_udf(predict, _PREDICTION_SCHEMA)(_to_valid_utf8(text_column))
        )

    @classmethod
    def _from_counts(cls, counts_df: DataFrame) -> "LanguageModel":
        table = counts_df.limit(MAX_LANGUAGES * _NUM_BUCKETS + 1).toArrow()
        languages = pc.unique(table["lang"]).sort()
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
        matrix = np.zeros((len(languages), _NUM_BUCKETS), np.int64)
        lang_ids = pc.index_in(table["lang"], languages).to_numpy()
        matrix[lang_ids, table["bucket"].to_numpy()] = table["count"].to_numpy()
        return cls(tuple(languages.to_pylist()), matrix)


def infer_mixture(likelihoods: np.ndarray, penalty: float) -> np.ndarray:
    """Estimate language shares from one row of likelihoods per word; unselected languages get 0.

    Uses greedy forward selection, trying languages by descending share in the full mixture.
    """
    min_gain = penalty + math.log(len(likelihoods)) / 2
    full_shares, full_loglik = _fit_mixture_em(likelihoods)
    top_lang, *candidates = np.argsort(-full_shares, kind="stable").tolist()
    selected = [top_lang]
    shares = 1.0
    loglik = np.log(likelihoods[:, top_lang]).sum()
    for candidate in candidates:
        if full_loglik - loglik <= min_gain:
            break
        candidate_shares, candidate_loglik = _fit_mixture_em(
            likelihoods[:, [*selected, candidate]]
        )
        if candidate_loglik - loglik > min_gain:
            selected = [*selected, candidate]
            shares = candidate_shares
            loglik = candidate_loglik
    mixture = np.zeros(len(full_shares))
    mixture[selected] = shares
    return mixture


def _fit_mixture_em(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Run EM from uniform shares and return the fitted shares and their log-likelihood."""
    num_words, num_languages = likelihoods.shape
    shares = np.full(num_languages, 1 / num_languages)
    for _ in range(_MAX_EM_ITERATIONS):
        prev_shares = shares
        shares = shares * (1 / (likelihoods @ shares) @ likelihoods) / num_words
        if np.abs(shares - prev_shares).max() < _CONVERGENCE_TOLERANCE:
            break
    return shares, np.log(likelihoods @ shares).sum()


def _to_valid_utf8(text_column: str) -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(text_column).cast("string"), F.lit("")))


class _Vocabulary(NamedTuple):
    """Dictionary-encoded texts, so that each distinct word's n-grams are hashed only once.

    ``offsets`` delimit the texts in ``words``, which excludes words with no letters. There are
    ``size`` distinct words. N-gram ``i`` is part of word ``owners[i]`` and hashes to ``buckets[i]``.
    """

    words: np.ndarray
    offsets: np.ndarray
    size: int
    owners: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Vocabulary":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        distinct_words = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        has_letter = pc.match_substring_regex(distinct_words, r"\pL").to_numpy(
            zero_copy_only=False
        )[word_ids]
        offsets = counts_to_offsets(has_letter)[
            counts_to_offsets(tokens.value_lengths().to_numpy())
        ]
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(distinct_words), r"[^\pL\pM]+", " "
        )
        hashed_ngrams = _hash_ngrams(
            pc.ascii_trim_whitespace(normalized).cast(pa.string())
        )
        return cls(word_ids[has_letter], offsets, len(distinct_words), *hashed_ngrams)


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte n-gram's word ID and hash bucket, padding words with a space on each side."""
    padded = pc.binary_join_element_wise("", words, "", " ")
    lengths = pc.binary_length(padded).to_numpy()
    byte_values = np.frombuffer(padded.buffers()[2] or b"", np.uint8)[: lengths.sum()]
    byte_word_ids = np.repeat(np.arange(len(padded), dtype=np.int32), lengths)
    ngrams = np.zeros(len(byte_values) + 1, np.uint64)
    word_ids = []
    buckets = []
    for offset in range(_MAX_NGRAM_LENGTH):
        ngrams = (ngrams[:-1] << 8) | byte_values[offset:]
        within_word = byte_word_ids[offset:] == byte_word_ids[: len(ngrams)]
        word_ids.append(byte_word_ids[offset:][within_word])
        buckets.append(
            (ngrams[within_word] * GOLDEN_GAMMA >> (64 - _BUCKET_BITS)).astype(np.int32)
        )
    return np.concatenate(word_ids), np.concatenate(buckets)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts by language to avoid skew from large languages."""
    counts_by_language = {}
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_language.setdefault(language, np.zeros(_NUM_BUCKETS))
            if len(counts_by_language) > MAX_LANGUAGES:
                raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
            for chunk in slices_by_size(texts, _SLICE_BYTES):
                vocabulary = _Vocabulary.of(texts[chunk])
                word_counts = np.bincount(vocabulary.words, minlength=vocabulary.size)
                counts += np.bincount(
                    vocabulary.buckets, word_counts[vocabulary.owners], _NUM_BUCKETS
                )
    for language, counts in counts_by_language.items():
        buckets = np.flatnonzero(counts)
        columns = [
            pa.repeat(language, len(buckets)),
            buckets,
            counts[buckets].astype(np.int64),
        ]
        yield pa.record_batch(columns, names=["lang", "bucket", "count"])


def _predict_batch(
    texts: pa.Array, log_odds: np.ndarray, languages: tuple[str, ...], penalty: float
) -> Iterator[tuple]:
    default_prediction = (UNDETERMINED, 0.0, [])
    if not languages:
        yield from [default_prediction] * len(texts)
        return
    for chunk in slices_by_size(texts, _SLICE_BYTES):
        vocabulary = _Vocabulary.of(texts[chunk])
        likelihoods = _word_likelihoods(vocabulary, log_odds)
        for start, end in pairwise(vocabulary.offsets.tolist()):
            doc_likelihoods = likelihoods.take(vocabulary.words[start:end], axis=0)
            yield (
                _predict_language(doc_likelihoods, languages, penalty)
                if len(doc_likelihoods)
                else default_prediction
            )


def _word_likelihoods(vocabulary: _Vocabulary, log_odds: np.ndarray) -> np.ndarray:
    """Return each distinct word's likelihood per language, relative to its most likely language."""
    log_sums = [
        np.bincount(
            vocabulary.owners, lang_log_odds.take(vocabulary.buckets), vocabulary.size
        )
        for lang_log_odds in log_odds
    ]
    # N-grams of each length cover the same bytes, so average over lengths to avoid overcounting.
    logliks = np.array(log_sums) / _MAX_NGRAM_LENGTH
    return np.ascontiguousarray((np.exp(logliks - logliks.max(axis=0)) + _NOISE).T)


def _predict_language(
    likelihoods: np.ndarray, languages: tuple[str, ...], penalty: float
) -> tuple:
    """Predict one text's languages. The last ``likelihoods`` column is the background component."""
    labels = (*languages, UNDETERMINED)
    background_id = len(languages)
    mixture = infer_mixture(likelihoods, penalty)
    selected = np.argsort(-mixture, kind="stable")[: np.count_nonzero(mixture)].tolist()
    monolingual_logliks = np.ones(len(likelihoods)) @ np.log(likelihoods)
    if selected == [background_id]:
        primary_id, share = monolingual_logliks[:background_id].argmax(), 1.0
    else:
        primary_id = mixture[:background_id].argmax()
        share = mixture[primary_id]
        monolingual_logliks[
            [lang_id for lang_id in (*selected, background_id) if lang_id != primary_id]
        ] = -np.inf
    posterior = math.exp(
        monolingual_logliks[primary_id] - np.logaddexp.reduce(monolingual_logliks)
    )
    shares = [(labels[lang_id], mixture[lang_id]) for lang_id in selected]
    return labels[primary_id], min(share * posterior, 1.0), shares
