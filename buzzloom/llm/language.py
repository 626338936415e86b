"""Language identification for multilingual texts (based on Lui, Lau and Baldwin, TACL 2014).

A text is modelled as a sequence of short spans, each drawn from one language's byte n-gram model.
Expectation-maximisation (EM) estimates the language proportions, and a language is selected only if it improves the
log-likelihood by more than a penalty. Fitting counts n-grams over all labelled text, with one shuffle of per-task
counts. Prediction needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzloom.llm import arrays
from buzzloom.llm.corpus import stage, with_struct_fields

UNDETERMINED = "und"
# Maximum size of the broadcast model. Each language takes 1 MiB regardless of corpus size. Above this limit, hash
# buckets are merged, so more n-grams collide.
MAX_MODEL_BYTES = 256 << 20

_NGRAM_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 16
_NUM_FEATURES = len(_NGRAM_ORDERS) << _BUCKET_BITS
# Interpolation weight of the uniform distribution in each language's model.
_SMOOTHING = 0.01
_LANGUAGES_PER_TASK = 32
_SPAN_WORDS = 8
_SPAN_BYTES = 128
_MAX_STEPS, _TOLERANCE = 50, 1e-3
_RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"


class LanguageModel(NamedTuple):
    languages: list[str]
    log_probabilities: np.ndarray
    """One row for each hashed n-gram, one column for each language."""


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit a model on all rows that have both `text` and `lang`. Duplicate rows are counted each time."""
    examples = labelled.filter("lang IS NOT NULL AND text != ''").select("lang", "text")
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang STRING, feature INT, count BIGINT"
    )
    total_counts = stage(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )
    full_model_bytes = (
        total_counts.select("lang").distinct().count() * _NUM_FEATURES * 4
    )
    shift_bits = min(
        (max(full_model_bytes - 1, 0) // MAX_MODEL_BYTES).bit_length(), _BUCKET_BITS
    )
    bucket = F.shiftright("feature", shift_bits).alias("feature")
    bucket_counts = total_counts.groupBy("lang", bucket).agg(
        F.sum("count").alias("count")
    )
    profiles = bucket_counts.groupBy("lang").agg(
        F.collect_list(F.struct("feature", "count")).alias("counts")
    )

    table = profiles.toArrow().sort_by("lang")
    log_probabilities = np.empty((_NUM_FEATURES >> shift_bits, len(table)), np.float32)
    for lang_index, profile in enumerate(table["counts"]):
        features, counts = (field.to_numpy() for field in profile.values.flatten())
        counts_by_order = np.bincount(features, counts, len(log_probabilities)).reshape(
            len(_NGRAM_ORDERS), -1
        )
        frequencies = counts_by_order / counts_by_order.sum(axis=1, keepdims=True)
        log_probabilities[:, lang_index] = np.log(
            (1 - _SMOOTHING) * frequencies + _SMOOTHING / frequencies.shape[1]
        ).ravel()
    return LanguageModel(table["lang"].to_pylist(), log_probabilities)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 12.0
) -> DataFrame:
    """Add language predictions for each document, based on its full text and no other column.

    - `languages`: the selected languages with their `share` of the text, in descending order of share.
    - `lang_pred`: the top language. Ties are broken by language sort order.
    - `score`: the top language's share, multiplied by its probability relative to the unselected languages.

    Each additional language must raise the log-likelihood by `penalty` plus half the log of the number of spans.
    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    """
    undetermined = F.expr(
        f"CAST(struct('{UNDETERMINED}', 0, array()) AS STRUCT<{_RESULT_SCHEMA}>)"
    )
    if not model.languages:
        return with_struct_fields(docs, undetermined)
    languages = pa.array(model.languages)
    weights = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    chunk_bytes = arrays.CHUNK_BYTES * 8 // max(8, len(languages))

    @F.arrow_udf(_RESULT_SCHEMA)
    def predict_languages(column: pa.Array) -> pa.Array:
        scored_chunks = (
            _score_spans(texts, weights.value)
            for _, texts in arrays.iter_chunks(column, chunk_bytes)
        )
        return pa.concat_arrays(
            [
                _build_predictions(_MixtureModels(*spans), languages, penalty)
                for spans in scored_chunks
            ]
        )

    return with_struct_fields(
        docs,
        F.when(F.col("text").rlike(r"\p{L}"), predict_languages("text")).otherwise(
            undetermined
        ),
    )


def _lowercase_and_pad(texts: arrays.Texts) -> arrays.Texts:
    """Lowercase each text and prepend a space, so no text is empty and the first word also follows a separator."""
    data = np.insert(arrays.to_lowercase(texts).data, texts.bounds[:-1], ord(" "))
    return arrays.Texts(data, texts.bounds + np.arange(len(texts.bounds)))


def _hash_ngrams(texts: arrays.Texts) -> Iterator[np.ndarray]:
    """Yield the n-gram hash at every byte offset, one array per order. N-grams are truncated at the end of a text."""
    windows = arrays.sliding_uint64(texts.data)[:-1].astype(np.uint32)
    for remaining in range(1, max(_NGRAM_ORDERS)):
        windows[
            (texts.bounds[1:] - remaining)[np.diff(texts.bounds) >= remaining]
        ] &= np.uint32(256**remaining - 1)
    for order_index, order in enumerate(_NGRAM_ORDERS):
        hashes = (windows & np.uint32(256**order - 1)) * np.uint32(0x9E3779B1)
        yield (hashes >> np.uint32(32 - _BUCKET_BITS)) + np.uint32(
            order_index << _BUCKET_BITS
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_FEATURES, np.int64))

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            lang, lang_counts = counts.popitem()
            features = np.flatnonzero(lang_counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(features)),
                    "feature": features,
                    "count": lang_counts[features],
                }
            )

    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        for lang_index, lang in enumerate(labels.dictionary.to_pylist()):
            for _, texts in arrays.iter_chunks(
                batch["text"].filter(labels.indices.to_numpy() == lang_index)
            ):
                counts[lang] += np.bincount(
                    np.concatenate(list(_hash_ngrams(_lowercase_and_pad(texts)))),
                    minlength=_NUM_FEATURES,
                )
            if len(counts) >= _LANGUAGES_PER_TASK:
                yield from flush_counts()
    yield from flush_counts()


def _score_spans(
    texts: arrays.Texts, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (languages, spans) matrix of log-likelihoods and the bounds of each text's spans."""
    texts = _lowercase_and_pad(texts)
    words = arrays.find_words(texts)
    word_positions = arrays.ranges(0, np.diff(words.bounds))
    split_offsets = np.union1d(
        texts.bounds,
        words.starts[(word_positions > 0) & (word_positions % _SPAN_WORDS == 0)] - 1,
    )
    # Also split by byte length to handle scripts written without spaces.
    span_counts = -(-np.diff(split_offsets) // _SPAN_BYTES)
    starts = np.repeat(split_offsets[:-1], span_counts) + _SPAN_BYTES * arrays.ranges(
        0, span_counts
    )

    features = [
        feature // (_NUM_FEATURES // len(weights)) for feature in _hash_ngrams(texts)
    ]
    ends = np.append(starts[1:], len(texts.data))
    scores = []
    block_size = max(1, 4096 // weights.shape[1])
    for first_span in range(0, len(starts), block_size):
        span_starts = starts[first_span : first_span + block_size]
        byte_range = slice(span_starts[0], ends[first_span + len(span_starts) - 1])
        byte_scores = sum(
            weights.take(feature[byte_range], axis=0) for feature in features
        )
        scores.append(np.add.reduceat(byte_scores, span_starts - span_starts[0]))
    # N-grams of different orders overlap, so average their scores instead of summing them.
    return np.concatenate(scores).T.astype(np.float64, order="C") / len(
        _NGRAM_ORDERS
    ), np.searchsorted(starts, texts.bounds)


class _MixtureModels:
    """Vectorized mixture models for a batch of texts. Arrays have one row per language and one column per text."""

    def __init__(self, log_likelihoods: np.ndarray, bounds: np.ndarray):
        relative_scores = np.maximum(
            log_likelihoods - log_likelihoods.max(axis=0), -200
        )
        self._likelihoods = np.exp(relative_scores)
        self._starts = bounds[:-1]
        self._spans = np.diff(bounds)
        self.alone = np.add.reduceat(relative_scores, self._starts, axis=1)

    def select(self, penalty: float) -> np.ndarray:
        """Select languages greedily and return their proportions, with 0 for unselected languages.

        Candidates are tried in descending order of their share in a fit over all languages.
        """
        texts = np.arange(self.alone.shape[1])
        unrestricted_shares, _ = self._maximise(np.ones(self.alone.shape, bool), texts)
        best_lang = self.alone.argmax(axis=0)
        shares = np.zeros(self.alone.shape)
        log_likelihood = self.alone.max(axis=0)
        shares[best_lang, texts], unrestricted_shares[best_lang, texts] = 1, np.inf
        for candidates in np.argsort(-unrestricted_shares, axis=0, kind="stable")[1:]:
            allowed = shares[:, texts] > 0
            allowed[candidates[texts], np.arange(len(texts))] = True
            new_shares, new_log_likelihood = self._maximise(allowed, texts)
            improved = (
                new_log_likelihood - log_likelihood[texts]
                > penalty + np.log(self._spans[texts]) / 2
            )
            texts = texts[improved]
            shares[:, texts], log_likelihood[texts] = (
                new_shares[:, improved],
                new_log_likelihood[improved],
            )
        return shares

    def _maximise(
        self, allowed: np.ndarray, texts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the allowed languages and return proportions and log-likelihoods. Texts converge independently."""
        shares = allowed / allowed.sum(axis=0)
        log_likelihood = np.zeros(len(texts))
        active = np.arange(len(texts))
        for _ in range(_MAX_STEPS):
            if not len(active):
                break
            span_counts = self._spans[texts[active]]
            starts = arrays.counts_to_bounds(span_counts)[:-1]
            joint = self._likelihoods.take(
                arrays.ranges(self._starts[texts[active]], span_counts), axis=1
            )
            joint *= np.repeat(shares[:, active], span_counts, axis=1)
            marginal = joint.sum(axis=0)
            log_likelihood[active] = np.add.reduceat(np.log(marginal), starts)
            new_shares = np.add.reduceat(joint / marginal, starts, axis=1) / span_counts
            not_converged = (
                np.abs(new_shares - shares[:, active]).max(axis=0) > _TOLERANCE
            )
            shares[:, active] = new_shares
            active = active[not_converged]
        return shares, log_likelihood


def _build_predictions(
    mixtures: _MixtureModels, languages: pa.Array, penalty: float
) -> pa.Array:
    shares = mixtures.select(penalty).T
    monolingual_scores = mixtures.alone.T
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    top_score = np.take_along_axis(monolingual_scores, order[:, :1], axis=1)
    unselected_odds = np.where(
        shares > 0, 0, np.exp(np.minimum(monolingual_scores - top_score, 0))
    ).sum(axis=1)
    selected = arrays.struct_array(
        lang=languages.take(order[sorted_shares > 0]),
        share=sorted_shares[sorted_shares > 0],
    )
    return arrays.struct_array(
        lang_pred=languages.take(order[:, 0]),
        score=np.minimum(sorted_shares[:, 0], 1) / (1 + unselected_odds),
        languages=arrays.list_array(
            selected, arrays.counts_to_bounds((sorted_shares > 0).sum(axis=1))
        ),
    )
