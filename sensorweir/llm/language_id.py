"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, which are scored using character trigrams. The
Viterbi algorithm then finds the best label sequence for the whole text, with a penalty for each
language switch. Inference needs no shuffle; training shuffles only counts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    get,
    lit,
    pmod,
    struct,
    xxhash64,
)

from sensorweir.llm.batches import (
    mark_run_starts,
    build_list_array,
    lengths_to_offsets,
    records,
    runs,
    iter_text_slices,
)
from sensorweir.llm.columns import slice_udf, text_or_empty, with_struct_fields
from sensorweir.llm.scripts import GRAM_BITS, NUM_SCRIPT_CODES, Words, script_table
from sensorweir.llm.viterbi import viterbi

UNDETERMINED = "und"

# The model takes 256 KiB per language, so this caps the broadcast at 128 MiB.
MAX_LANGUAGES = 512

_NUM_TRIGRAM_BUCKETS = 1 << GRAM_BITS
_NUM_FEATURES = _NUM_TRIGRAM_BUCKETS + NUM_SCRIPT_CODES
# A language is a candidate for a script if at least this fraction of its letters use that script.
_MIN_SCRIPT_SHARE = 0.01
# Weight of the uniform distribution in trigram smoothing, independent of training set size.
_SMOOTHING_WEIGHT = 0.05
# Maximum per-word penalty for a candidate language, and the penalty for a script mismatch.
_WORD_EVIDENCE = 6.0
_EXCLUSION_PENALTY = 1000.0
# Keep slices small, since every word in a slice has a score for every language.
_SLICE_BYTES = 256 << 10

_SPAN_SCHEMA = "struct<lang string, start bigint, end bigint>"
_PREDICTION_SCHEMA = (
    f"struct<lang_pred string, score double, spans array<{_SPAN_SCHEMA}>>"
)


class LanguageModel(NamedTuple):
    """Trigram log-probabilities and scripts per language, with the most frequent language first."""

    languages: list[str]
    log_probabilities: np.ndarray
    written_in: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, docs_per_language: int = 20_000
) -> LanguageModel:
    """Fit a model on the full `text` of rows whose `lang` is neither null nor `und`.

    Languages with more than `docs_per_language` rows are downsampled by hash to about that many.
    Languages whose texts contain no letters are omitted.
    """
    projected = labelled_docs.select("doc_id", "text", col("lang").cast("string"))
    training_docs = projected.filter(col("lang") != UNDETERMINED)
    doc_counts = (
        training_docs.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [language for language, _ in doc_counts]

    lang_id = (
        array_position(lit(languages).cast("array<string>"), col("lang")).cast("int")
        - 1
    )
    n_docs = get(lit([count for _, count in doc_counts]).cast("array<bigint>"), lang_id)
    sample = training_docs.filter(
        pmod(xxhash64("doc_id", "text"), n_docs) < docs_per_language
    )
    feature_counts = _count_features(
        sample.select(lang_id, text_or_empty("text")), len(languages)
    )

    fitted_lang_ids = np.flatnonzero(feature_counts.any(axis=1))
    trigram_probs, script_shares = (
        counts / counts.sum(axis=1, keepdims=True)
        for counts in np.hsplit(feature_counts[fitted_lang_ids], [_NUM_TRIGRAM_BUCKETS])
    )
    return LanguageModel(
        [languages[idx] for idx in fitted_lang_ids],
        np.log(
            (1 - _SMOOTHING_WEIGHT) * trigram_probs
            + _SMOOTHING_WEIGHT / _NUM_TRIGRAM_BUCKETS
        ).astype(np.float32),
        script_shares >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans`, predicted from each row's `text` alone.

    `spans` are single-language ranges, as zero-based code point offsets with exclusive ends.
    `lang_pred` is the language with the most letters; ties go to the one more frequent in training.
    `score` is its fraction of the letters times its probability on those letters, so it is low for
    mixed, ambiguous and unknown languages.

    Texts that are null or contain no letters get `und` with score 0 and no spans, as do all texts
    if the model has no languages. Long texts are not truncated. All rows are kept, including
    duplicates, existing output columns are replaced, and empty input returns no rows.
    """
    return with_struct_fields(
        docs,
        _predict_languages(docs, model, switch_penalty),
        ["lang_pred", "score", "spans"],
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.4,
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Keep rows predicted as one of `languages` with a score of at least `min_score`.

    `languages` defaults to all languages in the model. Rows are returned unchanged.
    """
    prediction = _predict_languages(docs, model, switch_penalty)
    allowed_languages = model.languages if languages is None else languages
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _count_features(examples: DataFrame, n_languages: int) -> np.ndarray:
    """Return one row per language: trigram counts followed by letter counts per script."""
    broadcast_scripts = examples.sparkSession.sparkContext.broadcast(script_table())

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_languages, _NUM_FEATURES), np.int64)
        for lang_ids, texts in (batch.columns for batch in batches):
            for lang_id in lang_ids.unique().to_pylist():
                for text_slice in iter_text_slices(
                    texts.filter(pc.equal(lang_ids, lang_id)), _SLICE_BYTES
                ):
                    words = Words(text_slice, broadcast_scripts.value)
                    letter_counts = np.bincount(
                        words.scripts, words.ends - words.starts, NUM_SCRIPT_CODES
                    )
                    counts[lang_id, :_NUM_TRIGRAM_BUCKETS] += np.bincount(
                        words.trigrams(), minlength=_NUM_TRIGRAM_BUCKETS
                    )
                    counts[lang_id, _NUM_TRIGRAM_BUCKETS:] += letter_counts.astype(
                        np.int64
                    )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "occurrences": counts.ravel()[flat_indices]}
        )

    partial_counts = examples.toDF("language", "text").mapInArrow(
        count_partition_features, "cell bigint, occurrences bigint"
    )
    flat_indices, totals = (
        partial_counts.groupBy("cell").sum("occurrences").toArrow().columns
    )
    counts = np.zeros((n_languages, _NUM_FEATURES))
    counts.ravel()[flat_indices.to_numpy()] = totals.to_numpy()
    return counts


def _predict_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float
) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(_PREDICTION_SCHEMA)
    broadcast_model = docs.sparkSession.sparkContext.broadcast((script_table(), *model))

    def predict(texts: pa.Array) -> pa.Array:
        scripts, *model_fields = broadcast_model.value
        return _predict_slice(
            Words(texts, scripts), LanguageModel(*model_fields), switch_penalty
        )

    return slice_udf(predict, _PREDICTION_SCHEMA, _SLICE_BYTES)(text_or_empty("text"))


def _score_words(words: Words, model: LanguageModel) -> np.ndarray:
    """Return a (languages, words) matrix of scores relative to each word's best language.

    A word in an unknown script scores the same for every language.
    """
    is_candidate = model.written_in.take(words.scripts, axis=1)
    trigrams = words.trigrams()
    trigram_offsets = lengths_to_offsets(words.ends - words.starts)[:-1]
    scores = np.full(is_candidate.shape, np.finfo(np.float32).min)
    for lang_id in np.flatnonzero(is_candidate.any(axis=1)):
        log_likelihoods = np.add.reduceat(
            model.log_probabilities[lang_id].take(trigrams), trigram_offsets
        )
        np.copyto(scores[lang_id], log_likelihoods, where=is_candidate[lang_id])
    score_floor = np.where(
        is_candidate, np.float32(-_WORD_EVIDENCE), np.float32(-_EXCLUSION_PENALTY)
    )
    return np.maximum(scores - scores.max(axis=0), score_floor)


def _predict_slice(
    words: Words, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    n_texts = len(words.offsets) - 1
    n_languages = len(model.languages)
    labels = pa.array([*model.languages, UNDETERMINED])
    scores = _score_words(words, model)
    text_idx = np.repeat(np.arange(n_texts), np.diff(words.offsets))
    word_lengths = words.ends - words.starts
    states = viterbi(scores, switch_penalty * ~np.roll(mark_run_starts(text_idx), -1))

    letter_counts = np.bincount(
        text_idx * n_languages + states, word_lengths, n_texts * n_languages
    )
    letter_counts = letter_counts.reshape(n_texts, n_languages)
    top_lang = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    is_top_lang = (states == top_lang[text_idx]) & model.written_in[
        states, words.scripts
    ]
    coverage = np.bincount(text_idx, word_lengths * is_top_lang, n_texts) / np.maximum(
        total_letters, 1
    )
    text_scores = np.array(
        [np.bincount(text_idx, row * is_top_lang, n_texts) for row in scores]
    )
    likelihoods = np.exp(text_scores - text_scores.max(axis=0))

    boundaries = np.concatenate(
        [words.offsets, np.flatnonzero(mark_run_starts(states))]
    )
    span_starts, span_ends = runs(np.ones(len(states), bool), boundaries)
    text_starts = words.text_offsets[text_idx[span_starts]]
    spans = records(
        lang=labels.take(states[span_starts]),
        start=words.starts[span_starts] - text_starts,
        end=words.ends[span_ends - 1] - text_starts,
    )
    return records(
        lang_pred=labels.take(np.where(total_letters > 0, top_lang, n_languages)),
        score=coverage
        * likelihoods[top_lang, np.arange(n_texts)]
        / likelihoods.sum(axis=0),
        spans=build_list_array(span_starts.searchsorted(words.offsets), spans),
    )
