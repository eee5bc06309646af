"""Language identification that labels the spans of mixed-language text.

A word's script narrows the candidates to the languages that are written in it. Among these, character n-grams give
the word a score per language. The Viterbi algorithm then finds the best labelling of all words of a text, given a
penalty for every switch of language.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from tillcast.llm.arrays import (
    list_array,
    slice_by_budget,
    run_offsets,
    split_batches_by_bytes,
    slice_texts_by_bytes,
)
from tillcast.llm.rows import columns_except
from tillcast.llm.scripts import (
    BUCKET_BITS,
    MAX_NGRAM_ORDER,
    SCRIPT_COUNT,
    Words,
    script_table,
)
from tillcast.llm.viterbi import viterbi

UNDETERMINED = "und"
PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<start: long, stop: long, lang: string>>>"

BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 256
MIN_SCRIPT_SHARE = 0.02
BACKGROUND_SHARE = 0.01
SWITCH_PENALTY = 12.0
EXCLUDED_SCORE = -1e4
# Low enough to accept bilingual text, where the dominant language covers only about half of the letters.
MIN_SCORE = 1 / 3

SCORES_PER_BATCH = 1 << 24
LETTERS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities per n-gram bucket and usage flags per script, each with one column per language."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    uses_script: np.ndarray


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model on the n-gram and script counts of all rows that have a `lang` and a `text` with letters.

    No other column is read. N-grams are hashed into a fixed number of buckets, so the model size depends only on the
    number of languages, which is limited to `MAX_LANGUAGES`.
    """
    training_df = labelled_df.select(
        *(col(name).cast("string").alias(name) for name in ("lang", "text"))
    )
    training_df = training_df.filter(col("lang").isNotNull())
    if training_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"Expected at most {MAX_LANGUAGES} languages")
    partial_counts = training_df.mapInArrow(
        _count_features, "lang string, feature long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((BUCKETS + SCRIPT_COUNT, len(languages)))
    counts[
        totals["feature"].to_numpy(), pc.index_in(totals["lang"], languages).to_numpy()
    ] = totals["count"].to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=0) for part in (counts[:BUCKETS], counts[BUCKETS:])
    )
    # Smooth relative frequencies towards the mean over all languages, to avoid favouring those with more training data.
    background = (ngram_freqs.sum(axis=1, keepdims=True) + 1 / BUCKETS) / (
        len(languages) + 1
    )
    gram_scores = np.log(ngram_freqs + BACKGROUND_SHARE * background) / MAX_NGRAM_ORDER
    return LanguageModel(
        tuple(languages.to_pylist()),
        gram_scores.astype(np.float32),
        script_freqs >= MIN_SCRIPT_SHARE,
    )


def predict_language(
    text: Column, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> Column:
    """Predict the language of a full text, returning a struct of `lang_pred`, `score` and `spans`.

    Spans are code point ranges from `start` (inclusive) to `stop` (exclusive). `lang_pred` is the language whose spans
    contain the most letters, with ties broken by name. `score` is the mean probability of that language, computed
    independently per word and weighted by word length. Words in a script that no language uses are merged into an
    adjacent span and contribute 0 to the score. A text that is null or has no letters yields `und`, with score 0 and
    no spans, as does every text if the model has no languages.
    """

    @arrow_udf(PREDICTION_SCHEMA)
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        script_lookup = script_table() * bool(model.languages)
        for texts in batches:
            chunks = slice_texts_by_bytes(
                texts, SCORES_PER_BATCH // max(len(model.languages), 8)
            )
            yield pa.concat_arrays(
                [
                    _predict_batch(
                        Words.of(texts[chunk], script_lookup), model, switch_penalty
                    )
                    for chunk in chunks
                ]
            )

    return predict_udf(text.cast("string"))


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add the `predict_language` fields to every row, replacing any columns of the same name.

    Only `text` is read, so nulls in other columns and duplicate rows pass through. Empty input yields no rows.
    """
    row_struct = struct(*columns_except(docs, ["lang_pred", "score", "spans"]))
    predictions = docs.select(
        row_struct.alias("whole_row"),
        predict_language(col("text"), model, switch_penalty).alias("found"),
    )
    return predictions.select("whole_row.*", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text is in a known language with a score of at least `min_score`, without adding columns.

    A model with no languages cannot score text, so in that case only rows without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").cast("string").rlike(r"\p{L}"))
    return docs.filter(
        predict_language(col("text"), model)["score"]
        >= max(min_score, np.finfo(float).tiny.item())
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    script_lookup = script_table()
    counts = defaultdict(lambda: np.zeros(BUCKETS + SCRIPT_COUNT, np.int64))
    for batch in split_batches_by_bytes(batches, "text", SCORES_PER_BATCH // 8):
        for lang in batch["lang"].unique():
            words = Words.of(
                batch["text"].filter(pc.equal(batch["lang"], lang)), script_lookup
            )
            features = counts[lang.as_py()]
            features[BUCKETS:] += np.bincount(
                words.scripts, words.lengths, SCRIPT_COUNT
            ).astype(np.int64)
            for chunk in slice_by_budget(words.lengths, LETTERS_PER_BATCH):
                features[:BUCKETS] += np.bincount(
                    words.grams(chunk)[0].ravel(), minlength=BUCKETS
                )
    for lang, features in counts.items():
        nonzero = np.flatnonzero(features)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "feature": nonzero,
                "count": features[nonzero],
            }
        )


def _score_words(words: Words, model: LanguageModel) -> np.ndarray:
    """Return a word-by-language matrix of log-probabilities relative to each word's best candidate language."""
    scores = np.empty((len(words.starts), len(model.languages)), np.float32)
    for chunk in slice_by_budget(words.lengths, LETTERS_PER_BATCH):
        buckets, offsets = words.grams(chunk)
        log_probs = np.add.reduceat(
            sum(model.gram_scores.take(indices, axis=0) for indices in buckets),
            offsets[:-1],
        )
        is_candidate = model.uses_script.take(words.scripts[chunk], axis=0)
        log_probs = np.asfortranarray(
            np.where(is_candidate, log_probs, np.finfo(np.float32).min)
        )
        scores[chunk] = np.maximum(
            log_probs - log_probs.max(axis=1, keepdims=True), EXCLUDED_SCORE
        )
    return scores


def _predict_batch(
    words: Words, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    n_texts = len(words.origins)
    n_langs = len(model.languages)
    text_ids = np.repeat(np.arange(n_texts), np.diff(words.bounds))
    labels = text_ids
    predicted_langs = np.full(n_texts, n_langs)
    confidence = np.zeros(n_texts)
    if len(text_ids):
        scores = _score_words(words, model)
        labels = viterbi(scores, words.bounds, switch_penalty)
        letter_counts = np.bincount(
            text_ids * n_langs + labels, words.lengths, n_texts * n_langs
        ).reshape(n_texts, n_langs)
        predicted_langs = np.where(
            letter_counts.any(axis=1), letter_counts.argmax(axis=1), n_langs
        )
        likelihoods = np.exp(np.maximum(scores, -40), order="F")
        word_probs = likelihoods[
            np.arange(len(text_ids)), predicted_langs[text_ids]
        ] / likelihoods.sum(axis=1)
        word_probs *= model.uses_script.any(axis=1)[words.scripts]
        confidence = np.bincount(
            text_ids, word_probs * words.lengths, n_texts
        ) / np.maximum(letter_counts.sum(axis=1), 1)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    span_offsets = run_offsets(text_ids * n_langs + labels)
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    text_starts = words.origins[text_ids[first]]
    span_bounds = [
        words.starts[first] - text_starts,
        words.starts[last] + words.lengths[last] - text_starts,
    ]
    spans = pa.StructArray.from_arrays(
        [*span_bounds, lang_names.take(labels[first])], ["start", "stop", "lang"]
    )
    fields = [
        lang_names.take(predicted_langs),
        confidence,
        list_array(spans, np.searchsorted(first, words.bounds)),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "spans"])
