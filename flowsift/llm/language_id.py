"""Span-level language identification for mixed-language text.

A naive Bayes model over hashed character n-grams scores every word for every language. Languages that do not
use a word's script are excluded. The Viterbi algorithm then finds the best language for each word, with a
penalty for every language switch, so that a quoted sentence starts a new span but a loanword does not.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from flowsift.llm.corpus import (
    split_batches_by_bytes,
    prepare_for_arrow_tasks,
    select_texts,
    sanitize_text,
)
from flowsift.llm.runs import lengths_to_offsets
from flowsift.llm.words import (
    NON_WHITESPACE,
    WordBatch,
    code_points,
    code_point_mask,
    utf8_bytes,
    window_hashes,
)
from flowsift.sources.tables import stage

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)
BUCKETS = 1 << 17
# The model takes 2 * BUCKETS bytes per language, so at most 64 MiB.
MAX_LANGUAGES = 256
# A language is considered to use a script if at least this fraction of its words are in that script.
MIN_SCRIPT_SHARE = 0.01

# Unicode blocks of common scripts. A word is assigned the last listed script it uses; unlisted letters are "other".
SCRIPT_RANGES = {
    "other": (),
    "latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF)),
    "greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x0400, 0x052F),),
    "armenian": ((0x0530, 0x058F),),
    "hebrew": ((0x0590, 0x05FF),),
    "arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "devanagari": ((0x0900, 0x097F),),
    "bengali": ((0x0980, 0x09FF),),
    "tamil": ((0x0B80, 0x0BFF),),
    "thai": ((0x0E00, 0x0E7F),),
    "georgian": ((0x10A0, 0x10FF),),
    "ethiopic": ((0x1200, 0x139F),),
    "han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
    "kana": ((0x3040, 0x30FF),),
    "hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
}

# Scores are integers in hundredths of a nat, so that sums and tie comparisons are exact.
_UNITS_PER_NAT = 100
_RULED_OUT = -(1 << 32)
_SMOOTHING = 0.1
_VITERBI_BLOCK = 1024
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])


class _WordFeatures:
    """Letter counts, scripts and character n-grams of a batch's distinct words. ``of_word`` holds each word's index."""

    def __init__(self, words: WordBatch) -> None:
        encoded = words.strings().dictionary_encode()
        self.of_word = encoded.indices.to_numpy()
        sizes = pc.utf8_length(encoded.dictionary).to_numpy()
        codepoints = np.insert(
            code_points(utf8_bytes(encoded.dictionary)[0]),
            lengths_to_offsets(sizes)[:-1],
            0,
        )
        self.sizes = sizes + 1
        self.starts = lengths_to_offsets(sizes + 1)[:-1]
        is_letter = code_point_mask(codepoints, r"\p{L}")
        self.letters = np.add.reduceat(is_letter.astype(np.int32), self.starts)
        script_lookup = np.zeros(codepoints.max(initial=0) + 1, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
            for low, high in ranges:
                script_lookup[low : high + 1] = script_id
        self.scripts = np.maximum.reduceat(
            script_lookup[codepoints] * is_letter, self.starts
        )
        self._points = codepoints * code_point_mask(codepoints, r"[\p{L}\p{M}]")

    def ngram_buckets(self) -> Iterator[np.ndarray]:
        """For each n-gram size, yield the hash bucket at every position, or ``BUCKETS`` if there is no valid n-gram.

        Non-letters are treated as word boundaries, which may appear at the start or end of an n-gram.
        """
        n_codepoints = len(self._points)
        padded = np.concatenate((self._points, np.zeros(max(NGRAM_SIZES), np.uint32)))
        is_letter = [
            padded[offset : offset + n_codepoints] > 0
            for offset in range(max(NGRAM_SIZES))
        ]
        for size in NGRAM_SIZES:
            is_valid = (
                np.all(is_letter[1 : size - 1], axis=0)
                if size > 2
                else np.any(is_letter[:size], axis=0)
            )
            buckets = (
                window_hashes(padded, size)[:n_codepoints].view(np.int64) + size
            ) & (BUCKETS - 1)
            yield np.where(is_valid, buckets, BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram bucket scores (``weights``) and a mask of the scripts each language uses (``writes``)."""

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray

    def word_scores(self, features: _WordFeatures) -> np.ndarray:
        """Return a (languages, distinct words) score matrix. A script that no language uses is allowed for all."""
        buckets = list(features.ngram_buckets())
        scores = np.stack(
            [
                np.add.reduceat(
                    sum(weights[ids] for ids in buckets),
                    features.starts,
                    dtype=np.int64,
                )
                for weights in self.weights
            ]
        )
        allowed = (self.writes | ~self.writes.any(axis=0))[:, features.scripts]
        return np.where(allowed, scores, _RULED_OUT)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count one partition's features per language: n-gram buckets, then words per script from index ``BUCKETS``."""
    totals: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(BUCKETS + len(SCRIPT_RANGES))
    )
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in split_batches_by_bytes(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                features = _WordFeatures(WordBatch(chunk["text"], NON_WHITESPACE))
                counts = totals[language.as_py()]
                word_counts = np.bincount(features.of_word) * (features.letters > 0)
                position_weights = np.repeat(word_counts, features.sizes).astype(float)
                for buckets in features.ngram_buckets():
                    counts[:BUCKETS] += np.bincount(
                        buckets, position_weights, BUCKETS + 1
                    )[:BUCKETS]
                counts[BUCKETS:] += np.bincount(
                    features.scripts, word_counts, len(SCRIPT_RANGES)
                )
            if len(totals) > MAX_LANGUAGES:
                raise ValueError(
                    f"A model can tell at most {MAX_LANGUAGES} languages apart."
                )
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        labels = pa.repeat(language, len(feature_ids))
        yield pa.record_batch(
            {
                "lang": labels,
                "feature": feature_ids,
                "n": counts[feature_ids].astype(np.int64),
            }
        )


def fit_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a model on the full ``text`` of all rows with a ``lang``. Languages whose texts have no letters are omitted."""
    training_docs = prepare_for_arrow_tasks(
        labelled_docs.select("lang", sanitize_text("text").alias("text")).dropna()
    )
    partial_counts = training_docs.mapInArrow(
        _count_features, "lang string, feature bigint, n bigint"
    )
    totals = stage(partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")))
    languages = sorted(
        row.lang for row in totals.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES} languages apart.")

    table = totals.toArrow()
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPT_RANGES)))
    lang_ids = pc.index_in(
        table["lang"], pa.array(languages, table["lang"].type)
    ).to_numpy()
    counts[lang_ids, table["feature"].to_numpy()] = table["n"].to_numpy()
    ngram_counts = counts[:, :BUCKETS]
    script_counts = counts[:, BUCKETS:]
    ngram_totals = ngram_counts.sum(axis=1, keepdims=True)
    # Share one smoothing floor across languages, so unseen n-grams do not favour the one with the least training text.
    log_probs = np.log(
        ngram_counts / ngram_totals + _SMOOTHING / ngram_totals.max(initial=1)
    )
    weights = np.pad(
        np.rint(log_probs * _UNITS_PER_NAT / len(NGRAM_SIZES)), ((0, 0), (0, 1))
    ).astype(np.int16)
    return LanguageModel(
        languages,
        weights,
        script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def viterbi_spans(scores: np.ndarray, penalty: int) -> list[tuple[int, int, int]]:
    """Return the Viterbi path through a (languages, words) integer score matrix as (start, end, language) spans.

    All switches have the same penalty, so the recurrence reduces to a running maximum of each language's entry
    score. This is vectorised over blocks of words and iterated to convergence, with one extra pass per switch.
    """
    n_languages, n_words = scores.shape
    inclusive_sums = np.cumsum(scores, axis=1)
    exclusive_sums = inclusive_sums - scores
    entry_scores = np.concatenate(([0], inclusive_sums.max(axis=0) - penalty))
    best_entry = np.zeros((n_languages, n_words + 1), np.int64)
    for low in range(0, n_words, _VITERBI_BLOCK):
        high = min(low + _VITERBI_BLOCK, n_words)
        block = best_entry[:, low : high + 1]
        while True:
            block[:, 1:] = entry_scores[low:high] - exclusive_sums[:, low:high]
            np.maximum.accumulate(block, axis=1, out=block)
            updated_scores = (block[:, 1:] + inclusive_sums[:, low:high]).max(
                axis=0
            ) - penalty
            if (updated_scores == entry_scores[low + 1 : high + 1]).all():
                break
            entry_scores[low + 1 : high + 1] = updated_scores

    spans, end = [], n_words
    while end:
        lang_id = int((best_entry[:, end] + inclusive_sums[:, end - 1]).argmax())
        start = int(best_entry[lang_id, 1:].searchsorted(best_entry[lang_id, end]))
        spans.append((start, end, lang_id))
        end = start
    return spans[::-1]


def _label_batch(
    batch: pa.RecordBatch, model: LanguageModel, penalty: int
) -> pa.RecordBatch:
    words = WordBatch(batch["text"], NON_WHITESPACE)
    features = _WordFeatures(words)
    scores = model.word_scores(features)
    letter_counts = features.letters[features.of_word]
    words_with_letters = np.flatnonzero(letter_counts)
    span_records = []
    for row, doc_words in enumerate(
        np.split(
            words_with_letters, np.searchsorted(words_with_letters, words.first[1:-1])
        )
    ):
        if len(doc_words):
            doc_scores = scores.take(features.of_word[doc_words], axis=1)
            candidates = np.flatnonzero(doc_scores.max(axis=1) > _RULED_OUT)
            spans = viterbi_spans(doc_scores[candidates], penalty)
            span_records += [
                (row, doc_words[start], doc_words[end - 1], candidates[index])
                for start, end, index in spans
            ]
    rows, first_words, last_words, lang_ids = (
        np.array(span_records, np.int64).reshape(-1, 4).T
    )

    letter_offsets = lengths_to_offsets(letter_counts)
    letters_by_lang = np.zeros((len(batch), len(model.languages)))
    np.add.at(
        letters_by_lang,
        (rows, lang_ids),
        letter_offsets[last_words + 1] - letter_offsets[first_words],
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    n_letters = letters_by_lang.sum(axis=1)
    starts, ends = (
        offsets.astype(np.int32)
        for offsets in words.character_spans(first_words, last_words)
    )
    spans = pa.StructArray.from_arrays(
        [starts, ends, labels.take(lang_ids)], fields=list(_SPAN)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang": labels.take(
                np.where(
                    n_letters > 0, letters_by_lang.argmax(axis=1), len(model.languages)
                )
            ),
            "share": letters_by_lang.max(axis=1) / np.maximum(n_letters, 1),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(batch) + 1)), spans
            ),
        }
    )


def label_spans(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return each row's ``doc_id``, language ``spans``, and the ``lang`` with the largest ``share`` of its letters.

    Each span has ``start`` and ``end`` offsets in code points, and a ``lang``. The penalty is in nats. Predictions
    use only the text, which is never truncated. Null texts and texts without letters are labelled ``und`` with
    share 0, as are all texts if the model has no languages. Ties go to the language that sorts first. Each input
    row produces one output row, including duplicates and rows with a null id. Other columns are ignored.
    """
    if switch_penalty < 0:
        raise ValueError("The switching penalty must not be negative.")
    span_type = "array<struct<start: int, end: int, lang: string>>"
    if not model.languages:
        default_columns = {
            "lang": lit(UNDETERMINED),
            "share": lit(0.0),
            "spans": array().cast(span_type),
        }
        return select_texts(docs).select("doc_id").withColumns(default_columns)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    penalty = round(switch_penalty * _UNITS_PER_NAT)

    def label_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _label_batch(batch, LanguageModel(**broadcast_model.value), penalty)
            for batch in split_batches_by_bytes(batches)
        )

    return select_texts(docs).mapInArrow(
        label_partition, f"doc_id bigint, lang string, share double, spans {span_type}"
    )
