"""Document quality rules and host-level filtering, implemented with built-in Spark SQL functions only.

A host is rejected entirely if most of its documents fail the rules. Its failure rate is first shrunk towards
a beta prior fitted to all hosts, so that a small host is not rejected for a few bad pages. Texts are read once
and never shuffled; skewed hosts are pre-aggregated, and rates are joined back with ``lookup_join_materialized``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    var_samp,
    when,
    xxhash64,
)

from flowsift.llm.corpus import DOCUMENT_KEY, select_texts, exclude_documents
from flowsift.operators.joins import lookup_join_materialized
from flowsift.operators.partitioning import with_columns_evaluated_once
from flowsift.sources.tables import stage

WINDOW_WORDS = 5
WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
# Lower and upper bounds on the prior strength (alpha + beta), as an equivalent number of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Rejection thresholds. ``max_host_failure_rate`` applies to hosts; the others apply to documents."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5


def _window_hashes(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    hashes = transform(
        starts,
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(WINDOW_WORDS))
        ),
    )
    return when(size(words) >= WINDOW_WORDS, hashes)


def _sorted_if_repeating(windows: Column) -> Column:
    """Return (hash, start) structs sorted by hash. Skip the sort and return null if there are no duplicates."""
    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    return when(size(array_distinct(windows)) < size(windows), sort_array(indexed))


def _repeated_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return window["hash"].isin(
            get(windows, index - 1)["hash"], get(windows, index + 1)["hash"]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(WINDOW_WORDS)),
    )
    return coalesce(aggregate(increments, lit(0), lambda acc, x: acc + x), lit(0))


def compute_text_metrics(docs: DataFrame, host: Column | str = "source") -> DataFrame:
    """Compute the per-row metrics used by the quality rules, in O(n log n) time for a text of n words.

    Words are split on ASCII whitespace. ``n_lines`` and ``n_dup_lines`` count only non-blank lines.
    ``n_repeat_words`` counts the words covered by five-word windows that occur more than once in the text.
    """
    host = (col(host) if isinstance(host, str) else host).cast("string")
    df = select_texts(docs, coalesce(lower(trim(host)), lit("")).alias("host"))
    df = with_columns_evaluated_once(
        df,
        words=array_remove(split("text", f"[{WHITESPACE_CHARS}]"), ""),
        lines=F.filter(
            split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        ),
    )
    df = with_columns_evaluated_once(df, windows=_window_hashes(col("words")))
    df = with_columns_evaluated_once(
        df, sorted_windows=_sorted_if_repeating(col("windows"))
    )
    df = with_columns_evaluated_once(
        df, repeated_starts=_repeated_starts(col("sorted_windows"))
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(f"[{SYMBOLS}]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("repeated_starts")),
    }
    return df.select(
        *DOCUMENT_KEY,
        "host",
        *(value.cast("bigint").alias(name) for name, value in metrics.items()),
    )


def fit_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to ``host_failures / host_documents`` by the method of moments and return (alpha, beta).

    Hosts are weighted equally, and the variance due to sampling noise is subtracted.
    """
    rate = col("host_failures") / col("host_documents")
    mean, variance, noise = host_stats.agg(
        avg(rate), var_samp(rate), avg(1 / col("host_documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    mean, strength = mean or 0.0, max_strength
    if variance and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def evaluate_document_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's metrics, its host's smoothed failure rate, and ``kept`` (true if both row and host pass).

    ``base_failed`` flags texts that are too short or repetitive; ``rule_failed`` also flags those with too many
    symbols or duplicate lines. ``host`` may be an expression, such as ``try_parse_url(url, 'HOST')``, and is
    compared case-insensitively. A null or empty text has no words and fails. Rows without a host are subject to
    the document rules only. Every row is evaluated and counted, including duplicates and rows with a null id.
    A value equal to a threshold passes. Other columns are ignored, and empty input produces empty output.
    """
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    symbols_failed = 100 * col("n_symbols") > rules.max_symbols_per_100_words * n_words
    dup_lines_failed = 100 * col(
        "n_dup_lines"
    ) > rules.max_duplicate_line_percent * col("n_lines")
    failure_flags = {
        "base_failed": base_failed,
        "rule_failed": base_failed | symbols_failed | dup_lines_failed,
    }
    metrics = stage(compute_text_metrics(docs, host)).withColumns(failure_flags)

    by_host = metrics.filter(col("host") != "").groupBy("host")
    host_stats = stage(
        by_host.agg(
            count("*").alias("host_documents"),
            count_if("rule_failed").alias("host_failures"),
        )
    )
    alpha, beta = fit_prior(host_stats)
    smoothed_rate = F.round(
        (col("host_failures") + alpha) / (col("host_documents") + alpha + beta), 9
    )
    host_rates = host_stats.select("host", smoothed_rate.alias("host_failure_rate"))

    joined = lookup_join_materialized(
        metrics, host_rates, ["host"], "left", DOCUMENT_KEY
    )
    host_rejected = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    is_accepted = ~col("rule_failed") & ~host_rejected
    return joined.select(
        *metrics.columns,
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        is_accepted.alias("kept"),
    )


def drop_rejected(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_document_quality``, preserving all input columns."""
    return exclude_documents(
        docs, evaluate_document_quality(docs, host, rules).filter(~col("kept"))
    )
