"""Document-level and host-level quality filtering. No Python runs on the executors.

If a host serves mostly low-quality pages, all its pages are dropped, including those that pass the rules. Failure
rates are noisy for small hosts, so each host's rate is shrunk towards a beta prior fitted to all hosts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from clickweave.llm.corpus import salted_join_groups, store, store_small, document_texts
from clickweave.llm.words import WORD_PATTERN

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Minimum and maximum prior strength as a document pseudo-count, so a few bad pages cannot get a host rejected.
_PRIOR_STRENGTH = 20.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Short or repetitive documents are rejected; all four rules affect the host failure rate."""

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure condition over the output of :func:`compute_document_metrics`."""
        return {
            "too_short": col("n_words") < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * col("n_words"),
            "symbol_heavy": 100 * col("n_symbols")
            > self.max_symbol_percent * col("n_words"),
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_duplicate_line_percent * col("n_lines"),
        }


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's metrics with ``base_failed``, ``host_failure_rate``, ``host_rejected`` and ``kept``.

    ``host`` is a column name or an expression, such as the host part of a URL. A null or empty text has no words and
    fails. A document with a null host has a null failure rate and is evaluated on the document-level rules only.
    """
    metrics = store(compute_document_metrics(docs, host, rules.window_words))
    host_stats = evaluate_hosts(metrics, rules).select(
        "host", "n_rows", "host_failure_rate", "host_rejected"
    )
    failures = rules.failures()
    base_failed = failures["too_short"] | failures["repetitive"]
    host_rejected = coalesce("host_rejected", lit(False))
    return salted_join_groups(metrics, host_stats, "host", "doc_id", "left").select(
        *metrics.columns,
        base_failed.alias("base_failed"),
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        (~base_failed & ~host_rejected).alias("kept"),
    )


def compute_document_metrics(
    docs: DataFrame, host: Column | str = "source", window_words: int = 5
) -> DataFrame:
    """Return each document's ``host``, ``n_words``, ``word_chars``, ``n_symbols`` and repetition metrics.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an n-gram of ``window_words`` words that is repeated within the text.
    """
    tokenized = document_texts(
        docs, host=col(host) if isinstance(host, str) else host
    ).withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _repeated_words(col("words"), window_words),
    }
    return tokenized.select(
        "doc_id",
        "host",
        *(expr.cast("long").alias(name) for name, expr in metrics.items()),
    )


def evaluate_hosts(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's ``n_rows``, per-rule and ``any_rule`` failure counts, smoothed rate and ``host_rejected``."""
    failures = rules.failures()
    failures["any_rule"] = greatest(*failures.values())
    failure_counts = (count_if(failed).alias(name) for name, failed in failures.items())
    by_host = metrics.filter("host IS NOT NULL").groupBy("host")
    host_stats = store_small(by_host.agg(F.count("*").alias("n_rows"), *failure_counts))
    prior_mean, prior_strength = _fit_beta_prior(host_stats)
    rate = (col("any_rule") + prior_mean * prior_strength) / (
        col("n_rows") + prior_strength
    )
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and strength (alpha + beta) by the method of moments.

    Hosts are weighted equally so that the largest cannot dominate the fit.
    """
    rate = col("any_rule") / col("n_rows")
    mean, variance, noise = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_rows"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if not variance or noise == 1:
        return mean or 0.0, min_strength
    # Intraclass correlation: the fraction of document-level variance due to the host, after removing sampling noise.
    intraclass_corr = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    return mean, max(1 / max(intraclass_corr, 1 / (max_strength + 1)) - 1, min_strength)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Spark would re-evaluate it for each array element."""
    return transform(array(value), body)[0]


def _repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by a repeated window of ``width`` words.

    Most texts have no duplicate window hashes and short-circuit to 0. Otherwise, sorting makes equal windows adjacent.
    """

    def hash_windows(hashes: Column) -> Column:
        starts = sequence(lit(0), size(hashes) - width)
        return transform(
            starts,
            lambda start: xxhash64(
                *(hashes[start + offset] for offset in range(width))
            ),
        )

    def build_window(window_hash: Column, start: Column) -> Column:
        window_words = array(*(words[start + offset] for offset in range(width)))
        return struct(
            window_hash.alias("hash"), window_words.alias("words"), start.alias("start")
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, idx: Column) -> Column:
            return _same_window(window, get(windows, idx - 1)) | _same_window(
                window, get(windows, idx + 1)
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, idx: least(start - get(starts, idx - 1), lit(width))
        )
        return aggregate(increments, lit(0), lambda acc, count: acc + count)

    def count_repeated_words(hashes: Column) -> Column:
        starts = _let(
            sort_array(transform(hashes, build_window)), find_duplicate_starts
        )
        return when(
            size(array_distinct(hashes)) < size(hashes),
            _let(starts, count_covered_words),
        ).otherwise(0)

    word_hashes = transform(words, lambda word: xxhash64(word))
    return when(
        size(words) > width, _let(_let(word_hashes, hash_windows), count_repeated_words)
    ).otherwise(0)


def _same_window(first: Column, second: Column) -> Column:
    return (first["hash"] == second["hash"]) & (first["words"] == second["words"])
