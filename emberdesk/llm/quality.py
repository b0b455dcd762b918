"""Document-level and host-level quality rules, using only DataFrame operations.

Failure rates are noisy for hosts with few documents, so each host's rate is shrunk towards the mean
across hosts, using a beta prior estimated from the corpus (empirical Bayes).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberdesk.llm.columns import WORD_PATTERN, unique_column_name, with_struct_fields
from emberdesk.llm.groups import GroupStats
from emberdesk.storage import stage

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Minimum and maximum effective sample size of the prior, in documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and their hosts."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.4
    word_lengths: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeated_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        n_words, (min_length, max_length) = F.col("n_words"), self.word_lengths
        max_dup_lines = self.max_duplicate_line_share * F.col("n_lines")
        return {
            **self.base_failures(),
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines") > max_dup_lines,
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add or replace the metrics used by the quality rules, computed over the full ``text``.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines containing a word), ``n_dup_lines`` (those that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a repeated trigram). All are 0 for a null or empty text.
    """
    words_col, lines_col, trigrams_col = (
        unique_column_name(docs, stem) for stem in ("words", "lines", "windows")
    )
    text = F.coalesce("text", F.lit(""))
    tokenized = docs.withColumns(
        {
            words_col: F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            lines_col: F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    ).withColumn(trigrams_col, _sorted_trigrams(F.col(words_col)))
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.concat_ws("", words_col)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size(lines_col),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col(trigrams_col)),
    }
    metrics = tokenized.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return metrics.drop(words_col, lines_col, trigrams_col)


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their ``start`` index, sorted so duplicates are adjacent."""

    def build_trigram(first_word: Column, start: Column) -> Column:
        text = F.concat_ws(
            " ", first_word, F.get(words, start + 1), F.get(words, start + 2)
        )
        return F.struct(text.alias("text"), start.alias("start"))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(F.transform(first_words, build_trigram))


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        previous = F.get(trigrams, index - 1)
        following = F.get(trigrams, index + 1)
        return (trigram["text"] == previous["text"]) | (
            trigram["text"] == following["text"]
        )

    starts = F.filter(trigrams, is_repeated)["start"]
    positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(positions))


def evaluate_quality_by_host(
    metrics: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Apply ``rules`` to the output of ``compute_text_metrics``, per document and per ``host``.

    A host is blocked if both its observed and its shrunk failure rate exceed the threshold. A
    document is ``kept`` if it passes every rule and its host is not blocked. ``metrics`` is
    materialized once, so drop the text column first unless it is needed.

    Adds or replaces ``base_failed``, ``failed_rules``, ``host_documents``, ``host_failure_rate``
    (after shrinkage), ``host_blocked`` and ``kept``. Documents with a null host are evaluated on
    document-level rules only. Duplicate rows are counted separately, and ids may be null. Empty
    input produces empty output.
    """
    host = F.col(host) if isinstance(host, str) else host
    failed_rules = [
        F.when(failed, F.lit(name)) for name, failed in rules.failures().items()
    ]
    base_failed = F.array_contains(F.array(*rules.base_failures().values()), True)
    host_col = unique_column_name(metrics, "host")
    stats_col = unique_column_name(metrics, "record")
    evaluated = stage(
        metrics.withColumns(
            {
                host_col: host,
                "base_failed": base_failed,
                "failed_rules": F.array_compact(F.array(*failed_rules)),
            }
        )
    )
    has_failed = F.size("failed_rules") > 0
    observed_rate = F.when(F.isnotnull("key"), F.col("failures") / F.col("n_rows"))
    host_stats = GroupStats.of(
        evaluated.groupBy(F.col(host_col).alias("key")).agg(
            F.count("*").alias("n_rows"), F.count_if(has_failed).alias("failures")
        ),
        mean=F.zeroifnull(F.avg(observed_rate)),
        variance=F.zeroifnull(F.var_samp(observed_rate)),
        noise=F.zeroifnull(F.avg(F.when(F.isnotnull("key"), 1 / F.col("n_rows")))),
    )
    alpha, beta = fit_beta_prior(
        *(host_stats.measures[name] for name in ("mean", "variance", "noise"))
    )

    n_docs = F.when(F.isnotnull(host_col), F.col(stats_col)["n_rows"])
    n_failures = F.col(stats_col)["failures"]
    shrunk_rate = (n_failures + alpha) / (n_docs + alpha + beta)
    exceeds_threshold = (
        F.least(shrunk_rate, n_failures / n_docs) > rules.max_host_failure_rate
    )
    is_blocked = F.coalesce(exceeds_threshold, F.lit(False))
    output_fields = F.struct(
        n_docs.alias("host_documents"),
        shrunk_rate.alias("host_failure_rate"),
        is_blocked.alias("host_blocked"),
        (~has_failed & ~is_blocked).alias("kept"),
    )
    joined = host_stats.attach(evaluated, F.col(host_col), stats_col, F.col("doc_id"))
    return with_struct_fields(joined, output_fields).drop(host_col, stats_col)


def fit_beta_prior(mean: float, variance: float, noise: float) -> tuple[float, float]:
    """Fit a beta prior (alpha, beta) to the observed host failure rates by the method of moments.

    ``noise`` is the mean of 1 / document count across hosts: the fraction of the maximum possible
    variance expected from sampling alone if all hosts had the same true rate.
    """
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    max_var = mean * (1 - mean)
    between_host_var = variance - max_var * noise
    strength = (
        max_var * (1 - noise) / between_host_var - 1
        if between_host_var > 0
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength
