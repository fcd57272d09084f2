"""Document-level and host-level quality rules, implemented with built-in Spark functions only.

A host with mostly low-quality content is rejected entirely, including documents that pass the
rules. Failure rates from small samples are unreliable, so each host's rate is first shrunk towards
the mean across hosts, using a beta prior fitted to the corpus.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, sha1, split, unhex

from seqfeed.llm.corpus import (
    WORD_PATTERN,
    repartition_if_small,
    select_document_texts,
    words,
)
from seqfeed.operators.joins import fits_broadcast, skew_safe_join
from seqfeed.session import materialize, materialize_to_parquet

# Bounds on the prior's effective sample size, in documents, whatever the variance between hosts.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0

_SYMBOL_PATTERN = "[#*$%&|<>]"

# Sort each text's three-word windows so that duplicates are adjacent.
_SORTED_WINDOWS_EXPR = """
    sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> struct(concat_ws(' ', word, words[i + 1], words[i + 2]) AS phrase, i AS start)
    ))"""
_REPEATED_STARTS_EXPR = """
    sort_array(filter(
        windows,
        (this, i) -> this.phrase = get(windows, i - 1).phrase
                  OR this.phrase = get(windows, i + 1).phrase
    ).start)"""
# Count each repeated window's words only up to the start of the next, so overlaps count once.
_COVERED_WORDS_EXPR = """
    aggregate(
        transform(starts, (start, i) -> least(get(starts, i + 1) - start, 3)),
        0L,
        (total, n) -> total + n
    )"""


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds. Percentages are of a text's words, word characters and lines, in order."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the ``compute_text_signals`` output."""

        def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
            return 100 * col(count_col) > percent * col(total_col)

        return {
            "too_short": col("n_words") < self.min_words,
            "repetitive": exceeds_percent(
                "n_repeat_words", self.max_repeat_percent, "n_words"
            ),
            "symbol_heavy": exceeds_percent(
                "n_symbols", self.max_symbol_percent, "word_chars"
            ),
            "repeats_lines": exceeds_percent(
                "n_dup_lines", self.max_dup_line_percent, "n_lines"
            ),
        }


class BetaPrior(NamedTuple):
    """A beta prior on failure rates, parameterized by its mean and strength (alpha + beta)."""

    mean: float
    strength: float

    def shrink(self, failures: Column, trials: Column) -> Column:
        """Return the posterior mean of the failure rate."""
        return (failures + self.mean * self.strength) / (trials + self.strength)


def evaluate_document_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's signals, per-rule failure flags, host-level result and ``kept`` flag.

    A short or repetitive text is marked ``base_failed`` and never kept. Other documents are kept
    unless their host is rejected; all four rules count towards a host's failure rate. For a URL
    column, pass ``try_parse_url(url, 'HOST')`` as ``host``.

    A null or empty text has no words and is too short. A document with a null host skips the host
    check and has a null ``host_failure_rate``. A value equal to a threshold passes. Rows with a
    null ``doc_id`` are dropped, duplicate rows count once, and other columns are ignored.
    """
    host = col(host) if isinstance(host, str) else host
    corpus = repartition_if_small(
        select_document_texts(docs, host.cast("string").alias("host"))
    )
    # Hash the host into a fixed-width join key so that long names do not inflate the lookup table.
    signals_df = compute_text_signals(corpus).withColumn(
        "host_key", unhex(sha1("host"))
    )
    flagged_df = materialize_to_parquet(signals_df, "quality-signals").withColumns(
        rules.failures()
    )
    host_stats = evaluate_host_quality(flagged_df, rules, by="host_key")
    host_lookup = host_stats.select("host_key", "host_failure_rate", "host_rejected")
    return (
        skew_safe_join(
            flagged_df,
            host_lookup,
            "host_key",
            "xxhash64(doc_id)",
            fits_broadcast(host_lookup),
        )
        .drop("host_key")
        .fillna({"host_rejected": False})
        .withColumn("base_failed", expr("too_short OR repetitive"))
        .withColumn("kept", expr("NOT base_failed AND NOT host_rejected"))
    )


def compute_text_signals(corpus: DataFrame) -> DataFrame:
    """Replace ``text`` with the counts used by the quality rules, without a shuffle."""
    passthrough_cols = [name for name in corpus.columns if name != "text"]
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    return (
        corpus.withColumns({"words": words("text"), "lines": lines})
        .withColumn("windows", expr(_SORTED_WINDOWS_EXPR))
        .withColumn("starts", expr(_REPEATED_STARTS_EXPR))
        .selectExpr(
            *passthrough_cols,
            "bigint(size(words)) AS n_words",
            "bigint(length(array_join(words, ''))) AS word_chars",
            f"bigint(regexp_count(text, '{_SYMBOL_PATTERN}')) AS n_symbols",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"{_COVERED_WORDS_EXPR} AS n_repeat_words",
        )
    )


def evaluate_host_quality(
    flagged_df: DataFrame, rules: QualityRules = QualityRules(), by: str = "host"
) -> DataFrame:
    """Count failures per host and rule, and reject hosts whose smoothed failure rate is too high.

    ``flagged_df`` must have one flag column per rule, as returned by ``evaluate_document_quality``.
    """
    rule_names = list(rules.failures())
    host_stats = materialize(
        flagged_df.filter(col(by).isNotNull())
        .groupBy(by)
        .agg(
            count("*").alias("n_docs"),
            count_if(expr(" OR ".join(rule_names))).alias("n_failed"),
            *(count_if(name).alias(f"n_{name}") for name in rule_names),
        )
    )
    smoothed_rate = fit_prior(host_stats).shrink(col("n_failed"), col("n_docs"))
    return host_stats.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to ``n_failed`` out of ``n_docs`` by the method of moments.

    Hosts are weighted equally, so a very large host cannot dominate the prior. The variance of the
    observed rates is ``mean * (1 - mean) * (noise + (1 - noise) / (strength + 1))``, where
    ``noise`` is the mean of ``1 / n_docs``.
    """
    mean, variance, noise = host_stats.selectExpr(
        "avg(n_failed / n_docs)", "var_samp(n_failed / n_docs)", "avg(1 / n_docs)"
    ).first()
    if not variance or noise == 1:
        return BetaPrior(mean or 0.0, MAX_PRIOR_STRENGTH)
    overdispersion = variance / (mean * (1 - mean)) - noise
    strength = (
        (1 - noise) / overdispersion - 1 if overdispersion > 0 else MAX_PRIOR_STRENGTH
    )
    return BetaPrior(mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH))
