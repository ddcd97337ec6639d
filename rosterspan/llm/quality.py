"""Document quality filtering with adaptive thresholds per language and source.

Typical values vary between corpora: German words are longer than English ones, and source code has many symbols. Each
document is therefore compared with the quartiles for its own language and source, estimated from mergeable sketches,
and rejected if it is an outlier. Unlike a percentile cutoff, this rejects nothing from a clean group.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.llm.expressions import (
    WORD_PATTERN,
    index_range,
    let,
    text_hash,
    clean_text,
    extract_words,
)
from rosterspan.operators.groups import join_groups
from rosterspan.storage import broadcast_if_small, stage

GROUP_KEYS = ("lang", "source")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3


class Signal(NamedTuple):
    """A quality signal defined as a ratio of two counts. ``min_spread`` is a floor for its interquartile range."""

    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    def ratio(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Signal("n_symbols", "n_words", 0.03),
    "capitals": Signal("n_capitals", "word_chars", 0.06),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.15),
    "repetition": Signal("n_repeat_words", "n_words", 0.15),
}


class ThresholdConfig(NamedTuple):
    """Settings for deriving outlier thresholds from a group's quartiles.

    Thresholds lie ``reach`` interquartile ranges beyond the quartiles. Groups with fewer than ``min_documents``
    documents fall back to the quartiles of their language, then to those of the corpus. ``relative_error`` is the
    maximum relative error of each quartile estimate.
    """

    reach: float = 3.0
    min_documents: int = 100
    relative_error: float = 0.005


def assess_quality(
    docs: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Evaluate the quality rules on rows with ``doc_id``, ``text``, ``lang`` and ``source`` columns.

    Returns the columns of ``compute_quality_metrics``, ``violations`` (signals outside their thresholds) and ``kept``.
    A null language or source forms its own group. Null and empty texts fail the base rule, and there is no maximum
    length. Thresholds are inclusive. Duplicate rows and rows with null IDs are evaluated individually and all count
    toward the quartiles. Other columns are ignored, and empty input produces empty output.
    """
    metrics = stage(compute_quality_metrics(docs), "quality-counts")
    sketches = stage(build_quantile_sketches(metrics, config), "quality-sketches")
    thresholds = broadcast_if_small(
        stage(compute_thresholds(sketches, config), "quality-thresholds")
    )
    violations = (
        F.when(~signal.ratio().between(F.col(name)["low"], F.col(name)["high"]), name)
        for name, signal in SIGNALS.items()
    )
    return (
        join_groups(metrics, thresholds, GROUP_KEYS, "left")
        .select(
            *metrics.columns, F.array_compact(F.array(*violations)).alias("violations")
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("violations") == 0))
    )


def filter_by_quality(
    docs: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, with all columns unchanged."""
    join_keys = ["doc_id", *GROUP_KEYS, "text_hash"]
    rejected_keys = stage(
        assess_quality(docs, config)
        .where(~F.col("kept"))
        .select(*join_keys)
        .distinct(),
        "quality-rejects",
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), "doc_id", *GROUP_KEYS, text_hash()
    )
    return join_groups(
        keyed_docs, broadcast_if_small(rejected_keys), join_keys, "left_anti"
    ).select("row.*")


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute the per-document counts used by the quality rules, without a shuffle.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``base_failed`` flags documents that fail regardless of group: those with fewer than ``MIN_WORDS`` words, or with
    more than ``MAX_REPEAT_PERCENT`` percent of their words in repeated n-grams.
    """
    text = F.col("text")
    tokens = F.col("words")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(tokens, _count_repeated_words),
    }
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        docs.select("doc_id", *GROUP_KEYS, text_hash(), clean_text().alias("text"))
        .withColumns(
            {
                "words": extract_words(text),
                "lines": F.filter(
                    F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
                ),
            }
        )
        .select(
            "doc_id",
            *GROUP_KEYS,
            "text_hash",
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
        .withColumn("base_failed", (n_words < MIN_WORDS) | too_repetitive)
    )


def build_quantile_sketches(
    metrics: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Build a quantile sketch per language, source and ``signal`` from the documents that pass the base rule.

    ``n`` is the document count in each logarithmic bucket ``value`` (Masson, Rim and Lee, "DDSketch", 2019).
    Sketches merge by summing counts, so they are independent of partitioning and can be combined across corpora.
    """
    ratios = F.map_from_arrays(
        F.lit(list(SIGNALS)), F.array(*(signal.ratio() for signal in SIGNALS.values()))
    )
    log_step = 2 * math.log1p(config.relative_error)
    bucket_value = F.zeroifnull(F.exp(F.rint(F.log("value") / log_step) * log_step))
    return (
        metrics.where(~F.col("base_failed"))
        .select(*GROUP_KEYS, F.explode(ratios).alias("signal", "value"))
        .groupBy(*GROUP_KEYS, "signal", bucket_value.alias("value"))
        .agg(F.count("*").alias("n"))
    )


def compute_thresholds(
    sketches: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Compute each signal's ``low`` and ``high`` thresholds per language and source. Scans ``sketches`` three times."""
    reliable_quartiles = F.when(
        F.col("n_documents") >= config.min_documents, F.col("quartiles")
    )
    group_quartiles = _compute_quartiles(sketches, GROUP_KEYS).select(
        *GROUP_KEYS, reliable_quartiles.alias("of_group")
    )
    language_quartiles = _compute_quartiles(sketches, ["lang"]).select(
        "lang", reliable_quartiles.alias("of_language")
    )
    corpus_quartiles = _compute_quartiles(sketches, []).select("quartiles").scalar()
    return (
        join_groups(group_quartiles, language_quartiles, ["lang"])
        .select(
            *GROUP_KEYS,
            F.coalesce("of_group", "of_language", corpus_quartiles).alias("quartiles")
        )
        .select(
            *GROUP_KEYS, *(_compute_iqr_bounds(name, config.reach) for name in SIGNALS)
        )
    )


def _compute_quartiles(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys`` and compute the first and third quartiles of each signal."""

    def compute_quantile(name: str, probability: float) -> Column:
        return F.min(
            F.when(
                (F.col("signal") == name)
                & (F.col("rank") >= probability * F.col("total")),
                F.col("value"),
            )
        )

    window = Window.partitionBy(*keys, "signal")
    quartiles = (
        F.array(compute_quantile(name, 0.25), compute_quantile(name, 0.75)).alias(name)
        for name in SIGNALS
    )
    return (
        sketches.groupBy(*keys, "signal", "value")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "rank": F.sum("n").over(window.orderBy("value")),
                "total": F.sum("n").over(window),
            }
        )
        .groupBy(*keys)
        .agg(
            F.max("total").alias("n_documents"), F.struct(*quartiles).alias("quartiles")
        )
    )


def _compute_iqr_bounds(signal_name: str, iqr_multiplier: float) -> Column:
    signal = SIGNALS[signal_name]
    quartiles = F.col("quartiles")[signal_name]
    margin = iqr_multiplier * F.greatest(
        quartiles[1] - quartiles[0], F.lit(signal.min_spread)
    )
    lower_bound = quartiles[0] - margin if signal.two_sided else F.lit(0.0)
    return F.struct(
        lower_bound.alias("low"), (quartiles[1] + margin).alias("high")
    ).alias(signal_name)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(tokens[start + offset] for offset in range(WINDOW_WORDS))
        )
        return F.struct(ngram_hash.alias("content"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_ngrams, index + offset)["content"] for offset in (-1, 1)
            )
            return (ngram["content"] == prev_hash) | (ngram["content"] == next_hash)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.sort_array(
        F.transform(index_range(F.size(tokens) - WINDOW_WORDS + 1), build_ngram)
    )
    return let(let(ngrams, find_duplicate_starts), count_covered_words)
