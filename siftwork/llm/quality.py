"""Document quality filters with thresholds fitted per language and source.

Text statistics are computed once per row. Each metric is then aggregated with mergeable quantile sketches, so a group
of any size shuffles one sketch per task. A document fails a rule if it is an outlier relative to the interquartile
range (IQR) of its group. Unlike a percentile cutoff, this drops nothing from a group that has no outliers. Only
DataFrame operations are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.operators.skew import lookup_join
from siftwork.runtime import materialize

GROUP_COLUMNS = ("lang", "source")
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# The relative rank error of an approximate quartile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


@dataclass(frozen=True)
class QualityMetric:
    """A ratio of two ``measure_texts`` counts, with flags for whether low and high outliers fail.

    ``resolution`` is a floor on the IQR, for cases such as a metric whose values are mostly 0.
    """

    name: str
    ratio: tuple[str, str]
    resolution: float
    low_fails: bool = False
    high_fails: bool = True

    @property
    def value(self) -> Column:
        return F.try_divide(*self.ratio)


QUALITY_METRICS = (
    QualityMetric("word_length", ("word_chars", "n_words"), 0.6, low_fails=True),
    QualityMetric("symbols", ("n_symbols", "n_words"), 0.03),
    QualityMetric("duplicate_lines", ("n_dup_lines", "n_lines"), 0.12),
    QualityMetric("repeated_words", ("n_repeat_words", "n_words"), 0.08),
    QualityMetric("capitals", ("n_capitals", "word_chars"), 0.08),
    QualityMetric("non_letters", ("n_non_letters", "word_chars"), 0.08),
)


def judge_quality(
    docs: DataFrame,
    metrics: Sequence[QualityMetric] = QUALITY_METRICS,
    reach: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return the ``measure_texts`` counts, the ``failed_rules`` names and a ``kept`` flag for each document.

    A document is kept unless it is ``base_failed`` or outside the inclusive bounds from ``fit_thresholds``. A null
    text has no words and fails. A null language or source forms its own group. All rows are counted and returned,
    including duplicates. Columns other than ``(doc_id, text, lang, source)`` are ignored. Texts are never truncated.
    Empty input returns an empty result.
    """
    text_stats = materialize(measure_texts(docs))
    thresholds = materialize(fit_thresholds(text_stats, metrics, reach, min_documents))
    joined = lookup_join(
        text_stats,
        thresholds,
        GROUP_COLUMNS,
        ["doc_id", "word_chars"],
        nulls_match=True,
    )

    def flag_outlier(metric: QualityMetric) -> Column:
        bounds = F.col("bounds")[metric.name]
        return F.when(
            (metric.value < bounds.low) | (metric.value > bounds.high), metric.name
        )

    flagged = joined.select(
        *text_stats.columns,
        F.array_compact(F.array(*map(flag_outlier, metrics))).alias("failed_rules"),
    )
    return flagged.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and counts computed over each document's full text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    any repeated 8-gram. ``base_failed`` flags texts that are too short or too repetitive to be worth evaluating.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = docs.select(
        "doc_id",
        *GROUP_COLUMNS,
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("unusual"),
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("unusual", F.lit(SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("unusual", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("unusual", F.lit(r"\P{L}")),
    }
    text_stats = tokenized.select(
        "doc_id",
        *GROUP_COLUMNS,
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return text_stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def fit_thresholds(
    text_stats: DataFrame,
    metrics: Sequence[QualityMetric] = QUALITY_METRICS,
    reach: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return ``(lang, source, bounds)``, with each metric's ``low`` and ``high`` ``reach`` IQRs beyond its quartiles.

    Bounds are fitted on all documents that are not ``base_failed``. A group with fewer than ``min_documents`` of these
    falls back to the bounds of its language, or to the corpus-wide bounds if the language also has too few.
    """

    def compute_bounds(metric: QualityMetric) -> Column:
        quartiles = F.percentile_approx(metric.value, [0.25, 0.75], SKETCH_ACCURACY)
        margin = reach * F.greatest(
            quartiles[1] - quartiles[0], F.lit(metric.resolution)
        )
        low = F.when(F.lit(metric.low_fails), quartiles[0] - margin)
        high = F.when(F.lit(metric.high_fails), quartiles[1] + margin)
        return F.struct(low.alias("low"), high.alias("high")).alias(metric.name)

    can_fit = (F.count("*") >= min_documents) | (F.grouping("lang") == 1)
    agg_exprs = F.grouping_id().alias("level"), F.when(
        can_fit, F.struct(*map(compute_bounds, metrics))
    ).alias("bounds")
    rollup_bounds = materialize(
        text_stats.filter("not base_failed").rollup(*GROUP_COLUMNS).agg(*agg_exprs)
    )
    group_bounds = rollup_bounds.filter("level = 0").select(*GROUP_COLUMNS, "bounds")
    language_bounds = rollup_bounds.filter("level = 1").select(
        "lang", F.col("bounds").alias("of_language")
    )
    corpus_bounds = rollup_bounds.filter("level = 3").select("bounds").scalar()
    joined = lookup_join(
        group_bounds, language_bounds, ["lang"], ["source"], nulls_match=True
    )
    return joined.select(
        *GROUP_COLUMNS,
        F.coalesce("bounds", "of_language", corpus_bounds).alias("bounds"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Hashes rule out most texts; the rest have n-grams compared as strings."""
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    distinct_ngram_hashes = _let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: F.array_distinct(
            F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, REPEAT_WINDOW)))
        ),
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.text == F.get(sorted_ngrams, i - 1).text) | (
                ngram.text == F.get(sorted_ngrams, i + 1).text
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(dup_starts: Column) -> Column:
        increments = F.transform(
            dup_starts,
            lambda start, i: F.least(
                start - F.get(dup_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(distinct_ngram_hashes) == F.size(words) - (REPEAT_WINDOW - 1), 0)
        .otherwise(
            _let(
                _let(
                    F.sort_array(F.transform(starts, build_ngram)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it per array element."""
    return F.transform(F.array(value), func)[0]
