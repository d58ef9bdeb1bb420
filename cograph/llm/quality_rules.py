"""Quality rules whose thresholds are learned from each language and source, in built-in expressions only.

Long words are normal in German and symbols are normal in a code forum, so no single cutoff suits all.
One pass sketches, for each group, how often each measure occurs per word. The quartiles set both the place and the
width of the fences, and junk cannot move them far while it is less than a quarter of a group. A second pass joins
every document to its group's fences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.llm import quantile_sketch
from cograph.llm.columns import WORD_PATTERN, let, text_or_empty, with_struct_fields
from cograph.llm.lookups import join_lookup_columns, join_lookup_struct
from cograph.plans.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_REPEAT_WINDOW = 5
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_CAPITAL_RUN_PATTERN = r"\p{Lu}{2,}"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}\s]+"
_GROUP_KEYS = ("lang", "source")

# Each measure is one of the counts per word. All can be too high, and word length also too low.
MEASURES = {
    "word_length": "word_chars",
    "symbols": "n_symbols",
    "capitals": "n_capital_runs",
    "non_letters": "n_non_letter_runs",
    "duplicate_lines": "n_dup_lines",
}
_TWO_SIDED_MEASURES = ["word_length"]


def sketch_measures(docs: DataFrame) -> DataFrame:
    """A quantile sketch for each ``lang, source, measure``. Unions of such tables are valid sketches too.

    Every count enters with a half added, so that even what a group never has gets a spread: that of the rates
    which its texts are too short to tell from zero. Texts without words are left out.
    """
    counts = docs.select(*_GROUP_KEYS, F.inline(F.array(_counts(with_repeats=False))))
    measured = counts.select(
        *_GROUP_KEYS,
        "n_words",
        F.explode(_measure_count_map()).alias("measure", "occurrences"),
    )
    values = measured.withColumn(
        "value", F.expr("try_divide(occurrences + 0.5D, n_words)")
    )
    return quantile_sketch.build_sketch(values, [*_GROUP_KEYS, "measure"], "value")


def fit_thresholds(
    sketches: DataFrame, reach: float = 3.0, prior_documents: int = 20
) -> DataFrame:
    """``lang, source, fences``: for each measure, the limits ``reach`` quartile ranges beyond the quartiles.

    Every group's sketch is merged with ``prior_documents`` typical values of its language, and every language's
    with as many of the corpus. So each document of a group gives it a little more say.
    """
    sketches, keys = materialize(sketches), ["measure"]
    blended = quantile_sketch.merge(sketches, keys)
    for finer in _GROUP_KEYS:
        prior = quantile_sketch.winsorized_quantile_values(
            blended, keys, prior_documents
        ).groupBy(*keys)
        prior = prior.agg(F.collect_list(F.struct("bucket", "count")).alias("prior"))
        lent = join_lookup_columns(
            sketches.select(*keys, finer).distinct(),
            prior,
            **{name: F.col(name) for name in keys},
        )
        keys = [*keys, finer]
        own = sketches.select(*keys, "bucket", "count")
        blended = quantile_sketch.merge(
            own.union(lent.select(*keys, F.inline("prior"))), keys
        )
    margin = float(reach) * F.expr("third - first")
    low = F.when(F.col("measure").isin(_TWO_SIDED_MEASURES), F.col("first") - margin)
    fence = F.struct(
        "measure",
        F.greatest(low, F.lit(0.0)).alias("low"),
        (F.col("third") + margin).alias("high"),
    )
    quartiles = quantile_sketch.estimate_quantiles(
        blended, keys, first=0.25, third=0.75
    )
    return materialize(
        quartiles.groupBy(*_GROUP_KEYS).agg(
            F.sort_array(F.collect_list(fence)).alias("fences")
        )
    )


def evaluate_quality(docs: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Add or replace each text's counts, ``base_failed``, the names of its ``failed_measures``, and ``kept``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capital_runs``, ``n_non_letter_runs``,
    ``n_lines`` (those with a word), ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words`` (in a
    five-word window that occurs twice). ``base_failed`` marks fewer than ten words or over 20% repeated
    ones, so null and empty texts fail. A measure fails if its count lies beyond the fence by more than
    chance explains in a text of that length. A document is kept if it fails neither the base rule nor a measure.

    Thresholds are fitted to ``docs`` unless given; a group that they lack faces only the base rule. A null
    language or source is a group like any other, a value on a fence passes, repeated rows each count, ids
    are not read, and an empty table stays empty. Texts of any length are measured whole.
    """
    thresholds = (
        fit_thresholds(sketch_measures(docs)) if thresholds is None else thresholds
    )
    joined, found = join_lookup_struct(
        docs, thresholds, **{name: F.col(name) for name in _GROUP_KEYS}
    )
    # Behind a generator, the counts are not copied into later filters and computed again.
    counted = with_struct_fields(joined, F.explode(F.array(_counts(with_repeats=True))))
    crossed = F.filter(F.col(found).fences, _violates_threshold)
    verdicts = {
        "base_failed": F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
        "failed_measures": F.coalesce(crossed.measure, F.array()),
    }
    kept = F.expr("NOT base_failed AND size(failed_measures) = 0")
    return counted.withColumns(verdicts).withColumn("kept", kept).drop(found)


def filter_quality(docs: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with their columns unchanged."""
    judged = evaluate_quality(
        docs.select(*_GROUP_KEYS, "text", F.struct("*").alias("row")), thresholds
    )
    return judged.filter("kept").select("row.*")


def _counts(with_repeats: bool) -> Column:
    text = text_or_empty()

    def of(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_capital_runs": F.regexp_count(text, F.lit(_CAPITAL_RUN_PATTERN)),
            "n_non_letter_runs": F.regexp_count(text, F.lit(_NON_LETTER_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        }
        if with_repeats:
            counts["n_repeat_words"] = let(
                _word_ngrams(words), _count_words_in_repeated_ngrams
            )
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(all_words, lambda words: let(all_lines, lambda lines: of(words, lines)))


def _word_ngrams(words: Column) -> Column:
    firsts = F.slice(words, 1, F.greatest(F.size(words) - _REPEAT_WINDOW + 1, F.lit(0)))
    return F.transform(
        firsts,
        lambda _, at: F.concat_ws(
            " ", *(words[at + step] for step in range(_REPEAT_WINDOW))
        ),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Sort the windows to find those with a twin; each then covers the words since the previous such window."""

    def with_twin(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda one, at: one.words.isin(
                *(F.get(ordered, at + side).words for side in (-1, 1))
            ),
        )

    def covered(starts: Column) -> Column:
        gains = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    placed = F.transform(
        windows, lambda words, at: F.struct(words.alias("words"), at.alias("start"))
    )
    starts = F.sort_array(let(F.sort_array(placed), with_twin).start)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        let(starts, covered)
    )


def _measure_count_map() -> Column:
    return F.create_map(
        *(
            part
            for measure, count in MEASURES.items()
            for part in (F.lit(measure), F.col(count))
        )
    )


def _violates_threshold(fence: Column) -> Column:
    """The root of a count has a standard error of about a half, whatever the count. Two of them are allowed."""
    lowest, highest = (
        F.sqrt(rate * F.col("n_words")) for rate in (fence.low, fence.high)
    )
    return ~F.sqrt(_measure_count_map()[fence.measure]).between(lowest - 1, highest + 1)
