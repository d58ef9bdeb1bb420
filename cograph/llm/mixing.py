"""Mix sources to target weights by upsampling and downsampling documents, using only built-in expressions.

Document sizes are summed per source and converted to sampling rates. Each document then appears ``floor(rate)``
times, plus once more if its seeded hash is below the fractional part of the rate. Only aggregates are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.llm.columns import WORD_PATTERN, text_or_empty
from cograph.llm.lookups import join_lookup_columns
from cograph.plans.ranking import with_rank
from cograph.plans.scratch import materialize, materialize_with_cleanup

Weights = Mapping[str | None, float] | Sequence[float]

_RANDOM_BITS = 53


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 2.0,
    size: Column | None = None,
) -> DataFrame:
    """Allocate ``budget`` times the corpus size by weight, returning ``source, source_size, weight, target, rate``.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence assigned round-robin
    to the sources in code point order, nulls last. Each target is capped at ``max_rate`` times its source's size,
    and the excess is redistributed to the other sources. ``size`` is the document size, by default its word count.

    A source of size 0 gets a target and rate of 0. Duplicate rows are counted separately, other columns are ignored,
    and empty input produces an empty plan.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(budget, max_rate, *values) < 0:
        raise ValueError(
            "weights must be given, and weights, budget and max_rate must not be negative"
        )

    def compute() -> DataFrame:
        sizes = docs.groupBy("source").agg(
            F.sum(_document_size(size)).alias("source_size")
        )
        sources = materialize(_with_weights(sizes, weights))
        cap = F.col("source_size") * float(max_rate)
        targets = sources.withColumn(
            "target", F.least(cap, _allocate_budget(sources, cap, budget))
        )
        return targets.withColumn(
            "rate", F.zeroifnull(F.try_divide("target", "source_size"))
        )

    return materialize_with_cleanup(docs.sparkSession, compute)


def assign_copies(
    docs: DataFrame, plan: DataFrame, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Add or replace each document's ``size`` and ``copies``, and its source's ``source_size``, ``target`` and ``rate``.

    The extra copy depends only on the seed, id and text, so reruns are deterministic and duplicate rows get the same
    count. A source meets its target in expectation; with n equally sized documents, the standard error is at most
    ``source_size / sqrt(4 n)``. Null ids, texts and sources are treated as ordinary values, and sources missing from
    the plan get no copies. Documents are never split, regardless of length, and empty input produces an empty result.
    """
    rates = plan.select("source", "source_size", "target", "rate")
    with_rates = join_lookup_columns(
        docs.withColumn("size", _document_size(size)), rates, source=F.col("source")
    )
    doc_hash = F.xxhash64(F.lit(seed).cast("long"), "doc_id", "text")
    uniform_sample = F.shiftrightunsigned(doc_hash, 64 - _RANDOM_BITS) / float(
        1 << _RANDOM_BITS
    )
    copies = F.floor("rate") + (uniform_sample < F.col("rate") - F.floor("rate")).cast(
        "long"
    )
    return with_rates.withColumn("copies", F.zeroifnull(copies))


def mix_sources(
    docs: DataFrame, plan: DataFrame, numbered: bool = True, seed: int = 0
) -> DataFrame:
    """Replicate each row, with all its columns, the number of times given by :func:`assign_copies`.

    If ``numbered``, add or replace a 1-based ``copy`` column.
    """
    with_counts = assign_copies(
        docs.select("doc_id", "text", "source", F.struct("*").alias("row")),
        plan,
        seed=seed,
    )
    copies = with_counts.filter("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    if numbered:
        copies = copies.withColumn("row", F.col("row").withField("copy", F.col("copy")))
    return copies.select("row.*")


def _document_size(size: Column | None) -> Column:
    return F.zeroifnull(
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)) if size is None else size
    ).cast("long")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    cyclic_weight = F.lit([float(weight) for weight in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]
    return (
        with_rank(sources, [F.asc_nulls_last("source")])
        .withColumn("weight", cyclic_weight)
        .drop("rank")
    )


def _allocate_budget(sources: DataFrame, cap: Column, budget: float) -> Column:
    """Allocate the budget by weight, redistributing the excess from capped sources until no more reach their cap."""
    share, prev_num_capped = F.lit(0.0), -1
    while True:
        is_capped = share >= cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return share
        share = F.col("weight") * remaining_budget / uncapped_weight
        prev_num_capped = num_capped
