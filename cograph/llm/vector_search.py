"""Exact top-k inner product search, using one KD-tree per shard of vectors.

Vectors are shuffled once into spatially partitioned shards, and each shard's tree is materialized. Queries are
broadcast in blocks of bounded size, so only the matches are shuffled for each block. A query first searches a home
shard in its own region. The k-th score from that shard is then used as a lower bound in the other shards, pruning
every bounding box (including the root's) that cannot reach it.

Pruning is effective on low-dimensional or clustered data. On uniformly distributed high-dimensional vectors nearly
every leaf is scored, and the cost approaches O(queries * vectors), as for any exact search.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.llm.batches import sliced_udf, value_lengths
from cograph.llm.kd_tree import (
    LONG_OVERFLOW_MESSAGE,
    NO_SCORE,
    BELOW_RANGE_SCORE,
    KdTree,
    Regions,
)
from cograph.llm.sharing import iter_bounded_blocks, sharing
from cograph.plans.ranking import top_per_group
from cograph.plans.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_large,
    materialize_measuring,
    row_count,
)
from cograph.plans.shapes import empty_dataframe, union_all

_SAMPLES_PER_REGION = 64
_MAX_SAMPLE_COMPONENTS = 1 << 22
_TREE_ARRAYS = ("ids", "points", "low", "high")
_TREE_SCHEMA = "shard long, ids binary, points binary, low binary, high binary"
_MATCH_SCHEMA = "query long, query_id long, vec_id long, score long"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: float = 1024) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    The vector is null if the embedding is null or has a null or non-finite component. Otherwise, a component that
    overflows a long raises an error. Each input row produces one output row, and other columns are ignored.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * float(scale)
        in_long_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return F.when(in_long_range, F.floor(scaled)).otherwise(
            F.raise_error(LONG_OVERFLOW_MESSAGE)
        )

    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return embeddings.select(
        "vec_id",
        F.when(is_finite, F.transform("embedding", quantize_component)).alias("vector"),
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_components: int = 1 << 20,
    leaf_size: int = 128,
    block_components: int = 1 << 22,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` vectors, excluding the query's own id.

    Both inputs are ``vec_id, vector`` with integer components; other columns are ignored. Ties are broken by the
    smaller id, and a query with fewer than ``k`` candidates returns all of them. Shorter vectors are zero-padded.
    Rows with a null id, vector or component are dropped. Scores are exact, and an error is raised if a score in the
    result overflows a long. Duplicate vectors are separate candidates, while queries are deduplicated by id and
    vector. If either input is empty, so is the result. The last three parameters only affect how work is partitioned.
    """
    if k < 1 or leaf_size < 2:
        raise ValueError("k must be at least 1 and leaf_size at least 2")
    spark = vectors.sparkSession

    def compute() -> DataFrame:
        layout, trees = _build_trees(
            _filter_valid_vectors(vectors), shard_components, leaf_size
        )
        valid_queries = (
            _filter_valid_vectors(queries)
            .distinct()
            .withColumn("vector", F.slice("vector", 1, layout.width))
        )
        blocks = iter_bounded_blocks(
            valid_queries, F.lit(layout.width + k), block_components
        )
        results = [
            materialize_with_cleanup(
                spark, partial(_search_block, layout, trees, block, k)
            )
            for block in blocks
        ]
        return union_all(results or [empty_dataframe(spark, _RESULT_SCHEMA)])

    return materialize_with_cleanup(spark, compute)


@dataclass(frozen=True)
class _ShardLayout:
    """Partitioning of vectors with up to ``width`` components into ``regions``, each salted into ``parts`` shards."""

    width: int
    regions: Regions
    parts: int

    def shards_of(self, vectors: pa.ListArray, lots: pa.Array) -> pa.Array:
        lots = lots.to_numpy()
        return pa.array(
            self.regions.find(_to_matrix(vectors, self.width), lots) * self.parts
            + lots % self.parts
        )


@dataclass(frozen=True)
class _SearchPass:
    """One pass of a query block over either each query's home shard (``homes``) or all of its other shards."""

    ids: np.ndarray
    points: np.ndarray
    homes: np.ndarray
    floors: np.ndarray
    k: int
    at_home: bool

    def matches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search the trees in one partition, using the k-th scores from earlier trees as lower bounds."""
        lower_bounds = self.floors.copy()
        width = self.points.shape[1]
        for tree_row in (
            batch[row : row + 1] for batch in batches for row in range(batch.num_rows)
        ):
            query_indexes = np.flatnonzero(
                (self.homes == tree_row["shard"][0].as_py()) == self.at_home
            )
            if len(query_indexes):
                ids, *matrices = (
                    np.frombuffer(tree_row[name][0].as_py(), np.int64)
                    for name in _TREE_ARRAYS
                )
                tree = KdTree(ids, *(matrix.reshape(-1, width) for matrix in matrices))
                match_ids, scores = tree.search(
                    self.ids[query_indexes],
                    self.points[query_indexes],
                    lower_bounds[query_indexes],
                    self.k,
                )
                lower_bounds[query_indexes] = np.maximum(
                    lower_bounds[query_indexes], scores[:, -1]
                )
                hits = np.nonzero(scores != NO_SCORE)
                query_columns = {
                    "query": query_indexes[hits[0]],
                    "query_id": self.ids[query_indexes[hits[0]]],
                }
                yield pa.record_batch(
                    query_columns | {"vec_id": match_ids[hits], "score": scores[hits]}
                )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return rows.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _build_trees(
    vectors: DataFrame, shard_components: int, leaf_size: int
) -> tuple[_ShardLayout, DataFrame]:
    # Materialize a per-row salt (`lot`) so that duplicate rows spread evenly and retries assign the same shards.
    vectors = vectors.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
    vectors, metrics = materialize_measuring(vectors, width=F.max(F.size("vector")))
    width = max(1, metrics["width"] or 0)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        parallelism, math.ceil(row_count(vectors) * width / shard_components)
    )
    sample_size = min(
        2 * num_shards * _SAMPLES_PER_REGION - 1, _MAX_SAMPLE_COMPONENTS // width
    )
    sample = vectors.orderBy(F.xxhash64("lot")).limit(sample_size).toArrow()
    points = _to_matrix(sample["vector"].combine_chunks(), width)
    regions = Regions.of(points, sample["lot"].to_numpy(), _SAMPLES_PER_REGION)
    layout = _ShardLayout(width, regions, math.ceil(num_shards / len(regions)))
    shard_id = sliced_udf(layout.shards_of, "long", F.col("vector"), F.col("lot"))
    by_shard = vectors.select(shard_id.alias("shard"), "vec_id", "vector").groupBy(
        "shard"
    )
    return layout, materialize_large(
        by_shard.applyInArrow(
            lambda rows: _build_tree(rows, width, leaf_size), _TREE_SCHEMA
        )
    )


def _build_tree(rows: pa.Table, width: int, leaf_size: int) -> pa.Table:
    tree = KdTree.of(
        rows["vec_id"].to_numpy(),
        _to_matrix(rows["vector"].combine_chunks(), width),
        leaf_size,
    )
    return pa.table(
        {"shard": rows["shard"][:1]}
        | {name: [getattr(tree, name).tobytes()] for name in _TREE_ARRAYS}
    )


def _search_block(
    layout: _ShardLayout, trees: DataFrame, block: pa.Table, k: int
) -> DataFrame:
    ids, vectors = (block[name].combine_chunks() for name in ("vec_id", "vector"))
    home_shards = layout.shards_of(vectors, ids).to_numpy()
    lower_bounds = np.full(len(ids), NO_SCORE)
    home_pass = _SearchPass(
        ids.to_numpy(),
        _to_matrix(vectors, layout.width),
        home_shards,
        lower_bounds,
        k,
        at_home=True,
    )
    home_matches = _best(trees, home_pass)
    kth_scores = (
        home_matches.filter(F.col("rank") == k).select("query", "score").toArrow()
    )
    lower_bounds[kth_scores["query"].to_numpy()] = kth_scores["score"].to_numpy()
    checked_score = F.when(
        F.col("score") > BELOW_RANGE_SCORE, F.col("score")
    ).otherwise(F.raise_error(LONG_OVERFLOW_MESSAGE))
    top_matches = _best(
        trees,
        replace(home_pass, floors=lower_bounds, at_home=False),
        home_matches.drop("rank"),
    )
    return top_matches.select(
        "query_id", F.col("rank").cast("int"), "vec_id", checked_score.alias("score")
    )


def _best(
    trees: DataFrame, search_pass: _SearchPass, *previous_matches: DataFrame
) -> DataFrame:
    with sharing(trees.sparkSession, search_pass) as broadcast_pass:
        matches = trees.mapInArrow(
            lambda batches: broadcast_pass.value.matches(batches), _MATCH_SCHEMA
        )
        return materialize(
            top_per_group(
                union_all([matches, *previous_matches]),
                ["query"],
                [F.desc("score"), "vec_id"],
                search_pass.k,
            )
        )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < value_lengths(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
