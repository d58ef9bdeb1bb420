"""Prefix trie over conversations, used to measure shared prefixes and the training or caching cost they can save.

Each conversation is encoded as a *path*: a root id followed by its turn digests, so no text is shuffled. Paths are
range-partitioned into shards using sampled boundaries (*splitters*). A node that spans several shards must be a
prefix of the splitter between them, so the small trie of splitters (the *skeleton*) contains all such nodes and is
broadcast. Each shard computes all other nodes in a single pass over its paths and emits partial aggregates for the
skeleton nodes, which are merged afterwards.

Splitters include the conversation id, so even identical conversations are distributed across shards.

Very long conversations are split into fixed-size *bands* of turns. Each band is a separate path whose root
identifies all preceding turns, so bands are also distributed across shards. A boundary node is both the last node of
one band and the root of the next, and its two records are joined in a final step.
"""

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, groupby, islice, takewhile
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cograph.llm.batches import sliced_udf
from cograph.llm.columns import DIGEST_BYTES, digest, text_bytes
from cograph.llm.sharing import sharing
from cograph.plans.ranking import with_group_rank
from cograph.plans.salting import split_by_group_size
from cograph.plans.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_measuring,
)
from cograph.plans.shapes import max_parallelism

_ROOT_ID = bytes(DIGEST_BYTES)
_MIN_ID = -(1 << 63)

_TURNS_PER_BAND = 1024
_TURNS_PER_SHARD = 500_000
_MAX_SHARDS = 1 << 15
_MOST_SKELETON_NODES = 1 << 20
_SAMPLES_PER_SHARD = 16
_ROWS_PER_BATCH = 10_000

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODE_SCHEMA = pa.schema(
    dict.fromkeys(("node_id", "parent_id"), pa.binary())
    | dict.fromkeys(("conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS), pa.int64())
    | {"in_skeleton": pa.bool_(), "conv_ids": pa.list_(pa.int64())}
)
_ROOTS_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "top": pa.int64(), "root": pa.binary()}
)
_DIGESTS_SCHEMA = pa.schema({"node_id": pa.binary(), "ends_sha256": pa.string()})


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie stored as two DataFrames.

    ``nodes`` has one row per distinct prefix; a node's *members* are the conversations that start with that prefix.
    Its columns are ``node_id`` and ``parent_id`` (prefix digests), ``conv_id`` (the minimum member id), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, and two subtree totals that include the node itself:
    ``n_leaves`` and ``saved_tokens`` (the cost of each node's last turn times its member count minus one).

    ``endings`` has columns ``node_id, conv_ids``: the members that end at a node, in sorted, non-overlapping runs.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-joined ids that end at each node.

        Digests are not mergeable, so each node's runs are streamed through one task, a few at a time.
        """
        runs = self.endings.selectExpr(
            "node_id",
            "conv_ids[0] AS first",
            "binary(array_join(conv_ids, ',')) AS ids",
        )
        sorted_runs = (
            runs.repartition("node_id")
            .sortWithinPartitions("node_id", "first")
            .drop("first")
        )
        digests = sorted_runs.mapInArrow(
            lambda batches: _batches(_iter_node_digests(batches), _DIGESTS_SCHEMA),
            from_arrow_schema(_DIGESTS_SCHEMA),
        )
        return self.nodes.join(digests, "node_id", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    cost: Column | None = None,
    shards: int | None = None,
) -> PrefixTrie:
    """Build a prefix trie from ``conv_id, turn, role, text`` rows. Turns are equal if their role and full text match.

    ``conversations`` supplies additional ``conv_id`` values; those without turns end at the root. ``cost`` computes a
    turn's cost from its role and text, and defaults to the text's length in UTF-8 bytes. ``shards`` only affects
    partitioning, not the result.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. A null role or text is treated as empty,
    duplicate rows count as separate turns, and rows with a null ``conv_id`` are dropped. Other columns are ignored.
    With no conversations the trie is empty and has no root. There is no limit on turns per conversation.
    """
    steps = materialize(_build_steps(turns, cost))
    short_steps, long_steps = split_by_group_size(steps, "conv_id", _TURNS_PER_BAND - 1)
    bands = None if long_steps is None else _split_into_bands(long_steps)
    if conversations is not None:
        extra_ids = conversations.select(F.col("conv_id").cast("long")).where(
            "conv_id IS NOT NULL"
        )
        extra_ids = (
            extra_ids
            if bands is None
            else extra_ids.distinct().join(
                bands.where("top = 0"), "conv_id", "left_anti"
            )
        )
        short_steps = short_steps.unionByName(extra_ids, allowMissingColumns=True)
    paths = _pack_steps(
        short_steps.withColumn("top", F.lit(0).cast("long"))
    ).withColumn("root", F.lit(_ROOT_ID))
    paths = paths.withColumn(
        "below", F.lit(None).cast("struct<n_leaves: long, saved_tokens: long>")
    )
    trie = _build_forest(
        (
            paths
            if bands is None
            else paths.unionByName(_with_subtree_sums(bands, shards))
        ),
        shards,
    )
    drop_scratch_tables(steps)
    return (
        trie
        if bands is None
        else PrefixTrie(_merge_boundary_nodes(trie.nodes), trie.endings)
    )


def _build_forest(paths: DataFrame, shards: int | None) -> PrefixTrie:
    """Build one trie per ``root`` from ``conv_id, top, root, turns, costs, below`` rows; ``top`` is the root's depth.

    ``below`` is null if the conversation ends on this path. Otherwise it holds subtree sums to add to the last node.
    """
    spark = paths.sparkSession
    paths = paths.selectExpr(
        "root || turns AS path",
        "conv_id",
        "top",
        "array_prepend(costs, 0L) AS costs",
        "below",
    )
    paths, metrics = materialize_measuring(
        paths, nodes=F.zeroifnull(F.sum(F.size("costs")))
    )
    if shards is None:
        shards = min(
            max(max_parallelism(spark), math.ceil(metrics["nodes"] / _TURNS_PER_SHARD)),
            _MAX_SHARDS,
        )
    splitters = _splitters(paths, shards)
    with sharing(spark, _Skeleton.of(splitters)) as skeleton:
        shard = sliced_udf(
            lambda *keys: skeleton.value.shards_of(*keys),
            "int",
            F.col("path"),
            F.col("conv_id"),
        )
        partial_nodes = materialize(
            paths.select(shard.alias("shard"), *paths.columns)
            .repartitionById(len(splitters) + 1, "shard")
            .sortWithinPartitions("path", "conv_id")
            .mapInArrow(
                lambda batches: _batches(
                    skeleton.value.parts(batches), _PARTIAL_NODE_SCHEMA
                ),
                from_arrow_schema(_PARTIAL_NODE_SCHEMA),
            )
        )
    drop_scratch_tables(paths)
    return PrefixTrie(
        _aggregate_partial_nodes(partial_nodes),
        partial_nodes.where("size(conv_ids) > 0").select("node_id", "conv_ids"),
    )


def _build_steps(turns: DataFrame, cost: Column | None) -> DataFrame:
    """Return ``conv_id, step`` rows, where ``step`` is a struct of the turn's number, digest and cost."""
    role = F.coalesce("role", F.lit("")).cast("binary")
    cost = F.zeroifnull(F.length(text_bytes()) if cost is None else cost).cast("long")
    step = F.struct(
        "turn",
        digest(F.concat(digest(role), text_bytes())).alias("digest"),
        cost.alias("cost"),
    )
    return turns.select(F.col("conv_id").cast("long"), step.alias("step")).where(
        "conv_id IS NOT NULL"
    )


def _pack_steps(steps: DataFrame) -> DataFrame:
    """Aggregate steps into ``conv_id, top, turns, costs`` rows. Each group must fit in one band."""
    return (
        steps.groupBy("conv_id", "top")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .withColumn(
            "turns",
            F.unhex(
                F.concat_ws("", F.transform("steps", lambda step: F.hex(step.digest)))
            ),
        )
        .selectExpr("conv_id", "top", "turns", "steps.cost AS costs")
    )


def _split_into_bands(steps: DataFrame) -> DataFrame:
    """Split long conversations into one path per band. A full band is always followed by another, possibly empty.

    The task that chains a conversation's root ids reads only one digest per band.
    """
    ranked = with_group_rank(steps, "conv_id", ["step"])
    banded_steps = ranked.selectExpr(
        "conv_id", f"rank - 1 - (rank - 1) % {_TURNS_PER_BAND} AS top", "step"
    )
    last_bands = ranked.where("rank = group_rows").selectExpr(
        "conv_id", f"rank - rank % {_TURNS_PER_BAND} AS top"
    )
    bands = materialize(
        _pack_steps(banded_steps.unionByName(last_bands, allowMissingColumns=True))
    )
    roots = (
        bands.select("conv_id", "top", digest(F.col("turns")).alias("digest"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "top")
        .mapInArrow(
            lambda batches: _batches(_iter_band_roots(batches), _ROOTS_SCHEMA),
            from_arrow_schema(_ROOTS_SCHEMA),
        )
    )
    below_expr = f"IF(size(costs) = {_TURNS_PER_BAND}, (0L AS n_leaves, 0L AS saved_tokens), NULL) AS below"
    return materialize(
        bands.join(roots, ["conv_id", "top"]).selectExpr("*", below_expr)
    )


def _with_subtree_sums(bands: DataFrame, shards: int | None) -> DataFrame:
    """Aggregate each subtrie separately and propagate its sums to all earlier bands of its minimum ``conv_id``."""
    subtrie_roots = (
        _build_forest(bands.where("top > 0"), shards)
        .nodes.where("parent_id IS NULL")
        .withColumnRenamed("depth", "top")
    )
    deeper_bands_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.desc("top"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(deeper_bands_window)).alias(name)
            for name in ("n_leaves", "saved_tokens")
        )
    )
    join_keys = ["conv_id", "top"]
    band_sums = bands.select(*join_keys, "below").join(subtrie_roots, join_keys, "left")
    return bands.drop("below").join(
        band_sums.select(*join_keys, F.when(F.isnotnull("below"), sums).alias("below")),
        join_keys,
    )


def _merge_boundary_nodes(nodes: DataFrame) -> DataFrame:
    """Merge each boundary node's records: parent and sums from the upper band, id and child count from the lower."""
    is_boundary = F.expr(f"depth > 0 AND depth % {_TURNS_PER_BAND} = 0")
    upper = nodes.where(is_boundary & F.isnotnull("parent_id")).drop(
        "node_id", "n_children"
    )
    lower = nodes.where(is_boundary & F.isnull("parent_id")).select(
        "conv_id", "depth", "node_id", "n_children"
    )
    return nodes.where(~is_boundary).unionByName(
        upper.join(lower, ["conv_id", "depth"])
    )


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Return the ``path, conv_id`` lower bound of each shard after the first, evenly spaced in a turn-weighted sample.

    Very long splitters are truncated to bound the skeleton size, and then sort before all paths with that prefix.
    """
    max_bytes = DIGEST_BYTES * max(2, _MOST_SKELETON_NODES // shards)
    keys = paths.selectExpr(
        f"substring(path, 1, {max_bytes}) AS path",
        f"IF(length(path) < {max_bytes}, conv_id, {_MIN_ID}L) AS conv_id",
        "(xxhash64(conv_id, top) >>> 1) / length(path) AS lot",
    )
    sample = keys.orderBy("lot").limit(_SAMPLES_PER_SHARD * shards)
    ranges = sample.selectExpr(
        "(path, conv_id) AS key",
        f"ntile({shards}) OVER (ORDER BY path, conv_id) AS shard",
    )
    return sorted(
        {
            tuple(min_key)
            for _, min_key in ranges.where("shard > 1")
            .groupBy("shard")
            .agg(F.min("key"))
            .collect()
        }
    )


def _aggregate_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the partial aggregates of each skeleton node and fill in ``parent_conv_id`` for its children."""
    aggregations = [
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    ]
    skeleton = materialize(
        partial_nodes.where("in_skeleton")
        .groupBy("node_id", "parent_id", "depth")
        .agg(*aggregations)
    )
    return (
        partial_nodes.where("NOT in_skeleton")
        .unionByName(skeleton, allowMissingColumns=True)
        .join(
            F.broadcast(
                skeleton.selectExpr("node_id AS parent_id", "conv_id AS above")
            ),
            "parent_id",
            "left",
        )
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
        .select(
            "node_id", "parent_id", "conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS
        )
    )


@dataclass(slots=True)
class _Part:
    """One shard's partial aggregate for a node. ``children`` are complete except for their ``parent_conv_id``."""

    node_id: bytes
    parent_id: bytes | None
    conv_id: int
    depth: int
    cost: int
    in_skeleton: bool
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    conv_ids: list[int] = field(default_factory=list)
    children: list["_Part"] = field(default_factory=list)


@dataclass(frozen=True)
class _Skeleton:
    """The sorted splitters and the ids of all nodes on their paths."""

    splitters: list[tuple[bytes, int]]
    nodes: frozenset[bytes]

    @classmethod
    def of(cls, splitters: list[tuple[bytes, int]]) -> "_Skeleton":
        node_ids_per_path = (
            accumulate(_split_turn_digests(path), _child_id) for path, _ in splitters
        )
        return cls(splitters, frozenset().union(*node_ids_per_path))

    def shards_of(self, paths: pa.Array, conv_ids: pa.Array) -> pa.Array:
        keys = zip(paths.to_pylist(), conv_ids.to_pylist())
        return pa.array([bisect_right(self.splitters, key) for key in keys], pa.int32())

    def parts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield one row per shard and node from sorted ``shard, path, conv_id, top, costs, below`` batches."""
        for shard, conversations in groupby(_rows(batches), itemgetter(0)):
            yield from map(
                attrgetter(*_PARTIAL_NODE_SCHEMA.names),
                self._walk(shard, conversations),
            )

    def _walk(self, shard: int, conversations: Iterable[tuple]) -> Iterator[_Part]:
        """Traverse sorted paths depth-first, popping each node once it is no longer a prefix of the current path."""
        stack, previous_turns = [], []
        for _, path, conv_id, top, costs, subtree_sums in conversations:
            turns = _split_turn_digests(path)
            yield from _pop_nodes(
                stack, _count_shared_nodes(previous_turns, turns), for_good=True
            )
            if not stack:
                stack.append(
                    _Part(turns[0], None, conv_id, top, 0, turns[0] in self.nodes)
                )
            for turn, cost in islice(zip(turns, costs), len(stack), None):
                node_id = _child_id(stack[-1].node_id, turn)
                stack.append(
                    _Part(
                        node_id,
                        stack[-1].node_id,
                        conv_id,
                        top + len(stack),
                        cost,
                        node_id in self.nodes,
                    )
                )
            if subtree_sums is None:
                stack[-1].conv_ids.append(conv_id)
            else:
                stack[-1].n_convs += 1
                stack[-1].n_leaves += subtree_sums["n_leaves"]
                stack[-1].saved_tokens += subtree_sums["saved_tokens"]
            previous_turns = turns
        n_shared_with_next = (
            _count_shared_nodes(
                previous_turns, _split_turn_digests(self.splitters[shard][0])
            )
            if shard < len(self.splitters)
            else 0
        )
        yield from _pop_nodes(stack, n_shared_with_next, for_good=True)
        yield from _pop_nodes(stack, 0, for_good=False)


def _pop_nodes(stack: list[_Part], target_size: int, for_good: bool) -> Iterator[_Part]:
    """Pop nodes until ``target_size`` remain, adding each node's sums to its parent.

    ``for_good`` means the nodes do not continue into the next shard, so once-per-node counts are applied here. This
    shard has the node's last member, and members that end at a node sort first, so it sees a child if one exists.
    """
    while len(stack) > target_size:
        node = stack.pop()
        node.n_leaves += for_good and not node.n_convs
        node.n_convs += len(node.conv_ids)
        node.saved_tokens += (node.n_convs - for_good) * node.cost
        while node.children:
            node.children[-1].parent_conv_id = node.conv_id
            yield node.children.pop()
        if stack:
            parent = stack[-1]
            parent.conv_id = min(parent.conv_id, node.conv_id)
            parent.n_convs += node.n_convs
            parent.n_children += for_good
            parent.n_leaves += node.n_leaves
            parent.saved_tokens += node.saved_tokens
        if stack and not stack[-1].in_skeleton:
            stack[-1].children.append(node)
        else:
            yield node


def _split_turn_digests(path: bytes) -> list[bytes]:
    return [
        path[start : start + DIGEST_BYTES]
        for start in range(0, len(path), DIGEST_BYTES)
    ]


def _child_id(parent_id: bytes, turn: bytes) -> bytes:
    return hashlib.sha256(parent_id + turn).digest()[:DIGEST_BYTES]


def _count_shared_nodes(turns: list[bytes], other_turns: list[bytes]) -> int:
    """Return the length of the common prefix of two paths, including the root."""
    return sum(takewhile(bool, map(bytes.__eq__, turns, other_turns)))


def _iter_band_roots(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, bytes]]:
    for _, bands in groupby(_rows(batches), itemgetter(0)):
        root = _ROOT_ID
        for conv_id, top, band_digest in bands:
            yield conv_id, top, root
            root = _child_id(root, b"band" + band_digest)


def _iter_node_digests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bytes, str]]:
    for node_id, runs in groupby(_rows(batches), itemgetter(0)):
        hasher = hashlib.sha256(next(runs)[1])
        for _, ids in runs:
            hasher.update(b"," + ids)
        yield node_id, hasher.hexdigest()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)
