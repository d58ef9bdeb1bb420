"""Near-duplicate clustering with MinHash LSH, star-shaped candidate generation and exact Jaccard verification.

Each distinct text is assigned to one bucket per band. Each bucket generates a *star* of candidate pairs: its most
representative member (the hub) paired with every other member. The number of candidates is therefore linear rather
than quadratic in the bucket size. This first pass resolves nearly all buckets.

Two members can be similar even if neither is similar to the hub, so buckets that still span several clusters need
further passes. A text is pruned if too many of its shingles occur in no other cluster, which clears buckets caused by
shared boilerplate. The remaining members then serve as hubs, in larger batches each pass, and are compared with the
members outside the bucket's largest cluster. The result equals that of an all-pairs comparison within every bucket.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.llm.batches import sliced_udf
from cograph.llm.columns import digest, text_bytes
from cograph.llm.lookups import join_lookup_columns
from cograph.llm.shingle_sketch import PARITY_WORDS, SKETCH_SCHEMA, ShingleSketcher
from cograph.plans.contraction import component_labels
from cograph.plans.salting import salted_join
from cograph.plans.scratch import (
    drop_scratch_tables,
    eager_shuffle_cleanup,
    materialize,
    materialize_with_cleanup,
    row_count,
)
from cograph.plans.shapes import repartition_for_fanout, union_all

_BUCKET_KEYS = ["bucket", "size"]
_TILE_KEYS = ["bucket", "row", "column"]
_MEMBERS_PER_LANE = 256
_HUB_GROWTH = 32


def cluster_similar_documents(
    docs: DataFrame, sketcher: ShingleSketcher = ShingleSketcher(), percent: int = 80
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row, keeping the smallest id in each component.

    Two texts are linked if the Jaccard similarity of their shingle sets is at least ``percent`` percent. There are no
    false positives. ``sketcher`` determines the false negative rate; use more bands for a lower ``percent``.

    Null and empty texts have no shingles and are never linked. Rows with null or duplicate ids are clustered by their
    own text, so duplicate rows get the same result, and a cluster with only null ids is kept under a null id. Texts
    are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, got {percent}")
    texts = docs.select(
        "doc_id", digest(text_bytes()).alias("digest"), text_bytes().alias("text")
    )

    def compute() -> DataFrame:
        sketch = sliced_udf(sketcher.sketches, SKETCH_SCHEMA, F.col("text"))
        doc_sketches = materialize(
            texts.select("doc_id", "digest", sketch.alias("sketch"))
        )
        sketches = materialize(
            doc_sketches.filter("sketch.n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("own"), F.first("sketch").alias("sketch"))
            .select(
                F.monotonically_increasing_id().alias("id"), "digest", "own", "sketch.*"
            )
        )
        labels = _LinkSearch(texts, sketches, sketcher, percent).labels()
        linked = materialize(
            labels.join(sketches, "id").select("cluster_id", "digest", "own")
        )
        min_doc_ids = linked.groupBy("cluster_id").agg(F.min("own").alias("first"))
        labeled = join_lookup_columns(
            linked, min_doc_ids, cluster_id=F.col("cluster_id")
        ).select("digest", "first")
        components = sketches.join(labeled, "digest", "left").selectExpr(
            "digest", "coalesce(first, own) AS first"
        )
        return (
            salted_join(
                doc_sketches.select("doc_id", "digest", "sketch.n_shingles"),
                components,
                "digest",
                "left",
            )
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(first, doc_id) AS component_id"
            )
            .withColumn("kept", F.expr("doc_id <=> component_id"))
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        return materialize_with_cleanup(docs.sparkSession, compute)


class _LinkSearch:
    """Finds similarity links between distinct texts. Only texts whose ``sketches`` share a bucket are read again."""

    def __init__(
        self,
        texts: DataFrame,
        sketches: DataFrame,
        sketcher: ShingleSketcher,
        percent: int,
    ):
        self._sketcher, self._percent = sketcher, percent
        entries = sketches.select("id", F.explode("buckets").alias("bucket"))
        buckets = (
            entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        )
        self._members = materialize(
            join_lookup_columns(entries, buckets, bucket=F.col("bucket")).filter(
                "size IS NOT NULL"
            )
        )
        total_bucket_sizes = self._members.groupBy("id").agg(
            F.sum("size").alias("company")
        )
        self._sets = materialize(
            sketches.join(total_bucket_sizes, "id").selectExpr(
                "id", "digest", "company", "(n_shingles, parity) AS outline"
            )
        )
        matched = join_lookup_columns(
            texts, self._sets.select("digest", "id"), digest=F.col("digest")
        ).filter("id IS NOT NULL")
        self._texts = materialize(matched.select("id", "text").dropDuplicates(["id"]))

    def labels(self) -> DataFrame:
        """Return ``id, cluster_id`` for every distinct text with at least one link."""
        links = [self._confirmed(self._first_stars())]
        labels = component_labels(links[0])
        members = self._unsettled(labels)
        if not row_count(members):
            return labels
        minority = _get_minority_members(members)
        hub_start = 0
        while row_count(minority):
            hub_end = _HUB_GROWTH * max(1, hub_start)
            hubs = members.filter(
                F.pmod(F.xxhash64("id"), "size").between(hub_start, hub_end - 1)
            )
            links.append(
                self._confirmed(
                    self._further_stars(_with_cluster_ids(hubs, labels), minority)
                )
            )
            if row_count(links[-1]):
                labels = component_labels(union_all(links))
            minority = _filter_unmerged_members(
                minority.filter(F.col("size") > hub_end), labels
            )
            hub_start = hub_end
        return labels

    def _first_stars(self) -> DataFrame:
        """Return the initial ``hub, id`` candidate pairs.

        The hub is the member with the largest total bucket size, which tends to be the original of many variants.
        """
        hubs = (
            self._members.join(self._sets, "id")
            .groupBy(*_BUCKET_KEYS)
            .agg(F.expr("max((company, id)).id AS hub"))
        )
        pairs = materialize(
            _to_members(self._members, hubs)
            .filter("hub <> id")
            .select("hub", "id")
            .distinct()
        )
        with_hub_summary = salted_join(
            pairs, self._sets.selectExpr("id AS hub", "outline AS hub_outline"), "hub"
        )
        return (
            with_hub_summary.join(self._sets, "id")
            .filter(self._may_link())
            .select("hub", "id")
        )

    def _unsettled(self, labels: DataFrame) -> DataFrame:
        """Return the members that could still link two clusters, with their ``cluster_id``."""
        members = _filter_mixed_buckets(self._members.filter("size > 2"), labels)
        if not row_count(members):
            return members
        linkable_ids = self._outgoing(members.select("id", "cluster_id").distinct())
        return materialize(members.join(linkable_ids, "id"))

    def _outgoing(self, labeled: DataFrame) -> DataFrame:
        """Return the ``id`` of each text that shares enough shingles with other clusters to possibly link to one."""
        hashes = sliced_udf(self._sketcher.hash_lists, "array<long>", F.col("text"))
        shingle_sets = materialize(
            self._texts.join(labeled, "id").select(
                "id", "cluster_id", hashes.alias("hashes")
            )
        )
        postings = shingle_sets.select(
            "id", "cluster_id", F.explode("hashes").alias("shingle")
        )
        shingles = postings.groupBy("shingle").agg(
            F.expr("min(cluster_id) < max(cluster_id) AS is_common")
        )
        linkable_ids = materialize(
            join_lookup_columns(
                postings, shingles.filter("is_common"), shingle=F.col("shingle")
            )
            .groupBy("id")
            .agg(
                F.expr(
                    f"100 * count(is_common) >= {self._percent} * count(*) AS has_enough"
                )
            )
            .filter("has_enough")
            .select("id")
        )
        drop_scratch_tables(shingle_sets)
        return linkable_ids

    def _further_stars(self, hubs: DataFrame, minority: DataFrame) -> DataFrame:
        """Return ``hub, id`` candidate pairs between this pass's hubs and only the minority members of their buckets.

        Every cross-cluster pair contains a minority member, so it is covered once the other member becomes a hub.
        Both sides are hash-partitioned into blocks, and each pair of blocks is joined in its own tile.
        """
        members = hubs.withColumn("is_hub", F.lit(True))
        members = members.union(
            minority.withColumn("is_hub", F.lit(False)).select(members.columns)
        )
        layout = members.groupBy(*_BUCKET_KEYS).agg(
            F.expr(f"ceil(count_if(is_hub) / {_MEMBERS_PER_LANE}) AS rows"),
            F.expr(f"ceil(count_if(NOT is_hub) / {_MEMBERS_PER_LANE}) AS columns"),
        )
        layout = layout.filter("rows > 0 AND columns > 0")
        with_layout = materialize(
            _to_members(members, layout).join(self._sets.select("id", "outline"), "id")
        )
        left = with_layout.filter("is_hub").selectExpr(
            "bucket",
            "pmod(hash(id), rows) AS row",
            "explode(sequence(0, columns - 1)) AS column",
            *("id AS hub", "cluster_id AS hub_cluster_id", "outline AS hub_outline"),
        )
        right = with_layout.filter("NOT is_hub").selectExpr(
            "bucket",
            "explode(sequence(0, rows - 1)) AS row",
            "pmod(hash(id), columns) AS column",
            *("id", "cluster_id", "outline"),
        )
        left, right = (
            repartition_for_fanout(side, row_count(with_layout), *_TILE_KEYS)
            for side in (left, right)
        )
        pairs = left.join(right.hint("merge"), _TILE_KEYS).filter(
            "cluster_id <> hub_cluster_id"
        )
        return pairs.filter(self._may_link()).select("hub", "id").distinct()

    def _may_link(self) -> Column:
        """Build a prefilter on shingle counts and parity bits that never rejects a true link."""
        member = F.col("outline")
        hub = F.col("hub_outline")
        hamming = sum(
            F.bit_count(member.parity[word].bitwiseXOR(hub.parity[word]))
            for word in range(PARITY_WORDS)
        )
        min_difference = F.greatest(F.abs(member.n_shingles - hub.n_shingles), hamming)
        return (100 + self._percent) * min_difference <= (100 - self._percent) * (
            member.n_shingles + hub.n_shingles
        )

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        """Verify ``hub, id`` candidates on their full shingle sets and return the similar pairs as ``src, dst``."""
        candidates = materialize(candidates)
        if not row_count(candidates):
            return candidates.toDF("src", "dst")
        with_text = materialize(salted_join(candidates, self._texts, "id"))
        text_pairs = salted_join(with_text, self._texts.toDF("hub", "hub_text"), "hub")
        are_similar = partial(self._sketcher.are_similar, self._percent)
        is_link = sliced_udf(
            are_similar, "boolean", F.col("text"), F.col("hub_text")
        ).alias("is_link")
        links = materialize(
            text_pairs.select("hub", "id", is_link)
            .filter("is_link")
            .drop("is_link")
            .toDF("src", "dst")
        )
        drop_scratch_tables(with_text)
        return links


def _with_cluster_ids(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Set each member's current ``cluster_id`` from ``labels``, defaulting to its own ``id``."""
    labeled = members.drop("cluster_id").join(labels, "id", "left")
    return labeled.withColumn("cluster_id", F.coalesce("cluster_id", "id"))


def _get_minority_members(members: DataFrame) -> DataFrame:
    """Return the members outside their bucket's largest cluster, with that cluster's id in ``main``."""
    cluster_sizes = members.groupBy(*_BUCKET_KEYS, "cluster_id").count()
    largest = cluster_sizes.groupBy(*_BUCKET_KEYS).agg(
        F.expr("max((count, cluster_id)).cluster_id AS main")
    )
    return materialize(_to_members(members, largest).filter("cluster_id <> main"))


def _filter_unmerged_members(minority: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep members not yet merged into their main cluster, which may be relabeled but still contains ``main``."""
    relabeled = salted_join(
        minority, labels.toDF("main", "name"), "main", "left", row_count(labels)
    )
    return materialize(
        _with_cluster_ids(relabeled, labels)
        .filter("cluster_id <> coalesce(name, main)")
        .drop("name")
    )


def _filter_mixed_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that span more than one cluster, with their current ``cluster_id``."""
    labeled = _with_cluster_ids(members, labels)
    mixed = (
        labeled.groupBy(*_BUCKET_KEYS)
        .agg(F.expr("min(cluster_id) < max(cluster_id) AS is_mixed"))
        .filter("is_mixed")
    )
    return materialize(_to_members(labeled, mixed.drop("is_mixed")))


def _to_members(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join each bucket's row to its members, salting the join key in proportion to bucket size to avoid skew."""
    num_salts = f"ceil(size / {_MEMBERS_PER_LANE})"
    salted = buckets.selectExpr("*", f"explode(sequence(0, {num_salts} - 1)) AS lane")
    return (
        members.selectExpr("*", f"pmod(hash(id), {num_salts}) AS lane")
        .join(salted, [*_BUCKET_KEYS, "lane"])
        .drop("lane")
    )
