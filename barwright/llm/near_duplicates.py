"""Cluster near-duplicate documents with a Jaccard similarity join on their word shingle sets.

1. Documents with identical shingle sets are deduplicated, so exact duplicates add no further cost.
2. Sets that share a node of the LSH :mod:`forest` become candidates. A candidate is pruned if it
   has too many unique shingles (found in no other candidate) to reach the threshold. This empties
   the hot nodes caused by common boilerplate.
3. Candidates of equal size that differ only in unique shingles form a family, e.g. templated pages
   with different dates or serial numbers. They are equally similar to every other set, so only one
   representative per family is compared.
4. Each representative is assigned to a block, usually the same one as the sets it collides with. A
   tile is a pair of blocks that share a node, and contains only the sets in those shared nodes.
   Each candidate pair therefore falls in exactly one tile, however many trees generate it, and a
   very large cluster is spread over many tiles.
5. Each tile is verified exactly using matrix products. It emits each set's link count and one edge
   into its connected component, so pairs are never materialized as rows.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from barwright.llm import forest, overlaps
from barwright.llm.batches import (
    bounded_sample,
    select_id_and_text,
    split_batches,
    exclude_doc_ids,
)
from barwright.operators.graph import connected_components
from barwright.operators.skew import (
    broadcast_if_small,
    salted_join,
    with_group_aggregate,
)
from barwright.sources.scratch import checkpoint_to_parquet


class SimilarityJoinConfig(NamedTuple):
    """Matching and partitioning settings for the similarity join.

    ``target_recall`` is the probability of finding a pair exactly at the threshold; recall is
    higher for more similar pairs. Prefix depths are tuned on ``tuning_sets`` signatures. A block
    holds about ``block_sets`` sets or ``block_bytes`` of text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.9999
    tuning_sets: int = 10_000
    block_sets: int = 1_500
    block_bytes: int = 4 << 20


def cluster_near_duplicates(
    docs: DataFrame, joining: SimilarityJoinConfig = SimilarityJoinConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, cluster id (``class_id``) and link count (``n_links``).

    Two rows are linked if their similarity is at least the threshold, which includes exact
    duplicates. A cluster is a connected component, identified by its smallest ``doc_id``.

    A row with a null id, null text or no words has no links and forms a singleton cluster.
    Repeated rows count as exact duplicates. Ids should be unique: if one id has several texts,
    the first in sort order is used for the search. Other columns are ignored.
    """
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    signatures = checkpoint_to_parquet(
        forest.compute_signatures(texts, joining.shingle_words), "signatures"
    )
    sets = signatures.groupBy("digest", "signature").agg(
        F.min("doc_id").alias("set_id"),
        count("*").alias("copies"),
        F.max("bytes").alias("bytes"),
    )
    sets = checkpoint_to_parquet(sets, "sets")

    members = _get_node_members(sets, joining)
    candidates = _get_candidate_texts(members, texts)
    variants = checkpoint_to_parquet(
        _find_variants(candidates, sets, joining), "variants"
    )
    linked_sets = _find_linked_sets(variants, members, candidates, joining)

    set_clusters = sets.join(linked_sets, "set_id", "left").selectExpr(
        "digest",
        "coalesce(root, set_id) AS root",
        "copies - 1 + coalesce(links, 0) AS links",
    )
    set_clusters = set_clusters.filter("links > 0")
    linked_docs = salted_join(
        signatures.select("doc_id", "digest"),
        set_clusters,
        ["digest"],
        "inner",
        "doc_id",
    )
    linked_docs = linked_docs.groupBy("doc_id").agg(
        expr("min(root) root"), expr("max(links) links")
    )
    return (
        select_id_and_text(docs)
        .join(linked_docs, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(root, doc_id) AS class_id",
            "coalesce(links, 0) AS n_links",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, joining: SimilarityJoinConfig = SimilarityJoinConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, choosing the smallest ``doc_id``."""
    clusters = cluster_near_duplicates(docs, joining).filter("n_links > 0")
    row_counts = clusters.groupBy("doc_id", "class_id").count()
    duplicates = checkpoint_to_parquet(
        row_counts.filter("doc_id != class_id OR count > 1"), "surplus"
    )
    unique_docs = exclude_doc_ids(docs, duplicates)
    repeated_roots = duplicates.filter("doc_id = class_id")
    repeated_docs = docs.join(
        broadcast_if_small(repeated_roots.select("doc_id")), "doc_id", "left_semi"
    )
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id"]))


def _get_node_members(sets: DataFrame, joining: SimilarityJoinConfig) -> DataFrame:
    """Return a row per ``node`` and ``set_id`` for LSH nodes with multiple members.

    ``least`` is the minimum hash of the node's set ids.
    """
    sample = bounded_sample(sets, joining.tuning_sets, sets.count(), "digest").select(
        "signature"
    )
    collision_counts = forest.count_collisions(
        sample.toArrow()["signature"].to_pylist()
    )
    depths = forest.tune_prefix_depths(
        collision_counts, joining.threshold, joining.target_recall
    )

    members = sets.select("set_id", explode(forest.nodes(depths)).alias("node"))
    # Hash order is random, so a hot node likely holds the minimum of all its members' neighbours.
    set_hash = xxhash64("set_id")
    nodes = members.groupBy("node").agg(
        F.min(set_hash).alias("least"), count("*").alias("size")
    )
    shared_nodes = checkpoint_to_parquet(nodes.filter("size > 1").drop("size"), "nodes")
    # Both sides are read directly from storage, so AQE can split a hot node's skewed partition.
    return checkpoint_to_parquet(members.join(shared_nodes, "node"), "members")


def _get_candidate_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``text`` of each candidate set, filtering out all other documents."""
    candidate_ids = broadcast_if_small(members.select("set_id").distinct())
    candidates = texts.withColumnRenamed("doc_id", "set_id").join(
        candidate_ids, "set_id", "left_semi"
    )
    return checkpoint_to_parquet(
        candidates.groupBy("set_id").agg(F.min("text").alias("text")), "candidates"
    )


def _find_variants(
    candidates: DataFrame, sets: DataFrame, joining: SimilarityJoinConfig
) -> DataFrame:
    """Return the candidates whose fraction of shared shingles is at least the threshold.

    Each row has ``copies``, ``bytes`` and a ``family`` key made up of the set's ``size``, the
    number of shingles ``shared`` with any other candidate, and two checksums of those shingles.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = forest.shingle_sets(batch["text"], joining.shingle_words)
            set_ids = np.repeat(batch["set_id"].to_numpy(), shingle_sets.lengths)
            yield pa.record_batch(
                {"shingle": shingle_sets.values.view(np.int64), "set_id": set_ids}
            )

    shingles = candidates.mapInArrow(explode_shingles, "shingle long, set_id long")
    set_id_if_unique = expr("if(count(*) = 1, min(set_id), NULL) AS set_id")
    unique_shingles = (
        shingles.groupBy("shingle").agg(set_id_if_unique).filter("set_id IS NOT NULL")
    )
    # Subtract the unique shingles from the full set to avoid a join on the shared ones.
    terms = shingles.withColumn("sign", lit(1)).union(
        unique_shingles.withColumn("sign", lit(-1))
    )
    family_key = struct(
        expr("count_if(sign > 0) AS size"),
        expr("sum(sign) AS shared"),
        expr("bit_xor(shingle) AS parity"),
        expr("sum(sign * (shingle >> 32)) AS total"),
    )
    variants = terms.groupBy("set_id").agg(family_key.alias("family"))
    variants = variants.filter(expr("family.shared / family.size") >= joining.threshold)
    return variants.join(sets.select("set_id", "copies", "bytes"), "set_id")


def _find_linked_sets(
    variants: DataFrame,
    members: DataFrame,
    candidates: DataFrame,
    joining: SimilarityJoinConfig,
) -> DataFrame:
    """Return each set with ``links`` to documents in other sets, and its cluster ``root``."""
    families = variants.groupBy("family").agg(
        expr("min(set_id) set_id"), expr("sum(copies) copies"), expr("max(bytes) bytes")
    )
    families = checkpoint_to_parquet(families, "families")
    block_assignments = _assign_blocks(
        members.join(families, "set_id", "left_semi"), families, joining
    )
    edges = checkpoint_to_parquet(
        _verified(_replicate_to_tiles(block_assignments, candidates), joining), "links"
    )
    link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("outside"))
    roots = connected_components(edges.select("set_id", "parent")).toDF(
        "set_id", "root"
    )

    is_family_linked = (
        expr("family.shared / (2 * family.size - family.shared)") >= joining.threshold
    )
    family_clusters = (
        families.join(link_counts, "set_id", "left")
        .join(roots, "set_id", "left")
        .select(
            "family",
            "outside",
            when(is_family_linked, col("copies")).alias("inside"),
            coalesce("root", "set_id").alias("root"),
        )
    )
    set_clusters = salted_join(
        variants, family_clusters, ["family"], "inner", "set_id"
    ).selectExpr(
        "set_id", "root", "coalesce(outside, 0) + coalesce(inside - copies, 0) AS links"
    )
    return set_clusters.filter("links > 0")


def _assign_blocks(
    members: DataFrame, sets: DataFrame, joining: SimilarityJoinConfig
) -> DataFrame:
    """Return each set's ``copies``, ``block`` and the blocks it shares a node with (``meets``)."""
    buckets = members.groupBy("set_id").agg(F.min("least").alias("home"))
    buckets = buckets.join(sets.select("set_id", "copies", "bytes"), "set_id")
    weight = greatest("bytes", lit(joining.block_bytes // joining.block_sets)).cast(
        "long"
    )
    buckets = with_group_aggregate(
        buckets, ["home"], "load", F.sum, weight, spread_by="set_id"
    )
    salt = pmod(xxhash64("home", "set_id"), ceil(col("load") / joining.block_bytes))
    blocks = buckets.select("set_id", "copies", xxhash64("home", salt).alias("block"))

    member_blocks = checkpoint_to_parquet(
        members.drop("least").join(blocks, "set_id"), "blocks"
    )
    node_blocks = member_blocks.groupBy("node").agg(collect_set("block").alias("met"))
    collisions = salted_join(
        member_blocks, node_blocks, ["node"], "inner", spread_by="set_id"
    )
    candidate_blocks = array_distinct(flatten(collect_list("met")))
    return collisions.groupBy("set_id", "copies", "block").agg(
        candidate_blocks.alias("meets")
    )


def _replicate_to_tiles(
    block_assignments: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return one row per candidate and ``tile`` it belongs to.

    ``side`` is -1 or 1 in a tile of two blocks, and 0 when a block is paired with itself.
    """
    replicated = candidates.join(block_assignments, "set_id").withColumn(
        "other", explode("meets")
    )
    return replicated.selectExpr(
        "struct(least(block, other) AS left, greatest(block, other) AS right) AS tile",
        "int(block > other) - int(block < other) AS side",
        "set_id",
        "copies",
        "text",
    )


def _verified(visits: DataFrame, joining: SimilarityJoinConfig) -> DataFrame:
    """Verify the candidate pairs in each tile using exact Jaccard similarity.

    For each set linked within a tile, return its number of linked documents (``links``) and its
    ``parent`` in the connected component.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("side", "ascending"), ("set_id", "ascending")])
        sides, ids, copies = (
            tile[name].to_numpy() for name in ("side", "set_id", "copies")
        )
        shingle_sets = forest.shingle_sets(
            tile["text"].combine_chunks(), joining.shingle_words
        )
        split = int((sides < 0).sum()) if sides.any() else None
        left, right = overlaps.links(shingle_sets, split, joining.threshold)

        link_counts = np.zeros(len(ids), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        parents = ids[overlaps.least_linked(len(ids), left, right)]
        return pa.table(
            {"set_id": ids, "parent": parents, "links": link_counts}
        ).filter(link_counts > 0)

    return visits.groupBy("tile").applyInArrow(
        verify_tile, "set_id long, parent long, links long"
    )
