"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Exact duplicates are first reduced to one representative each. Texts whose signatures match in a
band share a bucket. Buckets are never capped or expanded into pairs:

1. Verify each text in a tile with its pivot, the most central text it shares a bucket with. This
   resolves a group of nearly identical texts of any size in linear time.
2. Prune texts with too many unique signature slots to match any other text. This empties the hot
   buckets caused by common boilerplate, also in linear time.
3. In buckets that still contain several groups, compare texts outside the largest group with all
   members, block by block. Signatures select the candidates for exact verification.

In steps 1 and 3, a task receives a *tile* of bounded size and returns its spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.arrays import slice_by_bytes
from weirhouse.llm.shingles import Shingles
from weirhouse.llm.tables import broadcast_if_small, id_column, sanitize_text
from weirhouse.operators.graphs import connected_components
from weirhouse.operators.joins import semi_join, join_dimension
from weirhouse.session import materialize

# Each text adds one load unit to its tile, plus one per this many bytes.
_BYTES_PER_LOAD_UNIT = 4096
_SLOT_BYTES = 4
_SLOTS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 2 in 10,000 at the threshold and below one
    in a million at similarity 0.85. ``tile_load`` bounds memory usage per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_slots: int = 5
    tile_load: int = 512

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        """Minimum matching slots: four standard deviations below the mean at the threshold."""
        expected = self.slots * self.threshold
        return expected - 4 * math.sqrt(expected * (1 - self.threshold))


def find_duplicate_classes(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` and input row count, ``n_rows``.

    Two documents share an edge if their exact shingle similarity is at or above the threshold.
    A class is a connected component, identified by its minimum ``doc_id``.

    Reads only ``doc_id`` and ``text``, comparing the full text and ignoring case and punctuation.
    Texts shorter than a shingle must have the same words, and texts without words must be equal;
    null and empty texts form one class. Rows with the same id are treated as one document that can
    match on any of its texts. Rows with a null id are dropped. Empty input returns no rows.
    """
    texts = documents.select(id_column(), sanitize_text()).filter("doc_id IS NOT NULL")
    sketches = materialize(_compute_sketches(texts, likeness))
    unique_sketches = materialize(
        sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("load").alias("load"),
            F.first("signature").alias("signature"),
        )
    )
    canonical_ids = unique_sketches.select("fingerprint", F.col("doc_id").alias("root"))
    exact_matches = join_dimension(
        sketches.select("doc_id", "fingerprint"),
        canonical_ids,
        ["fingerprint"],
        "inner",
    )

    members = materialize(_get_bucket_members(unique_sketches, likeness))
    pivot_edges = materialize(
        _verify_candidates(texts, _assign_pivot_tiles(members, likeness), likeness)
    )
    unresolved, signatures = _find_unresolved_members(
        members, pivot_edges, unique_sketches, likeness
    )
    remaining_edges = _verify_candidates(
        texts, _remaining_tiles(unresolved, signatures, likeness), likeness
    )

    edges = (
        exact_matches.select("doc_id", "root")
        .union(pivot_edges)
        .union(remaining_edges)
        .toDF("node", "other")
    )
    components = materialize(connected_components(edges, []))
    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    classes = join_dimension(components, class_ids, ["component"]).withColumnRenamed(
        "node", "doc_id"
    )
    return (
        sketches.groupBy("doc_id")
        .agg(F.count("*").alias("n_rows"))
        .join(classes, "doc_id", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "n_rows")
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each class, preserving all columns.

    If several rows share that id, keep the one that sorts first. Rows with a null id belong to no
    class and are all kept.
    """
    classes = find_duplicate_classes(documents, likeness)
    duplicates = materialize(classes.filter("doc_id != class_id OR n_rows > 1"))
    deduplicated = documents.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    repeated_ids = duplicates.filter("doc_id = class_id").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = documents.join(
            broadcast_if_small(repeated_ids), "doc_id", "semi"
        )
        canonical_rows = repeated_rows.groupBy("doc_id").agg(
            F.min(F.struct("*")).alias("row")
        )
        deduplicated = deduplicated.unionByName(canonical_rows.select("row.*"))
    return deduplicated.select(*(f"`{name}`" for name in documents.columns))


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            shingles = Shingles.of(chunk["text"], likeness.shingle_words)
            n_bytes = pc.binary_length(chunk["text"]).to_numpy().astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "load": 1 + n_bytes // _BYTES_PER_LOAD_UNIT,
                    "fingerprint": shingles.fingerprints(),
                    "signature": [
                        row.tobytes() for row in shingles.signatures(likeness.slots)
                    ],
                }
            )

    return texts.mapInArrow(
        sketch_partition, "doc_id long, load long, fingerprint binary, signature binary"
    )


def _get_bucket_members(
    unique_sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return members of non-singleton buckets, with their total bucket load as ``centrality``."""
    band_bytes = likeness.band_slots * _SLOT_BYTES
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(likeness.bands)
    ]
    banded = unique_sketches.select(
        "doc_id", "load", F.posexplode(F.array(*buckets)).alias("band", "bucket")
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.sum("load").alias("bucket_load"), F.count("*").alias("texts"))
        .filter("texts > 1")
    )
    centrality = (
        F.sum("bucket_load").over(Window.partitionBy("doc_id")).alias("centrality")
    )
    return join_dimension(banded, shared_buckets, ["bucket"], "inner").select(
        *banded.columns, centrality
    )


def _block_count(load: Column, likeness: SimilarityConfig) -> Column:
    return F.ceil(load / likeness.tile_load)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _assign_pivot_tiles(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign each text to a tile with its pivot. A pivot's centrality bounds its assigned load."""
    pivot_sort_key = F.struct("centrality", "doc_id")
    pivots = members.groupBy("bucket").agg(F.max(pivot_sort_key).alias("pivot"))
    pivot_id = F.col("pivot.doc_id")
    tile_id = F.xxhash64(
        pivot_id, _assign_block(_block_count(F.col("pivot.centrality"), likeness))
    )
    return (
        join_dimension(members, pivots, ["bucket"], "inner")
        .groupBy("doc_id")
        .agg(F.max("pivot").alias("pivot"))
        .filter(F.col("doc_id") != pivot_id)
        .select(
            tile_id.alias("tile"),
            "pivot",
            F.explode(F.array("doc_id", pivot_id)).alias("doc_id"),
        )
        .select("tile", "doc_id", (F.col("doc_id") == pivot_id).alias("is_pivot"))
        .distinct()
    )


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return multi-group buckets with their ``total`` load and largest group, ``main``."""
    return (
        members.groupBy("bucket", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("load", "root")).alias("main"), F.sum("load").alias("total")
        )
        .filter("total > main.load")
    )


def _find_unresolved_members(
    members: DataFrame,
    pivot_edges: DataFrame,
    unique_sketches: DataFrame,
    likeness: SimilarityConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the bucket members that may have undiscovered edges, and their signatures.

    A slot value unique to one text cannot match any other, so pruning by unique slot count drops
    only texts that pairwise signature comparison would also reject.
    """
    members_with_roots = materialize(
        join_dimension(members, pivot_edges, ["doc_id"]).withColumn(
            "root", F.coalesce("root", "doc_id")
        )
    )
    unresolved = join_dimension(
        members_with_roots,
        _find_multi_group_buckets(members_with_roots),
        ["bucket"],
        "semi",
    )
    signatures = materialize(
        semi_join(unique_sketches.select("doc_id", "signature"), unresolved, ["doc_id"])
    )
    slot = F.col("slot")
    slot_hash = F.xxhash64(
        slot, F.substring("signature", slot * _SLOT_BYTES + 1, _SLOT_BYTES)
    )
    unique_slot_counts = (
        signatures.withColumn(
            "slot", F.explode(F.sequence(F.lit(0), F.lit(likeness.slots - 1)))
        )
        .groupBy(slot_hash)
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own_slots"))
    )
    # An id with multiple texts is pruned only if their combined shared slot count is too low.
    total_slots = F.count("*").over(Window.partitionBy("doc_id")) * likeness.slots
    candidates = materialize(
        signatures.join(unique_slot_counts, "doc_id", "left")
        .withColumn("shared_slots", total_slots - F.coalesce("own_slots", F.lit(0)))
        .filter(F.col("shared_slots") >= likeness.least_agreement)
        .select("doc_id", "signature")
    )
    return members_with_roots.join(candidates, "doc_id", "semi"), candidates


def _remaining_tiles(
    members: DataFrame, signed: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign tiles to texts that share a bucket and have similar signatures but different roots."""
    # Blocks outside the main group are numbered first and compared with every block.
    # Main group blocks are never compared with each other.
    n_other_blocks = _block_count(F.col("total") - F.col("main.load"), likeness)
    n_main_blocks = _block_count(F.col("main.load"), likeness)
    is_other_group = F.col("root") != F.col("main.root")
    block = F.when(is_other_group, _assign_block(n_other_blocks)).otherwise(
        n_other_blocks + _assign_block(n_main_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_other_group, n_other_blocks + n_main_blocks).otherwise(n_other_blocks)
        - 1,
    )
    tile_id = F.xxhash64(
        "band", "bucket", F.least(block, "partner"), F.greatest(block, "partner")
    )
    return (
        join_dimension(members, _find_multi_group_buckets(members), ["bucket"], "inner")
        .join(signed, "doc_id")
        .withColumn("partner", F.explode(paired_blocks))
        .select(
            tile_id.alias("tile"),
            (block <= F.col("partner")).alias("is_left"),
            (block >= F.col("partner")).alias("is_right"),
            *("band", "doc_id", "root", "signature"),
        )
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _find_candidates(tile, likeness), "tile long, doc_id long"
        )
        .withColumn("is_pivot", F.lit(False))
    )


def _find_candidates(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return texts whose signature is similar to one from another group in the opposite block.

    A pair that shares several buckets is counted only in its first matching band.
    """
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint32)
    signatures = signatures.reshape(len(tile), -1)
    roots = tile["root"].to_numpy()
    left_indices, right_indices = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    is_candidate = np.zeros(len(tile), bool)
    batch_size = max(_SLOTS_PER_BATCH // signatures.size, 1)
    for left_batch in (
        left_indices[start : start + batch_size]
        for start in range(0, len(left_indices), batch_size)
    ):
        slot_matches = signatures[left_batch, None] == signatures[right_indices]
        is_similar = (
            slot_matches.sum(axis=2, dtype=np.uint16) >= likeness.least_agreement
        )
        left, right = np.nonzero(
            is_similar & (roots[left_batch, None] != roots[right_indices])
        )
        band_matches = (
            slot_matches[left, right]
            .reshape(-1, likeness.bands, likeness.band_slots)
            .all(axis=2)
        )
        is_first_band = band_matches.argmax(axis=1) == tile["band"][0].as_py()
        is_candidate[left_batch[left[is_first_band]]] = is_candidate[
            right_indices[right[is_first_band]]
        ] = True
    return tile.select(["tile", "doc_id"]).filter(is_candidate)


def _verify_candidates(
    texts: DataFrame, tile_assignments: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Join texts to their tiles and return each matched ``doc_id`` with its per-tile ``root``."""
    return (
        texts.join(broadcast_if_small(materialize(tile_assignments)), "doc_id")
        .distinct()
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _build_spanning_forest(tile, likeness),
            "doc_id long, root long",
        )
    )


def _build_spanning_forest(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Connect similar texts within a tile, skipping pairs already in the same component.

    A component's root is the pivot if it contains the pivot, otherwise its minimum id.
    """
    tile = tile.sort_by([("is_pivot", "descending"), ("doc_id", "ascending")])
    ids = tile["doc_id"].to_numpy()
    shingles = Shingles.of(tile["text"].combine_chunks(), likeness.shingle_words)
    candidate_matrix = np.triu(shingles.similarity_bounds() >= likeness.threshold, 1)
    roots = np.arange(len(ids))
    for i, candidate_mask in enumerate(candidate_matrix):
        for j in np.flatnonzero(candidate_mask & (roots != roots[i])):
            min_root, max_root = sorted((roots[i], roots[j]))
            if (
                min_root != max_root
                and shingles.similarity(i, j) >= likeness.threshold - 1e-9
            ):
                roots[roots == max_root] = min_root
    return pa.table([ids, ids[roots]], ["doc_id", "root"]).filter(ids != ids[roots])
