"""Near-duplicate detection using MinHash LSH, Jaccard verification and connected components.

1. Documents with identical shingle sets are deduplicated, with the smallest id as representative.
2. Documents that share a band key form a bucket. Its *pivot* is the member with the most
   collisions across all bands, which in a cluster of edited copies is close to the original.
3. A pivot and the members of its buckets form a *star*. Signatures identify the members that may
   be near-duplicates of another member, and full shingle sets are computed only for those.
4. Members are compared with their pivot by exact Jaccard similarity, which resolves most stars in
   linear time. Members not yet known to be connected are compared pairwise in bounded-size tiles.
   Candidates are never capped, so near-duplicates that share a band always end up connected.
5. Each tile emits a spanning forest rather than all pairs, and connected components are computed
   over the resulting edges.

Null or empty texts have no shingles and match nothing, and long texts are never truncated. Rows
with a null id match nothing. Rows that share an id count as one document with the union of their
edges. Empty input yields empty output. Other columns are ignored, regardless of their names.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from smeltery.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    lists_to_matrix,
    matrix_to_lists,
    segment_sums,
)
from smeltery.llm.components import connected_components
from smeltery.llm.memory import frugal
from smeltery.llm.minhash import MinHash
from smeltery.llm.runtime import id_filter, store
from smeltery.operators.joins import lookup_join
from smeltery.shipping import prepare_python_tasks

# Minimum weight of a document, in shingles. This bounds the number of documents per block.
_MIN_WEIGHT = 4096


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = 2**20,
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Each
    tile compares two blocks of about ``block_shingles`` shingles; block size does not affect results.
    """
    prepare_python_tasks(documents.sparkSession)
    texts = documents.select(col(id_column).cast("long"), text_column).toDF(
        "id", "text"
    )
    sketches = store(_compute_sketches(texts, minhash))
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    representatives = store(
        valid_sketches.groupBy("digest").agg(
            F.min("id").alias("id"),
            *(first(name).alias(name) for name in ("n_shingles", "signature", "keys")),
        )
    )
    exact_matches = lookup_join(
        valid_sketches.select("digest", col("id").alias("copy")),
        representatives,
        "digest",
        "inner",
    )
    edges = exact_matches.select("id", "copy").union(
        _links(representatives, texts, minhash, block_shingles)
    )
    components = connected_components(edges).toDF("id", "component")
    return lookup_join(sketches, components, "id").select(
        col("id").alias(id_column),
        "n_shingles",
        coalesce("component", "id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one document per near-duplicate component, preserving all its rows and columns."""
    components = find_near_duplicates(documents, minhash, id_column, text_column)
    duplicate_ids = id_filter(components.filter("NOT kept").select(id_column))
    return documents.join(
        duplicate_ids, documents[id_column] == duplicate_ids[id_column], "left_anti"
    )


def _links(
    representatives: DataFrame, texts: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return enough verified edges to connect all near-duplicates that share an LSH bucket."""
    star_edges = store(_build_star_edges(representatives))
    signatures = store(
        lookup_join(
            representatives.drop("digest", "keys"),
            _distinct_endpoint_ids(star_edges, "pivot", "id"),
            "id",
            "left_semi",
        )
    )
    star_edges = store(_verify_signatures(star_edges, signatures, minhash))

    # A member whose signature matches any pivot already needs its shingle set. The rest need one
    # only if their signature matches another member's.
    is_candidate = bool_or("promising").over(Window.partitionBy("id"))
    label = when(is_candidate, col("pivot")).otherwise(col("id"))
    members = star_edges.select(
        "pivot", "id", label.alias("label"), lit(0).alias("n_shingles")
    )
    member_pairs = _find_pairs_by_tile(
        members,
        signatures,
        block_shingles,
        lambda tile: _candidate_pairs(tile, minhash),
    )
    pivot_pairs = star_edges.filter("promising").select("pivot", "id")
    candidate_ids = id_filter(
        _distinct_endpoint_ids(pivot_pairs.union(member_pairs), "pivot", "id")
    )
    shingle_sets = store(
        _compute_shingle_sets(texts.join(candidate_ids, "id", "left_semi"), minhash)
    )

    pivot_edges = store(
        _verify_jaccard(star_edges.filter("promising"), shingle_sets, minhash)
    )
    # Documents linked to the same pivot are already connected, so they need not be compared.
    best_pivots = pivot_edges.groupBy("id").agg(
        F.max(struct("pivot_mates", "pivot")).alias("home")
    )
    members = (
        star_edges.join(candidate_ids, "id", "left_semi")
        .join(best_pivots, "id", "left")
        .select(
            "pivot", "id", coalesce("home.pivot", "id").alias("label"), "n_shingles"
        )
    )
    member_edges = _find_pairs_by_tile(
        members,
        shingle_sets,
        block_shingles,
        lambda tile: _spanning_edges(tile, minhash),
    )
    return pivot_edges.select("pivot", "id").union(member_edges)


def _distinct_endpoint_ids(pairs: DataFrame, *columns: str) -> DataFrame:
    return pairs.select(explode(array(*columns)).alias("id")).distinct()


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    @frugal
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = minhash.shingle_sets(batch["text"])
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b])
                for a, b in zip(offsets, offsets[1:])
            ]
            signatures = minhash.signatures(shingles, offsets)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "signature": _truncate_signatures(signatures),
                    "keys": matrix_to_lists(minhash.band_keys(signatures)),
                }
            )

    schema = "id long, n_shingles long, digest binary, signature array<byte>, keys array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _compute_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Recompute shingle sets for only the texts that need them, as sets are larger than texts."""

    @frugal
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = minhash.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "signature": _truncate_signatures(
                        minhash.signatures(shingles, offsets)
                    ),
                    "shingles": to_list_array(shingles.view(np.int64), offsets),
                }
            )

    schema = "id long, signature array<byte>, shingles array<long>"
    return texts.distinct().mapInArrow(shingle_batches, schema)


def _truncate_signatures(signatures: np.ndarray) -> pa.Array:
    """Keep the low byte of each hash. This can only add matches, at a rate of 1 position in 256."""
    return matrix_to_lists(signatures.astype(np.int8))


def _build_star_edges(representatives: DataFrame) -> DataFrame:
    """Return distinct (``pivot``, ``id``) edges from each bucket's pivot to its other members."""
    members = representatives.select("id", explode("keys").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    collision_count = F.sum(col("count") - 1).over(Window.partitionBy("id"))
    collisions = store(
        lookup_join(members, bucket_sizes, "bucket", "inner").select(
            "bucket", "id", collision_count.alias("mates")
        )
    )
    pivots = collisions.groupBy("bucket").agg(
        F.max(struct("mates", "id")).alias("best")
    )
    return (
        lookup_join(collisions, pivots, "bucket", "inner")
        .select(
            col("best.id").alias("pivot"), col("best.mates").alias("pivot_mates"), "id"
        )
        .filter("pivot != id")
        .distinct()
    )


def _verify_signatures(
    star_edges: DataFrame, signatures: DataFrame, minhash: MinHash
) -> DataFrame:
    """Add each member's ``n_shingles`` and flag signature matches with its pivot as ``promising``."""
    pivots = signatures.select("id", "signature").toDF("pivot", "pivot_signature")
    matches = zip_with(
        "signature", "pivot_signature", lambda left, right: left == right
    )
    is_candidate = size(array_remove(matches, False)) >= minhash.least_agreement
    return (
        star_edges.join(signatures, "id")
        .join(pivots, "pivot")
        .select(*star_edges.columns, "n_shingles", is_candidate.alias("promising"))
    )


def _verify_jaccard(
    star_edges: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the star edges whose exact Jaccard similarity meets the threshold."""
    left = col("shingles")
    right = col("pivot_shingles")
    sizes = (
        size(shingles).cast("long")
        for shingles in (array_intersect(left, right), left, right)
    )
    return (
        star_edges.join(shingle_sets, "id")
        .join(
            shingle_sets.select("id", "shingles").toDF("pivot", "pivot_shingles"),
            "pivot",
        )
        .filter(minhash.is_link(*sizes))
        .select(*star_edges.columns)
    )


def _find_pairs_by_tile(
    members: DataFrame,
    features: DataFrame,
    block_shingles: int,
    find_pairs: Callable[[pa.Table], Iterator[tuple[int, int]]],
) -> DataFrame:
    """Split each star into tiles, join ``features``, and return the id pairs found in each tile."""

    def search_tile(tile: pa.Table) -> pa.Table:
        pairs = np.array(list(find_pairs(tile)), np.int64).reshape(-1, 2)
        return pa.table({"id": pairs[:, 0], "other": pairs[:, 1]})

    return (
        _assign_tiles(members, block_shingles)
        .join(features, "id")
        .select("pivot", inline("tiles"), "block", "label", *features.columns)
        .groupBy("pivot", "first", "second")
        .applyInArrow(search_tile, "id long, other long")
    )


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign ``block`` and ``tiles`` so any two star members with different labels share a tile.

    Members with the star's highest-weight label go into inner blocks, which are not compared with
    each other; stars with a single label are skipped. The remaining members go into outer blocks,
    which are numbered first and are each paired with themselves and every later block.
    """
    members = members.withColumn("weight", greatest("n_shingles", lit(_MIN_WEIGHT)))
    stars = (
        members.groupBy("pivot", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(struct("weight", "label")).alias("inside"),
            F.sum("weight").alias("total"),
        )
        .select(
            "pivot",
            col("inside.label").alias("inside_label"),
            ceil(col("inside.weight") / block_shingles).alias("inner"),
            ceil((col("total") - col("inside.weight")) / block_shingles).alias("outer"),
        )
        .filter("outer > 0")
    )
    is_inner = col("label") == col("inside_label")
    n_inner = col("inner")
    n_outer = col("outer")
    id_hash = xxhash64("id")
    block = when(is_inner, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    tiles = transform(
        paired_blocks,
        lambda other: struct(
            least(block, other).alias("first"), greatest(block, other).alias("second")
        ),
    )
    return lookup_join(members, stars, "pivot", "inner").select(
        "pivot", "id", "label", block.alias("block"), tiles.alias("tiles")
    )


def _iter_candidates(
    tile: pa.Table, labels: np.ndarray, minhash: MinHash
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield rows of the first block, each with its signature matches in the second block.

    Pairs with the same label are skipped. The caller may merge ``labels`` in place while iterating.
    """
    blocks = tile["block"].to_numpy()
    signatures = lists_to_matrix(tile["signature"], minhash.hashes)
    is_pending = blocks == tile["second"][0].as_py()
    min_matches = minhash.least_agreement
    for row in np.flatnonzero(blocks == tile["first"][0].as_py()):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[row]))
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1) >= min_matches
        ]
        if len(candidates):
            yield row, candidates


def _candidate_pairs(tile: pa.Table, minhash: MinHash) -> Iterator[tuple[int, int]]:
    """Yield enough candidate pairs to cover every document that has a signature match."""
    ids = tile["id"].to_numpy()
    is_covered = np.zeros(len(tile), bool)
    for row, candidates in _iter_candidates(tile, tile["label"].to_numpy(), minhash):
        yield from (
            (ids[row], ids[other])
            for other in {candidates[0], *candidates[~is_covered[candidates]]}
        )
        is_covered[candidates] = True


def _spanning_edges(tile: pa.Table, minhash: MinHash) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the near-duplicate edges between a tile's two blocks."""
    ids = tile["id"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    encoded = shingles.flatten().dictionary_encode()
    encoded_sets = to_list_array(encoded.indices.to_numpy(), sizes_to_offsets(sizes))
    in_row_set = np.zeros(len(encoded.dictionary), bool)
    for row, candidates in _iter_candidates(tile, labels, minhash):
        row_set = encoded_sets[row].values.to_numpy()
        candidate_sets = encoded_sets.take(candidates)
        in_row_set[row_set] = True
        overlaps = segment_sums(
            in_row_set[candidate_sets.values.to_numpy()],
            candidate_sets.offsets.to_numpy(),
        )
        in_row_set[row_set] = False
        for other in candidates[
            minhash.is_link(overlaps, sizes[row], sizes[candidates])
        ]:
            if labels[other] != labels[row]:
                labels[labels == labels[other]] = labels[row]
                yield ids[row], ids[other]
