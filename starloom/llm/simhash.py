"""Near-duplicate detection by SimHash (Charikar, 2002) and a byte-position inverted index.

Fingerprints that differ in at most d bits agree in at least 8 - d of their 8 bytes. The index maps
(position, byte) to a posting list of fingerprints. Within a list, pairs with enough matching bytes
become candidates, which are then verified by Hamming distance.

There are only 256 lists per position, so they grow with the corpus. Long lists are never truncated:
they are intersected with the lists for each position that could hold a pair's next matching byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from starloom.llm.arrays import take_lists
from starloom.llm.rows import document_key, join_documents, unpack_rows
from starloom.llm.texts import map_texts
from starloom.operators.dedup import keep_first
from starloom.operators.frames import union_all
from starloom.operators.graph import connected_components
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Longer posting lists are split before pairwise comparison. Affects performance only.
POSTING_LIST_LENGTH = 2048

_FINGERPRINT_BYTES = 8
_CHUNK_SIZE = 1 << 15
_POSTING_LIST_KEY = ["mask", "shared"]


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 8 * _FINGERPRINT_BYTES).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a long.

    ASCII letters are lower-cased, and words are split on ASCII whitespace. A bit is 1 if it is set
    in the XXH64 of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle; null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        packed = b"".join(_compute_fingerprint(text, shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(fingerprint_batch, "long", text)


def _refine_postings(postings: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Extend each posting list key of ``depth`` bytes with one more byte from a later position.

    Near-duplicates differ in at most ``max_distance`` positions, so they still share a list.
    """
    position = explode(sequence(col("position") + 1, lit(depth + max_distance)))
    mask = expr("mask | shiftleft(255L, 8 * position)")
    return postings.withColumn("position", position).select(
        "fingerprint",
        "position",
        mask.alias("mask"),
        mask.bitwiseAND(col("fingerprint")).alias("shared"),
    )


def _tile_postings(postings: DataFrame, max_list_length: int) -> DataFrame:
    """Split each posting list into hash buckets and create a ``tile`` for each pair of buckets."""
    num_buckets = ceil(2 * col("count") / max_list_length)
    bucket = pmod(xxhash64("fingerprint"), num_buckets)
    other_bucket = col("other")
    paired_df = postings.withColumn("other", explode(sequence(lit(0), num_buckets - 1)))
    tile = least(bucket, other_bucket) * num_buckets + greatest(bucket, other_bucket)
    return paired_df.where(bucket != other_bucket).select(
        "fingerprint", *_POSTING_LIST_KEY, tile.alias("tile")
    )


def _build_posting_lists(
    fingerprints: DataFrame, max_distance: int, max_list_length: int
) -> DataFrame:
    """Build ``members`` arrays of up to about ``max_list_length``, covering all near-duplicate pairs."""
    postings = fingerprints.withColumns(
        {"position": lit(-1), "mask": lit(0).cast("long")}
    )
    bounded_postings = []
    for depth in range(_FINGERPRINT_BYTES - max_distance):
        postings = _refine_postings(postings, depth, max_distance)
        lengths = postings.groupBy(*_POSTING_LIST_KEY).count()
        long_lists = materialize(lengths.where(col("count") > max_list_length))
        if long_lists.isEmpty():
            bounded_postings.append(postings.withColumn("tile", lit(None)))
            break
        bounded_postings.append(
            lookup_join(postings, long_lists, _POSTING_LIST_KEY, "left_anti")
        )
        postings = materialize(
            lookup_join(postings, long_lists, _POSTING_LIST_KEY, "inner")
        )
    else:
        # No more bytes are guaranteed to match, so refining further could miss pairs. Tile instead.
        bounded_postings.append(_tile_postings(postings, max_list_length))
    members = collect_list("fingerprint").alias("members")
    posting_lists = (
        union_all(bounded_postings).groupBy(*_POSTING_LIST_KEY, "tile").agg(members)
    )
    return posting_lists.select("members").where(size("members") > 1)


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, pointing every node at its component's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left_roots = roots[left[is_disjoint]]
        right_roots = roots[right[is_disjoint]]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _build_spanning_forest(
    members: np.ndarray, offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate graph. Lists must be sorted longest first.

    Step k compares each member with the one k positions later. A comparison may cross into the next
    list, which is harmless: any pair that passes verification is a valid edge.
    """
    fingerprints, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(fingerprints))
    lengths = np.diff(offsets)
    bits = members.view(np.uint64)
    for step in range(1, lengths[0]):
        end = offsets[np.count_nonzero(lengths > step)]
        differences = bits[: end - step] ^ bits[step:end]
        shared_bytes = np.bitwise_count(
            (differences.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(shared_bytes >= _FINGERPRINT_BYTES - max_distance)
        verified = candidates[np.bitwise_count(differences[candidates]) <= max_distance]
        _union_components(roots, node_ids[verified], node_ids[verified + step])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"left": fingerprints[non_roots], "right": fingerprints[roots[non_roots]]}
    )


def _link_posting_lists(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].values.to_numpy()
        offsets = batch["members"].offsets.to_numpy()
        longest_first = np.argsort(-np.diff(offsets))
        chunk_ids = np.cumsum(np.diff(offsets)[longest_first]) // _CHUNK_SIZE
        for list_indices in np.split(
            longest_first, np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            yield _build_spanning_forest(
                *take_lists(members, offsets, list_indices), max_distance
            )


def cluster_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_list_length: int = POSTING_LIST_LENGTH,
) -> DataFrame:
    """Add ``component``, the smallest ``fingerprint`` reachable through near-duplicate pairs.

    Fingerprints are deduplicated before indexing, and each posting list emits fewer edges than it
    has members, so a group of duplicates never produces a quadratic number of edges.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES or max_list_length < 2:
        raise ValueError(
            "max_distance must lie between 0 and 7, and list_length be at least 2"
        )
    fingerprints = materialize(df.select("fingerprint").distinct())
    edges = _build_posting_lists(
        fingerprints, max_distance, max_list_length
    ).mapInArrow(
        partial(_link_posting_lists, max_distance=max_distance), "left long, right long"
    )
    # A rerun task may produce a different forest, so materialize the edges to keep them stable.
    components = connected_components(materialize(edges), "left", "right")
    clustered_df = lookup_join(
        df, components.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    return clustered_df.withColumn("component", coalesce("component", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest doc_id).

    Blank texts are clustered like any other, and duplicate rows are preserved. Rows with a null
    doc_id still connect other rows; ``component_id`` is null only if every doc_id in the group is.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", fingerprint))
    clustered_df = cluster_fingerprints(fingerprints, max_distance)
    component_ids = clustered_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(clustered_df, component_ids, ["component"]).drop("component")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each near-duplicate group.

    Ties on doc_id are broken by text hash, and identical rows are kept once. Null and empty texts
    form one group. All columns are returned unchanged, regardless of their names.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(document_key(), fingerprint))
    order_by = [asc_nulls_last("key.doc_id"), "key.digest"]
    deduplicated_df = keep_first(
        cluster_fingerprints(fingerprints, max_distance), ["component"], order_by
    )
    return unpack_rows(
        join_documents(deduplicated_df.select("key"), docs, document_key())
    )
