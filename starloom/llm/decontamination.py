"""Detect and remove benchmark contamination in training documents.

Texts are split into words on ASCII punctuation, whitespace and control characters, with A to Z
lowercased. Each n-gram of ``window_words`` words in a benchmark item is a window; a shorter item
forms a single window. The window hashes are broadcast as a set, each document's windows are looked
up in it, and every match is verified word for word.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    inline,
    nvl,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from starloom.llm.arrays import (
    HASH_MULTIPLIER,
    HashSet,
    lengths_to_offsets,
    offsets_to_parent_indices,
    take_lists,
)
from starloom.llm.rows import pack_rows, unpack_rows
from starloom.llm.texts import (
    NOT_ALPHANUMERIC,
    map_texts,
    init_once_per_task,
    split_words,
    utf8,
)
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import with_running_totals
from starloom.sources.scratch import materialize

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast index. Larger benchmarks require multiple passes.
INDEX_BYTES = 8 * 1024**2

_WORD_PATTERN = re.compile(b"[^%b]+" % re.escape(NOT_ALPHANUMERIC))
_HIT_COLUMNS = ("hit_words", "item_ids")


def _extend(hashes: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Extend each window hash by one word."""
    hashes = (hashes ^ word_ids) * HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


def _hash_windows(windows: np.ndarray, seed: int) -> np.ndarray:
    hashes = np.full(len(windows), seed << 32, np.uint64)
    for word_ids in windows.T:
        hashes = np.where(word_ids > 0, _extend(hashes, word_ids), hashes)
    return hashes


def _group_distinct_values(
    group_ids: np.ndarray, values: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each of ``count`` groups, and the group offsets."""
    group_ids, values = np.divmod(np.unique((group_ids << 32) + values), 1 << 32)
    return values, lengths_to_offsets(np.bincount(group_ids, minlength=count))


@dataclass(frozen=True)
class _WindowIndex:
    """An index of a benchmark's distinct windows, as zero-padded rows of one-based word ids."""

    numbers: dict[bytes, int]
    seed: int
    hashes: np.ndarray
    windows: np.ndarray
    lengths: frozenset[int]
    # Posting lists: for each window, the indices into ``item_ids`` of the items containing it.
    items: np.ndarray
    item_bounds: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, window_words: int) -> _WindowIndex:
        words = split_words(benchmark["text"].to_pylist(), NOT_ALPHANUMERIC, lower=True)
        item_indices = offsets_to_parent_indices(words.bounds)
        positions = np.arange(len(words.codes))
        remaining = words.bounds[item_indices + 1] - positions
        starts = positions[
            (remaining >= window_words) | (positions == words.bounds[item_indices])
        ]
        windows = np.zeros((len(starts), window_words), np.uint32)
        for offset in range(window_words):
            in_bounds = remaining[starts] > offset
            windows[in_bounds, offset] = words.codes[starts[in_bounds] + offset] + 1
        # Find a seed with no hash collisions. The first one nearly always works.
        for seed in itertools.count():
            hashes, first_indices, window_ids = np.unique(
                _hash_windows(windows, seed), True, True
            )
            if np.array_equal(windows[first_indices[window_ids]], windows):
                break
        return cls(
            dict(zip(words.vocabulary, itertools.count(1))),
            seed,
            hashes,
            windows[first_indices],
            frozenset(np.minimum(remaining[starts], window_words).tolist()),
            *_group_distinct_values(window_ids, item_indices[starts], len(hashes)),
            benchmark["item_id"].combine_chunks(),
        )

    def _occurrences(
        self, word_ids: np.ndarray, text: np.ndarray, hash_set: HashSet
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start positions, window ids) of the verified matches per window length."""
        hashes = np.full(len(word_ids) + 1, self.seed << 32, np.uint64)
        for length in range(1, max(self.lengths, default=0) + 1):
            hashes = _extend(hashes[:-1], word_ids[length - 1 :])
            if length not in self.lengths:
                continue
            starts, window_ids = hash_set.find(hashes)
            is_match = text[starts] == text[starts + length - 1]
            for offset, expected in enumerate(self.windows.T):
                is_match &= expected[window_ids] == (
                    word_ids[starts + offset] if offset < length else 0
                )
            yield length, starts[is_match], window_ids[is_match]

    def scan(self, texts: list[bytes], hash_set: HashSet) -> pa.Array:
        """Return ``n_words``, ``hit_words`` and the matching ``item_ids`` for each text."""
        words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
        unknown_id = len(self.numbers) + 1
        vocab_ids = map(
            self.numbers.get, words.vocabulary, itertools.repeat(unknown_id)
        )
        word_ids = np.fromiter(vocab_ids, np.uint64)[words.codes]
        text_indices = offsets_to_parent_indices(words.bounds)
        is_hit = np.zeros(len(word_ids), bool)
        matches = [np.empty((2, 0), np.int64)]
        for length, starts, window_ids in self._occurrences(
            word_ids, text_indices, hash_set
        ):
            matches.append((text_indices[starts], window_ids))
            for offset in range(length):
                is_hit[starts + offset] = True
        hits = np.flatnonzero(is_hit)
        hits, hit_offsets = _group_distinct_values(
            text_indices[hits], hits - words.bounds[text_indices[hits]], len(texts)
        )
        window_ids, window_offsets = _group_distinct_values(
            *np.concatenate(matches, axis=1), len(texts)
        )
        items, offsets = take_lists(self.items, self.item_bounds, window_ids)
        items, item_offsets = _group_distinct_values(
            offsets_to_parent_indices(offsets[window_offsets]), items, len(texts)
        )
        fields = (
            np.diff(words.bounds),
            pa.ListArray.from_arrays(hit_offsets, hits.astype(np.int32)),
            pa.ListArray.from_arrays(item_offsets, self.item_ids.take(items)),
        )
        return pa.StructArray.from_arrays(fields, ["n_words", *_HIT_COLUMNS])


def _split_benchmark(benchmark: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Split the items into parts of up to ``index_bytes``. Only a part's last item may overflow."""
    items = benchmark.select(col("item_id").cast("string"), utf8("text").alias("text"))
    item_bytes = octet_length("text").cast("long") + octet_length(utf8("item_id")) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= index_bytes:
        return [items]
    with_totals = with_running_totals(
        items, [], ["item_id", "text"], {"bytes": item_bytes}
    )
    part = floor((col("running_bytes") - item_bytes) / index_bytes).alias("part")
    with_part = materialize(with_totals.select("item_id", "text", part))
    return [
        with_part.where(col("part") == part)
        for part in range(-(-total_bytes // index_bytes))
    ]


def _broadcast_index(part: DataFrame, window_words: int) -> Broadcast:
    index = _WindowIndex.of(part.toArrow(), window_words)
    return part.sparkSession.sparkContext.broadcast(vars(index))


def _scan(index_broadcast: Broadcast, text: str) -> Column:
    def create_scanner():
        index = _WindowIndex(**index_broadcast.value)
        hash_set = HashSet(index.hashes)
        return lambda texts: index.scan(texts, hash_set)

    result_schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return map_texts(init_once_per_task(create_scanner), result_schema, text)


def _digest(text: str) -> Column:
    return unhex(sha2(utf8(text), 256)).alias("digest")


def _find_hits_by_text(
    docs: DataFrame, parts: list[DataFrame], window_words: int
) -> DataFrame:
    """Return each contaminated text's hits as ``earlier``, holding one part in memory at a time."""
    hits_per_part = []
    for part in parts:
        index_broadcast = _broadcast_index(part, window_words)
        scanned = docs.select(
            _digest("text"), inline(array(_scan(index_broadcast, "text")))
        )
        hits_per_part.append(
            materialize(scanned.where(size("hit_words") > 0).distinct())
        )
        index_broadcast.destroy()
    merged = [flatten(collect_list(name)).alias(name) for name in _HIT_COLUMNS]
    return (
        union_all(hits_per_part).groupBy("digest").agg(struct(*merged).alias("earlier"))
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int, index_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct with ``n_words``, ``hit_words`` and ``item_ids``."""
    if window_words < 1 or index_bytes < 1:
        raise ValueError("window_words and index_bytes must be positive")
    *earlier_parts, last_part = _split_benchmark(benchmark, index_bytes)
    packed = pack_rows(docs, _digest("text"))
    scan_result = _scan(_broadcast_index(last_part, window_words), "row.text")
    hits = {name: scan_result[name] for name in _HIT_COLUMNS}
    if earlier_parts:
        packed = lookup_join(
            packed, _find_hits_by_text(docs, earlier_parts, window_words), ["digest"]
        )
        hits = {
            name: nvl(concat(new, f"earlier.{name}"), new) for name, new in hits.items()
        }
    distinct_hits = {
        name: sort_array(array_compact(array_distinct(hits[name]))) for name in hits
    }
    return packed.withColumns({"n_words": scan_result["n_words"], **distinct_hits})


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to every row, including duplicates.

    ``benchmark`` has ``item_id`` and ``text``. ``hit_words`` holds the zero-based positions of the
    words in any matching window, and ``item_ids`` the items those windows come from, as sorted
    distinct strings. A null text has no words. An item with no words matches nothing, and one with
    a null id flags words but isn't listed. Texts are scanned in full regardless of length. Existing
    columns are preserved unless they have one of the three output names. An empty benchmark
    matches nothing.

    If the benchmark fits in ``index_bytes``, the documents are read once and not shuffled.
    """
    return unpack_rows(
        _scan_documents(docs, benchmark, window_words, index_bytes),
        "n_words",
        *_HIT_COLUMNS,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    scanned = _scan_documents(docs, benchmark, window_words, index_bytes)
    return unpack_rows(scanned.where(size("hit_words") == 0))


def _remove_words(text: bytes, positions: list[int]) -> bytes:
    hit_positions = set(positions)
    segments = []
    cursor = 0
    for position, word in enumerate(_WORD_PATTERN.finditer(text)):
        if position in hit_positions:
            if position - 1 not in hit_positions:
                segments.append(text[cursor : word.start()])
            cursor = word.end()
    return b"".join([*segments, text[cursor:]])


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Remove each span of matched words from ``text``, preserving all rows and other content.

    Removing a span can join two halves of another window, so only the modified texts are
    rescanned, until ``find_contamination`` finds no matches in them. Each scan's rows are
    materialized to scratch storage.
    """

    def remove_spans(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), hit_words.to_pylist(), strict=True)
        return pa.array(
            [_remove_words(*row) if row[1] else row[0] for row in rows], pa.binary()
        )

    text = arrow_udf(remove_spans, "binary")(
        col("row.text").cast("binary"), "hit_words"
    ).cast("string")
    updates = {
        "row": col("row").withField("text", text),
        "was_cut": size("hit_words") > 0,
    }
    clean_dfs = []
    while True:
        scanned = _scan_documents(docs, benchmark, window_words, index_bytes)
        processed = materialize(scanned.withColumns(updates).select(*updates))
        clean_dfs.append(processed.where("NOT was_cut"))
        docs = unpack_rows(processed.where("was_cut"))
        if docs.isEmpty():
            return unpack_rows(union_all(clean_dfs))
