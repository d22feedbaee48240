"""Read and write a tokenized corpus as Re-Pair compressed shards.

A token directory holds two Parquet tables, so it works on any file system Spark can write to and
readers never see the output of a failed task:

``shards``  One row per shard, a few megabytes of consecutive documents. ``terminals`` and
            ``lengths`` are little-endian 32-bit integers, ``rules`` and ``symbols`` little-endian
            integers of ``symbol_bytes`` bytes; see ``grammar.Grammar``. ``doc_ids`` and
            ``doc_lengths`` split the shard's tokens into documents. ``offset`` is the shard's token
            offset within its ``part``, the consecutive shards written by one task.
``parts``   One row per ``part``, with ``part_start``: the number of tokens in all earlier parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.grammar import Grammar, compress
from starloom.llm.texts import release_memory, iter_text_batches, utf8
from starloom.llm.tokenizing import Encoder
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import with_running_totals

# Target sizes, in bytes of input text.
SHARD_BYTES = 2 * 1024**2
PART_BYTES = 128 * 1024**2

_SHARD_COLUMNS = (
    "offset long, doc_ids array<long>, doc_lengths array<long>, symbol_bytes long,"
    " terminals binary, rules binary, lengths binary, symbols binary"
)
# Small row groups limit reader memory and let lookups skip all but a few shards.
_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": "8",
    "parquet.enable.dictionary": "false",
}
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _limit_arrow_batch_bytes(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap the Arrow batch size, as each batch sent to Python is buffered several times."""
    previous_size = spark.conf.get(_ARROW_BATCH_BYTES)
    spark.conf.set(_ARROW_BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES, previous_size)


def _stored(grammar: Grammar) -> dict[str, object]:
    symbol_bytes = 2 if len(grammar.terminals) + len(grammar.rules) <= 1 << 16 else 4
    return {
        "symbol_bytes": symbol_bytes,
        "terminals": grammar.terminals.astype("<u4").tobytes(),
        "rules": grammar.rules.astype(f"<u{symbol_bytes}").tobytes(),
        "lengths": grammar.lengths.astype("<u4").tobytes(),
        "symbols": grammar.symbols.astype(f"<u{symbol_bytes}").tobytes(),
    }


def _deserialise_grammar(shard: dict) -> Grammar:
    symbol_type = f"<u{shard['symbol_bytes']}"
    return Grammar(
        terminals=np.frombuffer(shard["terminals"], "<u4"),
        rules=np.frombuffer(shard["rules"], symbol_type).reshape(-1, 2),
        lengths=np.frombuffer(shard["lengths"], "<u4"),
        symbols=np.frombuffer(shard["symbols"], symbol_type),
    )


def _encode_part(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    eos_token_id: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer_json)
    pending_doc_ids = []
    offset = 0

    def iter_text_columns() -> Iterator[pa.Array]:
        for batch in batches:
            pending_doc_ids.extend(batch["doc_id"].to_pylist())
            yield batch["text"]

    for texts in iter_text_batches(iter_text_columns(), shard_bytes):
        token_ids, doc_offsets = encoder.encode(texts)
        token_ids = np.insert(token_ids, doc_offsets[1:], eos_token_id)
        yield pa.record_batch(
            {
                "offset": [offset],
                "doc_ids": pa.array(
                    [pending_doc_ids[: len(texts)]], pa.list_(pa.int64())
                ),
                "doc_lengths": [np.diff(doc_offsets) + 1],
                **{
                    name: [value]
                    for name, value in _stored(compress(token_ids)).items()
                },
            }
        )
        del pending_doc_ids[: len(texts)]
        offset += len(token_ids)
        release_memory()
    del encoder
    release_memory()


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = PART_BYTES,
) -> None:
    """Tokenize each text, append ``eos_token_id`` and write the token ids in ascending doc_id order.

    ``path`` must be new. ``tokenizer_file`` is read on the driver and broadcast. Null text is
    treated as empty, and null doc_ids sort last. Rows that share a doc_id are all written, ordered
    by text hash. Texts are never truncated or split across shards. Other columns are ignored, and
    empty input produces a directory with no shards.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    text_df = docs.select(col("doc_id").cast("long"), utf8("text").alias("text"))
    total_bytes = (
        text_df.agg(F.sum(octet_length("text").cast("long") + 1)).first()[0] or 0
    )
    # Use a multiple of the core count so that no cores sit idle in the last wave of tasks.
    num_cores = min(
        spark.sparkContext.defaultParallelism, total_bytes // shard_bytes + 1
    )
    num_partitions = num_cores * (total_bytes // (num_cores * part_bytes) + 1)
    order_by = [asc_nulls_last("doc_id"), "digest"]
    shards = (
        text_df.withColumns(
            {"digest": xxhash64("text"), "origin": spark_partition_id()}
        )
        .repartitionByRange(num_partitions, *order_by, "origin")
        .sortWithinPartitions(*order_by)
        .select("doc_id", "text")
        .mapInArrow(
            lambda batches: _encode_part(
                batches, tokenizer_broadcast.value, eos_token_id, shard_bytes
            ),
            _SHARD_COLUMNS,
        )
    )
    summary_cols = {
        "part": spark_partition_id(),
        "first_doc_id": array_min("doc_ids"),
        "last_doc_id": array_max("doc_ids"),
        "n_tokens": aggregate(
            "doc_lengths", lit(0).cast("long"), lambda acc, x: acc + x
        ),
    }
    with _limit_arrow_batch_bytes(spark, shard_bytes):
        shards.withColumns(summary_cols).write.options(**_PARQUET_OPTIONS).parquet(
            f"{path}/shards"
        )
    part_sizes = (
        spark.read.parquet(f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
    )
    cumulative_df = with_running_totals(part_sizes, [], ["part"], {"n": col("n")})
    cumulative_df.selectExpr("part", "running_n - n AS part_start").write.parquet(
        f"{path}/parts"
    )


def _read(
    spark: SparkSession,
    path: str,
    decode_fn: Callable[[Grammar, np.ndarray, np.ndarray], pa.Array],
    column_ddl: str,
    doc_id: int | None = None,
) -> DataFrame:
    """Return one row per document, with a column computed by ``decode_fn(grammar, starts, stops)``."""

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                (shard,) = batch.slice(row_index, 1).to_pylist()
                is_selected = np.array(
                    [doc_id in (None, stored_id) for stored_id in shard["doc_ids"]]
                )
                doc_offsets = lengths_to_offsets(shard["doc_lengths"])
                starts = doc_offsets[:-1][is_selected]
                stops = doc_offsets[1:][is_selected]
                columns = {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()).filter(
                        is_selected
                    ),
                    "start": shard["part_start"] + shard["offset"] + starts,
                    "n_tokens": stops - starts,
                    column_ddl.split()[0]: decode_fn(
                        _deserialise_grammar(shard), starts, stops
                    ),
                }
                yield pa.record_batch(columns)
            release_memory()

    shards = spark.read.parquet(f"{path}/shards")
    if doc_id is not None:
        shards = shards.where(
            (col("first_doc_id") <= doc_id) & (col("last_doc_id") >= doc_id)
        )
    joined_df = lookup_join(shards, spark.read.parquet(f"{path}/parts"), ["part"])
    return joined_df.mapInArrow(
        decode_shards, f"doc_id long, start long, n_tokens long, {column_ddl}"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids`` for each written row."""

    def decode_ids(grammar: Grammar, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        doc_offsets = np.append(starts, stops[-1])
        return pa.ListArray.from_arrays(doc_offsets, grammar.decode().astype(np.int32))

    return _read(spark, path, decode_ids, "ids array<int>")


def read_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """Return the ``read_token_files`` rows for one doc_id without decoding other documents."""

    def decode_ids(grammar: Grammar, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        id_lists = [
            token_ids.tolist() for token_ids in map(grammar.decode_range, starts, stops)
        ]
        return pa.array(id_lists, pa.list_(pa.int32()))

    return _read(spark, path, decode_ids, "ids array<int>", doc_id)


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian uint32."""

    def compute_checksums(
        grammar: Grammar, starts: np.ndarray, stops: np.ndarray
    ) -> pa.Array:
        token_ids = grammar.decode().astype("<u4", copy=False)
        spans = pairwise(np.append(starts, stops[-1]).tolist())
        return pa.array(
            [zlib.crc32(token_ids[start:stop]) for start, stop in spans], pa.int64()
        )

    return _read(spark, path, compute_checksums, "ids_crc32 long")
