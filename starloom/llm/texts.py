"""Helpers for batching texts by size for NumPy processing and splitting them into words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from starloom.llm.arrays import lengths_to_offsets

BATCH_BYTES = 1024**2

WHITE_SPACE = b" \t\n\v\f\r"
# All ASCII characters except letters and digits. Non-ASCII characters are always part of a word.
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def utf8(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def release_memory() -> None:
    """Release unused Arrow and C allocator memory to the operating system.

    Python workers are reused across tasks. Without this, each would retain the peak memory of every
    operator it has run, and the total counts against the executor's memory.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_batches(
    columns: Iterable[pa.Array], batch_bytes: int = BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield batches of texts in order, flushing each batch once it reaches ``batch_bytes``.

    Texts are never split, so a task's working memory depends on the batch size or its longest text.
    """
    batch, size = [], 0
    for column in columns:
        for value in column:
            batch.append(value.as_py())
            size += len(batch[-1]) + 1
            if size >= batch_bytes:
                yield batch
                batch, size = [], 0
    if batch:
        yield batch


def map_texts(
    batch_fn: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``batch_fn`` to batches of UTF-8 texts in an Arrow UDF, treating null as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [batch_fn(batch) for batch in iter_text_batches([texts])]
        )
        release_memory()
        return results

    return arrow_udf(apply, return_type)(utf8(text))


def init_once_per_task(factory: Callable[[], Callable]) -> Callable:
    """Return a wrapper that lazily calls ``factory`` once per task and delegates to the result."""
    cache = []

    def wrapper(texts: list[bytes]):
        if not cache:
            cache.append(factory())
        return cache[0](texts)

    return wrapper


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts, where ``codes`` index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    # Start offset of each text in ``codes``, followed by the end offset of the last text.
    bounds: np.ndarray

    @property
    def vocabulary(self) -> list[bytes]:
        """The distinct words as Python values."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()


def split_words(
    texts: list[bytes], separators: bytes, lower: bool = False
) -> EncodedWords:
    """Split on runs of ``separators``, which must include a space. ``lower`` lower-cases ASCII only."""
    joined = b" ".join([b"", *texts, b""])
    joined = joined.lower() if lower else joined
    word_byte_table = bytes(code not in separators for code in range(256))
    is_word_byte = np.frombuffer(joined.translate(word_byte_table), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = lengths_to_offsets(ends - starts), joined.translate(None, separators)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy().astype(np.int64),
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )
