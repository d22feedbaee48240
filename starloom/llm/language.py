"""Language identification by compression (Benedetto, Caglioti and Loreto, 2002).

Each language is modelled as a zstandard raw-content dictionary of sample passages. A text is
compressed with every dictionary and assigned the language with the smallest compressed size.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from starloom.errors import InvalidInputError
from starloom.llm.texts import map_texts, init_once_per_task
from starloom.operators.frames import create_literal_map

UNDETERMINED = "und"
MIN_MARGIN = 0.02

PASSAGE_CHARS = 256
# The main languages are the most frequent ones that together cover this fraction of the documents.
MAIN_LANGUAGE_COVERAGE = 0.95
# Compress in chunks; otherwise a long text would mostly match itself instead of the dictionary.
CHUNK_BYTES = 2048
# Per language, sample this many times more documents than the dictionary needs.
_OVERSAMPLING_FACTOR = 8
_SAMPLING_BUCKETS = 1 << 40

_COMPRESSION = {
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "strategy": zstandard.STRATEGY_LAZY,
    "window_log": 20,
    "hash_log": 17,
    "chain_log": 18,
    "search_log": 4,
    "min_match": 5,
    "write_content_size": False,
}
# A chunk that barely compresses is stored raw, giving the same size for every language. This
# padding always compresses, so the dictionaries can be compared even on very short texts.
_TAIL = bytes(64)
# Replace ASCII digits and punctuation with spaces, since they carry no language signal.
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
_PREDICTION = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def _normalise_text(text: str) -> bytes:
    """Return the lowercased words as UTF-8, each preceded by a single space."""
    return b" ".join([b"", *text.lower().encode().translate(_LETTERS_ONLY).split()])


def _select_main_languages(doc_counts: Mapping[str, int]) -> list[str]:
    languages = sorted(doc_counts, key=lambda name: (-doc_counts[name], name))
    cumulative_counts = np.cumsum([doc_counts[name] for name in languages])
    return languages[
        : np.searchsorted(
            cumulative_counts, MAIN_LANGUAGE_COVERAGE * sum(doc_counts.values())
        )
        + 1
    ]


def fit_dictionaries(
    docs: DataFrame,
    lang_column: str = "lang",
    passages: int = 512,
    max_languages: int = 512,
) -> dict[str, bytes]:
    """Build a compression dictionary per language from up to ``passages`` distinct passages.

    Documents and passages are sampled by hash. Dictionaries are truncated to the median size among
    the main languages, so frequent languages gain no size advantage and rare labels don't shrink
    the others. Rows with no language or text are ignored. More than ``max_languages`` languages
    raises ``InvalidInputError``, which bounds the data collected and broadcast.
    """
    language = col(lang_column).cast("string").alias("lang")
    labelled = docs.select("doc_id", language, "text").where(
        "lang IS NOT NULL AND text != ''"
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise InvalidInputError(
            f"the documents have more than {max_languages} languages"
        )
    if not doc_counts:
        return {}
    rates = create_literal_map(
        {
            name: _OVERSAMPLING_FACTOR * passages / count
            for name, count in doc_counts.items()
        }
    )
    sampled = labelled.where(
        pmod(xxhash64("doc_id"), _SAMPLING_BUCKETS)
        < rates[col("lang")] * _SAMPLING_BUCKETS
    )
    passage_array = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    hash_window = Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    selected_passages = (
        sampled.select("lang", explode(passage_array).alias("passage"))
        .where(col("passage").rlike(r"\p{L}"))
        .distinct()
        .withColumn("place", row_number().over(hash_window))
        .where(col("place") <= passages)
    )
    contents = {}
    for row in sorted(
        selected_passages.collect(), key=lambda row: (row.lang, row.place)
    ):
        contents.setdefault(row.lang, bytearray()).extend(_normalise_text(row.passage))
    main_languages = _select_main_languages(
        {name: doc_counts[name] for name in contents}
    )
    max_bytes = int(np.median([len(contents[name]) for name in main_languages] or 0))
    return {name: bytes(content[:max_bytes]) for name, content in contents.items()}


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _chunk_text(text: bytes) -> list[bytes]:
    """Split the normalised text into padded chunks. Return no chunks if it has no letters."""
    decoded = text.decode(errors="replace")
    normalised = (
        _normalise_text(decoded) + b" " if any(map(str.isalpha, decoded)) else b""
    )
    return [
        normalised[offset : offset + CHUNK_BYTES] + _TAIL
        for offset in range(0, len(normalised), CHUNK_BYTES)
    ]


class _Classifier:
    """Predict the language and margin score for each text in a batch."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._names = sorted(dictionaries)
        # A single language has no runner-up, so use an empty dictionary as the baseline.
        contents = [dictionaries[name] for name in self._names] + [b""] * (
            len(dictionaries) == 1
        )
        self._compressors = [
            _build_compressor(content).compress for content in contents
        ]

    def __call__(self, texts: list[bytes]) -> pa.Array:
        chunked_texts = list(map(_chunk_text, texts))
        sizes = np.zeros((len(texts), len(self._compressors)), np.int64)
        for lang_idx, compress in enumerate(self._compressors):
            sizes[:, lang_idx] = [
                sum(len(compress(chunk)) for chunk in chunks)
                for chunks in chunked_texts
            ]
        return pa.array(list(map(self._choose, sizes.tolist())), _PREDICTION)

    def _choose(self, sizes: list[int]) -> tuple[str, float]:
        if not any(sizes):
            return UNDETERMINED, 0.0
        best_idx = sizes.index(min(sizes[: len(self._names)]))
        best_size = sizes.pop(best_idx)
        return self._names[best_idx], max(0.0, 1 - best_size / min(sizes))


def _prediction_columns(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float
) -> dict[str, Column]:
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    prediction = map_texts(
        init_once_per_task(lambda: _Classifier(broadcast_dicts.value)),
        "lang_pred string, score double",
    )
    is_rejected = prediction["score"] <= min_margin
    return {
        "lang_pred": prediction["lang_pred"],
        "score": prediction["score"],
        "rejected": is_rejected,
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns without a shuffle.

    ``score`` is the margin: the relative reduction in the full text's compressed size from the
    runner-up to the best language. A text is ``rejected`` unless its score exceeds ``min_margin``.
    Ties are broken by language name. The prediction is ``und`` with score 0 if the text is null or
    has no letters, or if ``dictionaries`` is empty. Duplicate rows get identical results. Existing
    columns are preserved unless they share an output name. Empty input gives empty output.
    """
    return docs.withColumns(_prediction_columns(docs, dictionaries, min_margin))


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the rows that ``identify_language`` rejects, without adding columns."""
    return docs.where(~_prediction_columns(docs, dictionaries, min_margin)["rejected"])
