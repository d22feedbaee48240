"""Round-trip tests for token files, compared against the tokenizers library on unsplit texts."""

import os
import random
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import queries, tokenizing
from starloom.llm.grammar import MIN_PAIR_FREQUENCY, compress
from starloom.llm.token_files import read_document, read_token_files, write_token_files
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import read_tables, to_sorted_tuples

# Edge cases for the splitting and lowercasing applied before tokenization.
TEXT_FRAGMENTS = [
    *(
        "J",
        "a",
        "It",
        "Σ",
        "İ",
        "é",
        "ß",
        "7",
        "語",
        "😀",
        "\u030c",
        "\u0338",
        "\u1dc2",
    ),
    *("'s", "'LL", "'", ".", "=", "!!", "<|endoftext|>", "<|ENDOFTEXT|>"),
    *(" ", " ", "\n", "\x0b", "\x1c", "\x00", "\u00a0", "\u0085"),
]


def get_tokenizer_path(name=queries.TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def encode_with_reference_tokenizer(texts, name=queries.TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 2, 70_000]), st.integers(1, 20)), max_size=60
    ),
    st.integers(1, 6),
    st.data(),
)
def test_grammar_decodes_any_range_losslessly(runs, repeats, data):
    ids = [token for token, length in runs for _ in range(length)] * repeats
    grammar = compress(np.array(ids, np.uint32))
    assert grammar.decode().tolist() == ids
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.decode_range(start, stop).tolist() == ids[start:stop]


def test_repeated_passages_compress_to_few_symbols():
    passage = np.random.default_rng(1).integers(0, 200_000, 100_000, np.uint32)
    grammar = compress(np.tile(passage, 6))
    assert len(grammar.symbols) < 1000 and len(grammar.terminals) > 1 << 16
    assert np.array_equal(grammar.decode(), np.tile(passage, 6))
    assert len(compress(np.zeros(100_000, np.uint32)).symbols) < 30


def test_sparsely_repeated_passage_compresses_to_one_symbol():
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 50_000, 500)
    fillers = rng.integers(0, 50_000, (8, 12_000))
    ids = np.concatenate(
        [part for filler in fillers for part in (filler, passage)]
    ).astype(np.uint32)
    grammar = compress(ids)
    assert len(grammar.symbols) == fillers.size + 8
    assert (
        max(Counter(pairwise(grammar.symbols.tolist())).values()) < MIN_PAIR_FREQUENCY
    )
    assert np.array_equal(grammar.decode(), ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 100_000)
    encoder = tokenizing.Encoder(Path(get_tokenizer_path(name)).read_text())
    rng = random.Random(3)
    for _ in range(6):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9)))
            for _ in range(2000)
        ]
        ids, offsets = encoder.encode([text.encode() for text in texts])
        assert [
            ids[a:b].tolist() for a, b in pairwise(offsets)
        ] == encode_with_reference_tokenizer(texts, name)


def test_edge_case_rows_round_trip_in_order_across_shards_and_parts(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *[(n * 37 % 101 - 5, generate_text(n, n)) for n in range(101)],
    ]
    path = str(tmp_path)
    write_token_files(
        documents(spark, rows), path, get_tokenizer_path(), 7, 2000, part_bytes=100_000
    )
    actual = to_sorted_tuples(
        read_token_files(spark, path), "start", "doc_id", "ids", "n_tokens"
    )
    offsets, doc_ids, ids, lengths = map(list, zip(*actual, strict=True))
    encoded = encode_with_reference_tokenizer(row[1] for row in rows)
    expected = [
        {"doc_id": row[0], "ids": [*tokens, 7]} for row, tokens in zip(rows, encoded)
    ]
    assert to_sorted_tuples(
        {"doc_id": doc_id, "ids": tokens} for doc_id, tokens in zip(doc_ids, ids)
    ) == to_sorted_tuples(expected)
    assert doc_ids == [doc_id for doc_id, _ in to_sorted_tuples(expected)]
    assert lengths == list(map(len, ids)) and offsets == [0, *accumulate(lengths)][:-1]
    for doc_id in (50, 9006, 500):
        doc_rows = to_sorted_tuples(
            read_document(spark, path, doc_id), "start", "doc_id", "ids", "n_tokens"
        )
        assert doc_rows == [row for row in actual if row[1] == doc_id]


def test_job_returns_expected_checksums_and_compresses_tokens(
    spark, sample_dir, tmp_path
):
    docs = read_tables(sample_dir)["documents"].sort_by("doc_id").to_pydict()
    ids = [
        np.array([*tokens, 1], "<u4")
        for tokens in encode_with_reference_tokenizer(docs["text"])
    ]
    offsets = [0, *accumulate(map(len, ids))]
    expected = list(zip(docs["doc_id"], offsets, map(len, ids), map(zlib.crc32, ids)))
    assert (
        to_sorted_tuples(queries.token_checksums(spark, sample_dir, str(tmp_path)))
        == expected
    )
    stored_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("shards/*.parquet")
    )
    assert stored_bytes < 0.75 * 2 * offsets[-1]


def test_empty_input_produces_files_without_documents(spark):
    assert queries.encode_and_verify(documents(spark, [])).isEmpty()
