"""Tests for SimHash near-duplicate grouping, compared against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from starloom.llm import queries
from starloom.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    documents,
    count_retained_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    evaluate_expression,
    make_df,
    read_tables,
    get_shuffles,
    to_sorted_tuples,
)

UINT64_MASK = (1 << 64) - 1


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = [
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(bits) or "0", 2)


def compute_reference_components(fingerprints, max_distance=3):
    """Map each fingerprint to its connected component, using pairwise Hamming distances."""
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(list(components), 2):
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance and b not in components[
            a
        ]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_fingerprints_match_reference_implementation(spark):
    texts = [row[1] for row in make_edge_case_rows()] + [
        "One",
        "one\x0bTWO",
        "a b c d",
        "a a a a a b",
        "É é",
    ]
    actual = [
        fingerprint & UINT64_MASK
        for fingerprint in evaluate_expression(spark, simhash, texts)
    ]
    assert actual == list(map(plain_fingerprint, texts))


def test_sample_components_match_brute_force(spark, sample_dir):
    texts = to_sorted_tuples(
        read_tables(sample_dir)["documents"].to_pylist(), "doc_id", "text"
    )
    hashes = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    components = compute_reference_components(hashes.values())
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(other for other in hashes if hashes[other] in components[value]),
        )
        for doc_id, value in hashes.items()
    ]
    assert to_sorted_tuples(queries.simhash_components(spark, sample_dir)) == expected
    assert any(doc_id != component_id for doc_id, _, component_id in expected)


@pytest.mark.parametrize(
    ("max_distance", "list_length"), [(3, 2048), (3, 12), (1, 40), (5, 100)]
)
def test_repeated_bucket_splitting_preserves_components(
    spark, max_distance, list_length
):
    rng, fingerprints = random.Random(max_distance), []
    for _ in range(40):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(8):
            byte_indices = rng.sample(range(8), max_distance + rng.randint(0, 1))
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << 8 * i + rng.randrange(8) for i in byte_indices)
            )
    # These fingerprints share so many bytes that splitting on another byte could lose matches.
    fingerprints += [UINT64_MASK - rng.getrandbits(21) for _ in range(160)]
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    df = make_df(spark, "fingerprint long", [(value,) for value in signed])
    components = compute_reference_components(signed, max_distance)
    actual = to_sorted_tuples(cluster_fingerprints(df, max_distance, list_length))
    assert actual == sorted((value, min(components[value])) for value in signed)


def test_groups_all_edge_case_rows(spark):
    groups_df = near_duplicate_groups(documents(spark, make_edge_case_rows()))
    assert to_sorted_tuples(groups_df, "doc_id", "component_id") == [
        *[(doc_id, 9000) for doc_id in (9000, 9001, 9002)],
        *[(doc_id, doc_id) for doc_id in (9003, 9004, 9005, 9006, 9006, 9006)],
        (9007, 9006),
        (None, 9000),
        (None, None),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 4000)
    duplicates = [(n, f"{long_text} {n % 3}", None, None) for n in range(30)]
    edge_cases = make_edge_case_rows()
    expected = [duplicates[0], *[edge_cases[i] for i in (0, 3, 4, 5, 6, 8, 10)]]
    assert count_retained_documents(
        drop_near_duplicates(documents(spark, edge_cases + duplicates[::-1]))
    ) == Counter(expected)


def test_deduplication_shuffles_text_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = drop_near_duplicates(documents(spark, [(1, "a"), (2, "a")]))
    assert sum("row" in columns for columns, _ in get_shuffles(deduplicated_df)) == 1


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    assert count_retained_documents(drop_near_duplicates(documents(spark, []))) == {}
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicate_groups(documents(spark, []), max_distance=8)
