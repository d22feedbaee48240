"""Tests for nearest-neighbour search, compared against brute force."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starloom.llm import neighbours, queries
from starloom.llm.hilbert import hilbert_index
from starloom.llm.neighbours import SearchConfig, nearest_neighbours
from tests.support import make_df, to_sorted_tuples


def embeddings(spark, rows):
    vectors_df = make_df(spark, "vec_id long, embedding array<double>", rows)
    return vectors_df.withColumns(
        dict.fromkeys(["vector", "score", "rank", "curve"], lit("x"))
    )


def recall(result_df, vectors, k):
    """Validate the ranks and scores in the result and return recall@k."""
    results_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in to_sorted_tuples(result_df):
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
        results_by_query[query_id].append((-score, vec_id))
        assert rank == len(results_by_query[query_id]) and vec_id != query_id
    assert list(results_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, results in results_by_query.items():
        assert results == sorted(set(results)) and len(results) == k
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        hits += len(
            set(ranked_ids[ranked_ids != query_id][:k])
            & {vec_id for _, vec_id in results}
        )
    return hits / (k * len(results_by_query))


def run_neighbour_search(spark, vectors, config):
    df = embeddings(spark, enumerate(vectors.tolist()))
    return nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10, search=config)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_job_recall_is_at_least_90_percent(spark, large_sample_dir):
    rows = to_sorted_tuples(
        spark.read.parquet(f"{large_sample_dir}/embeddings.parquet")
    )
    vectors = np.array([row[1] for row in rows])
    assert (
        recall(queries.embedding_neighbours(spark, large_sample_dir), vectors, 20)
        >= 0.9
    )


def test_small_window_gives_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 32)).repeat(20, axis=0) + rng.normal(
        0, 0.2, (4000, 32)
    )
    assert (
        recall(
            run_neighbour_search(spark, vectors, SearchConfig(window=16)), vectors, 10
        )
        >= 0.95
    )


def test_extra_curves_are_used_only_when_they_reduce_cost():
    window_by_curves = {curves: 640_000 // curves**3 for curves in range(1, 9)}
    assert neighbours._choose_search_params(window_by_curves, 1.0, min_curves=3) == (
        8,
        1250,
    )
    assert neighbours._choose_search_params(window_by_curves, 0.001, min_curves=3) == (
        3,
        23_703,
    )
    assert neighbours._choose_search_params({1: 50, 2: 40}, 1.0, min_curves=3) == (
        2,
        40,
    )


def test_recall_with_varying_norms_many_duplicates_and_small_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 6)) * rng.lognormal(0, 0.4, (600, 1))
    vectors[::3] = 2 * vectors[0]
    assert (
        recall(
            run_neighbour_search(spark, vectors, SearchConfig(3, block_rows=8)),
            vectors,
            10,
        )
        >= 0.9
    )


def make_vectors_with_low_norm_duplicates():
    """Build vectors where a third are copies of one whose true neighbours all have larger norms."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(150, 32)).repeat(40, axis=0) + rng.normal(
        0, 0.05, (6000, 32)
    )
    vectors[::3] = 0.1 * rng.normal(size=32)
    return vectors


def test_heavily_duplicated_query_finds_higher_norm_neighbours(spark):
    vectors = make_vectors_with_low_norm_duplicates()
    result_df = run_neighbour_search(spark, vectors, SearchConfig())
    assert recall(result_df, vectors, 10) >= 0.9
    expected_ids = np.argsort(-vectors @ vectors[0])[:10].tolist()
    duplicate_results = to_sorted_tuples(
        result_df.where("query_id % 3 = 0"), "rank", "vec_id"
    )
    assert set(duplicate_results) == set(enumerate(expected_ids, 1))


def test_duplicate_vectors_do_not_exhaust_search_window(spark):
    df = embeddings(spark, enumerate([[1.0, 2.0]] * 300 + [[2.0, 4.0]] * 2))
    result_df = nearest_neighbours(
        df, df.where("vec_id = 0"), 5, search=SearchConfig(window=8)
    )
    assert [vec_id for _, vec_id in to_sorted_tuples(result_df, "rank", "vec_id")] == [
        300,
        301,
        1,
        2,
        3,
    ]


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid = [
        (0, [1.0, 1.0]),
        (9, [2.0]),
        (8, [0.0, 2.0]),
        (8, [0.0, 2.0]),
        (8, [5.0, 5.0]),
    ]
    df = embeddings(
        spark, [*valid, (7, [-1.0, 0, 3.0]), (None, [9.0]), *enumerate(invalid, 1)]
    )
    result_df = nearest_neighbours(df, df.where("vec_id < 7"), 20)
    assert to_sorted_tuples(result_df) == [
        (0, 1, 8, 2.0),
        (0, 2, 9, 2.0),
        (0, 3, 7, -1.0),
    ]


def test_empty_embeddings_or_queries_return_no_neighbours(spark):
    single_row_df = embeddings(spark, [(0, [1.0])])
    empty_df = embeddings(spark, [])
    assert nearest_neighbours(empty_df, single_row_df, 5).isEmpty()
    assert nearest_neighbours(single_row_df, empty_df, 5).isEmpty()
