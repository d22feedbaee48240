"""Tests for the toxicity, quality and language classifiers: holdout accuracy and edge cases."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starloom.errors import InvalidInputError
from starloom.llm import queries
from starloom.llm.language import drop_unidentified, fit_dictionaries, identify_language
from starloom.llm.quality import fit_quality, score_quality, with_statistics
from starloom.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from starloom.llm.training import HoldOut, binary_labels
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    count_retained_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    index_by_key,
    to_dicts,
    make_df,
    read_tables,
    to_sorted_tuples,
    write_tables,
)

INSULTS = ("nincompoop", "blockhead", "dunderpate")


def make_labels_df(spark, label_col, labels):
    return make_df(spark, f"doc_id long, {label_col} int", labels)


def get_holdout_pairs(rows, ground_truth, prediction_col, folds, fold):
    """Count the (actual, predicted) pairs for holdout documents with a ground truth label."""
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
        )
        assert 0 <= row["score"] <= 1
    holdout_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in ground_truth
    ]
    return Counter(
        (ground_truth[row["doc_id"]], row[prediction_col]) for row in holdout_rows
    )


def load_ground_truth(spark, data_dir, table, column):
    labels = spark.read.parquet(f"{data_dir}/{table}.parquet").select("doc_id", column)
    return dict(to_sorted_tuples(labels))


def test_toxicity_model_is_accurate_on_holdout(spark, large_sample_dir):
    rows = to_dicts(queries.toxicity_scores(spark, large_sample_dir))
    ground_truth = load_ground_truth(spark, large_sample_dir, "labels", "toxic")
    confusion = get_holdout_pairs(rows, ground_truth, "predicted", folds=5, fold=0)
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows)
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] <= 0.02 * confusion[0, 0]


def test_quality_model_is_accurate_on_holdout(spark, large_sample_dir):
    rows = to_dicts(queries.quality_scores(spark, large_sample_dir))
    ground_truth = load_ground_truth(spark, large_sample_dir, "labels", "quality")
    confusion = get_holdout_pairs(rows, ground_truth, "predicted", folds=4, fold=2)
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    assert (
        confusion[1, 0] <= 0.01 * confusion[1, 1]
        and confusion[0, 1] <= 0.03 * confusion[0, 0]
    )


def test_language_identification_is_accurate_on_holdout(spark, large_sample_dir):
    rows = to_dicts(queries.language_predictions(spark, large_sample_dir))
    ground_truth = load_ground_truth(spark, large_sample_dir, "documents", "lang")
    confusion = get_holdout_pairs(rows, ground_truth, "lang_pred", folds=4, fold=2)
    assert (
        sum(n for (actual, predicted), n in confusion.items() if actual == predicted)
        >= 0.99 * confusion.total()
    )
    assert sum(row["rejected"] for row in rows) <= 0.01 * len(rows)


@pytest.mark.parametrize(
    ("job", "table", "column", "folds", "fold"),
    [
        (queries.toxicity_scores, "labels", "toxic", 5, 0),
        (queries.quality_scores, "labels", "quality", 4, 2),
        (queries.language_predictions, "documents", "lang", 4, 2),
    ],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, sample_dir, tmp_path, job, table, column, folds, fold
):
    tables = {name: read_tables(sample_dir)[name] for name in ("documents", "labels")}
    rows = tables[table].to_pylist()
    holdout_rows = [
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
    ]
    for row, swapped_label in zip(
        holdout_rows, [row[column] for row in reversed(holdout_rows)], strict=True
    ):
        row[column] = swapped_label
    tables[table] = tables[table].from_pylist(rows, tables[table].schema)
    data_dirs = sample_dir, write_tables(tmp_path, tables)
    scores = [
        dict(to_sorted_tuples(job(spark, data_dir), "doc_id", "score"))
        for data_dir in data_dirs
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_labels_are_deduplicated_per_document(spark):
    raw_labels = [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (4, 0), (4, 0)]
    labels = make_labels_df(spark, "toxic", raw_labels)
    assert to_sorted_tuples(binary_labels(labels, "toxic")) == [(1, 1), (4, 0)]
    null_id_labels = labels.where("doc_id IS NULL")
    holdout = HoldOut(5, 0)
    assert holdout.training_rows(null_id_labels).isEmpty()
    assert to_sorted_tuples(null_id_labels.select(holdout.flag())) == [(False,)]


@pytest.fixture(scope="module")
def insulting(spark):
    """Return documents and their toxicity labels. Every fourth document contains an insult."""
    rows = [
        (n, generate_text(n, 60) + f" {INSULTS[n % 3]}" * (n % 4 == 0))
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (9000, 0),
        (9006, 0),
        (None, 1),
    ]
    return documents(spark, rows + make_edge_case_rows()), make_labels_df(
        spark, "toxic", labels
    )


def test_detects_unseen_misspellings_via_subword_embeddings(spark, insulting):
    texts = [
        "nincompooop",
        "BLOKHEAD!",
        "dunderp8te",
        "x" * 3000 + " blockheads",
        "the anly",
    ]
    unseen_docs = documents(
        spark,
        [(n, f"{generate_text(-n, 5000)} {text}") for n, text in enumerate(texts)],
    )
    scored = score_toxicity(unseen_docs, fit_toxicity(*insulting))
    assert [
        predicted for _, predicted in to_sorted_tuples(scored, "doc_id", "predicted")
    ] == [1, 1, 1, 1, 0]


def test_learns_rare_insults_from_one_or_two_examples(spark):
    # The insults and surrounding texts are synthetic test data.
    insults = {n: INSULTS[n % 3] for n in range(0, 240, 4)}
    insults |= {1: "mumpsimus", 2: "fopdoodle", 3: "fopdoodle"}
    rows = [(n, f"{generate_text(n, 60)} {insults.get(n, '')}") for n in range(240)]
    labels = make_labels_df(
        spark, "toxic", [(n, int(n in insults)) for n in range(240)]
    )
    words = enumerate(["mumpsimus", "fopdoodle", "the anly"], 500)
    eval_docs = documents(
        spark, rows[1:4] + [(n, f"{generate_text(n, 60)} {word}") for n, word in words]
    )
    scored = score_toxicity(eval_docs, fit_toxicity(documents(spark, rows), labels))
    assert [
        predicted for _, predicted in to_sorted_tuples(scored, "doc_id", "predicted")
    ] == [1] * 5 + [0]


def test_toxicity_model_fit_on_small_sample_scores_all_edge_cases(spark, insulting):
    model = fit_toxicity(
        *insulting, training=TrainingConfig(40, max_subwords=30, max_entries=300)
    )
    assert len(model.subwords) == 30
    scored = score_toxicity(
        documents(spark, make_edge_case_rows()).withColumn("Score", lit("x")), model
    )
    assert count_retained_documents(scored) == Counter(make_edge_case_rows())
    ((score, predicted),) = set(to_sorted_tuples(scored, "score", "predicted"))
    assert 0 < score < 0.5 and predicted == 0


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(9001, 1), (9006, 1)], 1)]
)
def test_toxicity_prediction_is_constant_without_both_classes(spark, labels, predicted):
    docs = documents(spark, make_edge_case_rows())
    model = fit_toxicity(docs, make_labels_df(spark, "toxic", labels))
    assert set(to_sorted_tuples(score_toxicity(docs, model), "predicted")) == {
        (predicted,)
    }


def test_quality_scores_match_gaussian_posterior_with_shrinkage(spark):
    low_quality_rows = [
        (n, generate_text(n, 30 + n).upper().replace(" ", "!! ")) for n in range(40, 55)
    ]
    rows = [(n, generate_text(n, 30 + n)) for n in range(40)] + low_quality_rows
    labels = [(n, int(n < 40)) for n in range(55)]
    docs_with_stats = with_statistics(documents(spark, rows + make_edge_case_rows()))
    model = fit_quality(
        docs_with_stats, make_labels_df(spark, "quality", labels), pooling=5, ridge=0.3
    )
    scored = to_dicts(score_quality(docs_with_stats, model))

    features = np.array([row["statistics"] for row in scored])
    row_labels = np.array([dict(labels).get(row["doc_id"], -1) for row in scored])
    class_samples = [features[row_labels == label] for label in (0, 1)]
    scatter_matrices = [
        np.cov(samples.T, bias=True) * len(samples) for samples in class_samples
    ]
    pooled_covariance = sum(scatter_matrices) / 55
    log_joints = []
    for samples, scatter in zip(class_samples, scatter_matrices, strict=True):
        covariance = 0.7 * (scatter + 5 * pooled_covariance) / (len(samples) + 5)
        covariance += 0.3 * np.diag(np.diag(pooled_covariance).clip(1e-6))
        deviations = features - samples.mean(axis=0)
        distances = (deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1)
        log_joints.append(
            np.log(len(samples) + 1)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
    log_odds = model.good.log_joint(features) - model.bad.log_joint(features)
    assert log_odds == pytest.approx(log_joints[1] - log_joints[0], rel=1e-6)
    expected = np.exp(log_joints[1] - np.logaddexp(*log_joints))
    assert [row["score"] for row in scored] == pytest.approx(expected, abs=1e-6)
    assert [row["predicted"] for row in scored if row["doc_id"] in range(55)] == [
        1
    ] * 40 + [0] * 15


def test_quality_score_is_smoothed_prior_with_single_class(spark):
    docs_with_stats = with_statistics(documents(spark, make_edge_case_rows()))
    model = fit_quality(
        docs_with_stats,
        make_labels_df(spark, "quality", [(9000, 1), (9001, 1), (9002, None)]),
    )
    scored = score_quality(docs_with_stats, model)
    assert count_retained_documents(scored) == Counter(make_edge_case_rows())
    assert [row["score"] for row in to_dicts(scored)] == pytest.approx(
        [0.75] * len(make_edge_case_rows())
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    langs = [*["aa"] * 60, *["bb"] * 10, *["cc"] * 10]
    rows = [(n, generate_text(n, 300, lang), lang) for n, lang in enumerate(langs)]
    return fit_dictionaries(documents(spark, rows + make_edge_case_rows()))


def test_language_identification_uses_full_text(spark, dictionaries):
    assert set(dictionaries) == set(SYLLABLES)
    texts = [
        generate_text(100, 5, "cc").upper(),
        f"{generate_text(101, 2000, 'aa')} {generate_text(102, 9000, 'bb')}",
        "qqq 数字",
        "12 + 34",
        None,
    ]
    predictions = identify_language(documents(spark, enumerate(texts)), dictionaries)
    assert [
        row[1:]
        for row in to_sorted_tuples(predictions, "doc_id", "lang_pred", "rejected")
    ] == [
        ("cc", False),
        ("bb", False),
        ("aa", True),
        ("und", True),
        ("und", True),
    ]


def test_drops_only_documents_with_unidentified_language(spark, dictionaries):
    docs = documents(spark, make_edge_case_rows()).where("doc_id IS DISTINCT FROM 9005")
    expected = [row for row in make_edge_case_rows() if len(row[1] or "") > 100]
    assert count_retained_documents(drop_unidentified(docs, dictionaries)) == Counter(
        expected
    )
    assert count_retained_documents(
        drop_unidentified(docs, {"aa": dictionaries["aa"]})
    ) == Counter(expected)
    assert drop_unidentified(docs, dictionaries, min_margin=0.99).isEmpty()


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(InvalidInputError, match="more than 1 languages"):
        fit_dictionaries(documents(spark, make_edge_case_rows()), max_languages=1)


def test_models_fit_on_empty_tables_can_still_score(spark):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, [(1, "the anly")])
    empty_labels = make_df(spark, "doc_id long, toxic int, quality int", [])
    toxicity_model = fit_toxicity(empty_docs, empty_labels)
    quality_model = fit_quality(with_statistics(empty_docs), empty_labels)
    for docs, count in ((empty_docs, 0), (single_doc, 1)):
        assert (
            to_sorted_tuples(score_toxicity(docs, toxicity_model), "predicted")
            == [(0,)] * count
        )
        assert (
            to_sorted_tuples(
                score_quality(with_statistics(docs), quality_model), "score"
            )
            == [(0.5,)] * count
        )
        predictions = index_by_key(
            identify_language(docs, fit_dictionaries(empty_docs)), "lang_pred"
        )
        assert list(predictions) == ["und"] * count


def test_noisy_labels_do_not_shrink_valid_language_dictionaries(spark):
    rows = [
        (n, generate_text(n, 100, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]
    noisy_rows = [(500 + n, "ok", f"stray{n}") for n in range(5)]
    baseline, with_noise = (
        fit_dictionaries(documents(spark, corpus))
        for corpus in (rows, rows + noisy_rows)
    )
    assert {lang: with_noise[lang] for lang in baseline} == baseline


def test_fits_dictionary_for_language_with_mostly_empty_texts(spark):
    rows = [
        (n, generate_text(n, 100, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 3)
    ]
    rows += [(n, "" if n % 2 else None, "bb") for n in range(10, 5000)]
    assert set(fit_dictionaries(documents(spark, rows), passages=4)) == {"aa", "bb"}
