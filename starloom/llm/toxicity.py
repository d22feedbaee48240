"""Toxicity classification with bag-of-subwords (Bojanowski et al., 2017; Joulin et al., 2017).

Each text is represented as a bag of the character n-grams of its words. The n-gram embeddings are
mean-pooled and fed to a linear softmax classifier, and both are trained jointly. An unseen
misspelling shares most of its n-grams, and therefore their embeddings, with the original word.

Toxic content is often a few words among hundreds, so the vocabulary is limited to n-grams that are
markedly more frequent in toxic texts; the others would dilute the average. One toxic occurrence is
enough to qualify. However, most rare n-grams qualify by chance, so they are pooled separately from
the statistically significant ones and trained after them. Weight decay keeps their embeddings near
zero unless no other feature explains a toxic label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, sqrt, xxhash64

from starloom.llm.arrays import (
    HASH_MULTIPLIER,
    HashSet,
    lengths_to_offsets,
    offsets_to_parent_indices,
    take_lists,
)
from starloom.llm.texts import (
    NOT_ALPHANUMERIC,
    EncodedWords,
    map_texts,
    split_words,
    iter_text_batches,
    utf8,
)
from starloom.llm.training import binary_labels
from starloom.operators.dedup import keep_first
from starloom.operators.frames import union_all
from starloom.sources.scratch import materialize

NGRAM_SIZES = range(3, 7)
# An n-gram gets an embedding if its rate in toxic texts exceeds MIN_RATE_RATIO times its rate in
# clean texts. It is significant if that also holds at the lower confidence bound, and rare
# otherwise. For small samples, the top MIN_SUBWORDS candidates are treated as significant anyway.
MIN_RATE_RATIO = 2.0
STANDARD_ERRORS = 3.5
MIN_SUBWORDS = 32
# L2 norm of the pooling weights of a text's rare n-grams. With mean pooling, spurious n-grams in a
# long text would dilute a toxic word; with sum pooling, they would add up to a false positive.
RARE_WEIGHT = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Training size limits and optimiser hyperparameters."""

    # Per label, sample the documents with the lowest doc_id hashes. Texts are not truncated.
    max_rows_per_label: int = 10_000
    # Optional vocabulary size limit. The most significant n-grams are kept.
    max_subwords: int | None = None
    # Downsample if the bags exceed this many (text, subword) entries, at 12 bytes each.
    max_entries: int = 4_000_000
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.05
    weight_decay: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Row i of ``embeddings`` is for the n-gram with hash ``subwords[i]``.

    An extra row holds the end-of-text token, which is added to every bag so that none is empty.
    ``sure`` is a boolean mask of the n-grams that are significantly more frequent in toxic texts.
    """

    subwords: np.ndarray
    sure: np.ndarray
    embeddings: np.ndarray
    classifier: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        bags = _SubwordBags.of(texts, self.subwords, self.sure)
        return bags.softmax(self.embeddings @ self.classifier)[:, 1]


def _tokenize(texts: list[bytes]) -> EncodedWords:
    return split_words(texts, NOT_ALPHANUMERIC, lower=True)


def _hash_ngrams(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, hashes) for each n-gram size, with boundary markers around each word."""
    delimited = b"<%b>" % b"><".join(words) if words else b""
    code_points = np.frombuffer(
        delimited.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
    )
    word_ids = np.cumsum(code_points == ord("<")) - 1
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for size in range(1, NGRAM_SIZES.stop):
        hashes = (hashes[:-1] ^ code_points[size - 1 :]) * HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            end_word_ids = word_ids[size - 1 :]
            within_word = word_ids[: len(end_word_ids)] == end_word_ids
            yield end_word_ids[within_word], hashes[within_word]


@dataclass(frozen=True)
class _SubwordBags:
    """A sparse text-by-subword matrix of pooling weights in CSR format."""

    bounds: np.ndarray
    subwords: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(
        cls, texts: list[bytes], vocab: np.ndarray, is_significant: np.ndarray
    ) -> _SubwordBags:
        words = _tokenize(texts)
        vocab_set = HashSet(vocab)
        matches = []
        for word_ids, hashes in _hash_ngrams(words.vocabulary):
            positions, matched_ids = vocab_set.find(hashes)
            matches.append((word_ids[positions], matched_ids))
        word_ids, vocab_ids = np.concatenate(matches, axis=1)
        word_offsets = lengths_to_offsets(
            np.bincount(word_ids, minlength=len(words.distinct))
        )
        subword_ids, offsets = take_lists(
            vocab_ids[np.argsort(word_ids)], word_offsets, words.codes
        )
        text_ids = offsets_to_parent_indices(offsets[words.bounds])
        num_cols = len(vocab) + 1
        end_tokens = np.arange(len(texts)) * num_cols + len(vocab)
        flat_indices, counts = np.unique(
            np.append(text_ids * num_cols + subword_ids, end_tokens), return_counts=True
        )
        text_ids, subword_ids = np.divmod(flat_indices, num_cols)
        is_rare = ~np.append(is_significant, True)[subword_ids]
        weights = counts / np.bincount(text_ids, counts * ~is_rare)[text_ids]
        weights[is_rare] = RARE_WEIGHT / np.sqrt(
            np.bincount(text_ids, is_rare)[text_ids[is_rare]]
        )
        return cls(lengths_to_offsets(np.bincount(text_ids)), subword_ids, weights)

    def only(self, subword_mask: np.ndarray) -> _SubwordBags:
        """Filter to the subwords selected by ``subword_mask`` and reindex them."""
        entry_mask = subword_mask[self.subwords]
        subword_ids = (np.cumsum(subword_mask) - 1)[self.subwords[entry_mask]]
        return _SubwordBags(
            lengths_to_offsets(entry_mask)[self.bounds],
            subword_ids,
            self.shares[entry_mask],
        )

    def logits(self, subword_logits: np.ndarray) -> np.ndarray:
        """Pool subword logits per text. Pooling commutes with the linear layer, so it runs last."""
        weighted = subword_logits[self.subwords] * self.shares[:, None]
        return np.add.reduceat(weighted, self.bounds[:-1])

    def softmax(self, subword_logits: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each text."""
        logits = self.logits(subword_logits)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows_per_label: int
) -> DataFrame:
    """Sample distinct labelled texts, at most one per doc_id. The limit caps the broadcast size."""
    sampled_labels = union_all(
        labels.where(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows_per_label)
        for label in (0, 1)
    )
    sample = docs.select("doc_id", utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = keep_first(sample, ["doc_id"], ["text"])
    return materialize(sample.groupBy("text").agg(F.max("label").alias("label")))


def _ngram_frequencies(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes and their counts, counting each word once per text."""
    words = _tokenize(texts)
    word_text_keys = np.sort(
        words.codes * len(texts) + offsets_to_parent_indices(words.bounds)
    )
    doc_freqs = np.bincount(
        word_text_keys[np.diff(word_text_keys, prepend=-1) > 0] // len(texts)
    )
    word_ids, hashes = map(
        np.concatenate, zip(*_hash_ngrams(words.vocabulary), strict=True)
    )
    unique_hashes, ngram_ids = np.unique(hashes, return_inverse=True)
    return unique_hashes, np.bincount(ngram_ids, doc_freqs[word_ids]).astype(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            label_texts = batch["text"].filter(batch["label"].to_numpy() == label)
            for texts in iter_text_batches([label_texts]):
                hashes, counts = _ngram_frequencies(texts)
                columns = {
                    "hash": hashes.view(np.int64),
                    "toxic": counts * label,
                    "uses": counts,
                }
                yield pa.record_batch(columns)


def _select_discriminative_subwords(
    sample: DataFrame, max_subwords: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes of n-grams overrepresented in toxic texts, and a significance mask."""
    counts = materialize(
        sample.mapInArrow(_count_ngrams, "hash long, toxic long, uses long")
        .groupBy("hash")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum(col("uses") - col("toxic")).alias("clean"),
        )
    )
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return np.empty(0, np.uint64), np.empty(0, bool)
    # Lower bound of the Wilson score interval for the toxic proportion of an n-gram's occurrences.
    toxic = col("toxic")
    clean = col("clean")
    z = STANDARD_ERRORS
    margin = z * sqrt(toxic * clean / (toxic + clean) + z**2 / 4)
    lower_bound = (toxic + z**2 / 2 - margin) / (toxic + clean + z**2)
    min_toxic_share = (
        MIN_RATE_RATIO * total_toxic / (MIN_RATE_RATIO * total_toxic + total_clean)
    )
    candidates_df = counts.where(toxic / (toxic + clean) > min_toxic_share)
    candidates_df = candidates_df.select("hash", lower_bound.alias("sure_share"))
    if max_subwords is not None:
        candidates_df = candidates_df.orderBy(desc("sure_share"), "hash").limit(
            max_subwords
        )
    candidates = candidates_df.toArrow().sort_by(
        [("sure_share", "descending"), ("hash", "ascending")]
    )
    num_significant = np.count_nonzero(
        candidates["sure_share"].to_numpy() > min_toxic_share
    )
    hashes = candidates["hash"].to_numpy().view(np.uint64)
    ranks = np.argsort(hashes)
    return hashes[ranks], ranks < max(num_significant, MIN_SUBWORDS)


def _collect_bags(
    sample: DataFrame,
    subwords: np.ndarray,
    is_significant: np.ndarray,
    max_entries: int,
) -> tuple[_SubwordBags, np.ndarray]:
    """Collect the sample's bags and labels in an order that is independent of partitioning."""

    def encode_bags(texts: list[bytes]) -> pa.Array:
        bags = _SubwordBags.of(texts, subwords, is_significant)
        fields = [bags.subwords.astype(np.int32), bags.shares]
        entries = pa.StructArray.from_arrays(fields, ["subword", "share"])
        return pa.ListArray.from_arrays(bags.bounds, entries)

    bag = map_texts(encode_bags, "array<struct<subword: int, share: double>>")
    bags_df = materialize(
        sample.select("label", xxhash64("text").alias("draw"), bag.alias("bag"))
    )
    sizes = (
        bags_df.select("draw", F.size("bag").alias("entries")).toArrow().sort_by("draw")
    )
    overflow_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["entries"].to_numpy()) > max_entries
    ]
    if len(overflow_hashes):
        bags_df = bags_df.where(col("draw") < int(overflow_hashes[0]))
    table = bags_df.toArrow().sort_by("draw")
    bag_array = table["bag"].combine_chunks()
    subword_ids, weights = (field.to_numpy() for field in bag_array.flatten().flatten())
    bags = _SubwordBags(
        lengths_to_offsets(bag_array.value_lengths().to_numpy()), subword_ids, weights
    )
    return bags, table["label"].to_numpy()


def _optimise_with_adam(
    params: tuple, gradient_fn: Callable[[], tuple], training: TrainingConfig
) -> None:
    """Update ``params`` in place using Adam with weight decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, training.steps + 1):
        step_size = training.learning_rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        states = zip(params, gradient_fn(), first_moments, second_moments, strict=True)
        for param, gradient, first_moment, second_moment in states:
            gradient += training.weight_decay * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _fit_significant_subwords(
    bags: _SubwordBags, num_subwords: int, labels: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Jointly fit ``num_subwords`` embeddings and the classifier by minimising cross-entropy."""
    rng = np.random.default_rng(training.seed)
    embeddings = rng.normal(0, 0.1, (num_subwords, training.dimensions))
    classifier = rng.normal(0, 0.1, (training.dimensions, 2))
    text_ids = offsets_to_parent_indices(bags.bounds)
    one_hot_labels = np.eye(2)[labels]

    def compute_gradients() -> tuple:
        errors = bags.softmax(embeddings @ classifier) - one_hot_labels
        logit_gradients = np.column_stack(
            [
                np.bincount(bags.subwords, bags.shares * error[text_ids], num_subwords)
                for error in errors.T
            ]
        )
        return logit_gradients @ classifier.T, embeddings.T @ logit_gradients

    _optimise_with_adam((embeddings, classifier), compute_gradients, training)
    return embeddings, classifier


def _fit_rare_subwords(
    bags: _SubwordBags,
    num_subwords: int,
    labels: np.ndarray,
    logits: np.ndarray,
    classifier: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Fit ``num_subwords`` additional embeddings to correct the residual error of ``logits``.

    The classifier depends on a single embedding direction and weight decay removes the others, so
    only each vector's norm is fitted. Norms are clipped at zero so that a rare subword cannot
    offset toxic content in the same text.
    """
    direction = classifier[:, 1] - classifier[:, 0]
    log_odds = logits[:, 1] - logits[:, 0]
    direction_norm = np.linalg.norm(direction)
    norms = np.zeros(num_subwords)
    text_ids = offsets_to_parent_indices(bags.bounds)
    scaled_weights = direction_norm * bags.shares

    def compute_gradients() -> tuple:
        corrections = np.bincount(
            text_ids, scaled_weights * norms.clip(0)[bags.subwords], len(labels)
        )
        errors = (1 + np.tanh((log_odds + corrections) / 2)) / 2 - labels
        return (
            np.bincount(
                bags.subwords, scaled_weights * errors[text_ids], num_subwords
            ).astype(float),
        )

    _optimise_with_adam((norms,), compute_gradients, training)
    return np.outer(norms.clip(0), direction / direction_norm)


def _fit_model(
    subwords: np.ndarray,
    is_significant: np.ndarray,
    bags: _SubwordBags,
    labels: np.ndarray,
    training: TrainingConfig,
) -> ToxicityModel:
    """Fit significant n-grams first, then rare ones, which would overfit if trained jointly."""
    significant_mask = np.append(is_significant, True)
    significant_bags = bags.only(significant_mask)
    embeddings = np.empty((len(significant_mask), training.dimensions))
    embeddings[significant_mask], classifier = _fit_significant_subwords(
        significant_bags, significant_mask.sum(), labels, training
    )
    logits = significant_bags.logits(embeddings[significant_mask] @ classifier)
    rare_mask = ~significant_mask
    embeddings[rare_mask] = _fit_rare_subwords(
        bags.only(rare_mask), rare_mask.sum(), labels, logits, classifier, training
    )
    return ToxicityModel(subwords, is_significant, embeddings, classifier)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a toxicity model on a bounded sample of the documents labelled 0 or 1 in ``labels``.

    Spark counts the sample's n-grams and builds its bags; numpy then fits the weights. Identical
    texts are deduplicated. If only one class is present, the model always predicts that class. If
    there are no labelled documents, it predicts 0.
    """
    sample = _sample_labelled_texts(
        docs, binary_labels(labels, label_col), training.max_rows_per_label
    )
    subwords, is_significant = _select_discriminative_subwords(
        sample, training.max_subwords
    )
    bags, targets = _collect_bags(
        sample, subwords, is_significant, training.max_entries
    )
    if not len(targets):
        bags = _SubwordBags.of([b""], subwords, is_significant)
        targets = np.zeros(1, int)
    return _fit_model(subwords, is_significant, bags, targets, training)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Every row, including duplicates and rows with a null doc_id, is scored on its full text without
    a shuffle. Null and empty texts score the same as a text with no in-vocabulary n-grams. Existing
    columns with either name are overwritten; others are preserved. Empty input gives empty output.
    """
    score = map_texts(lambda texts: pa.array(model.score(texts)), "double")
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
