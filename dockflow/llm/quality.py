"""A document quality classifier trained with weak supervision instead of manual labels.

Overlapping heuristic labellers vote on every document. For each fault type, expectation-maximisation (Dawid and
Skene, 1979) estimates the labellers' accuracies from their agreement, which turns the votes into the probability that
a document is fault-free. These soft labels train a logistic regression scorer on hashed features, which generalises
to texts on which the labellers abstain. The training set is augmented with corrupted copies of some documents, so the
scorer also learns faults that are absent from the corpus.
"""

import itertools
import math
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm import labellers as rules
from dockflow.llm.labellers import BAD, GOOD, LABELLERS, Labeller, Text, votes
from dockflow.llm.sampling import stratified_sample_ids
from dockflow.llm.spoiling import make_corrupted_copies
from dockflow.runtime import materialize

_FEATURE_BITS = 10
# Limit per fault, so each label model is fitted on at most 3**8 distinct vote patterns.
_MAX_LABELLERS = 8
# One in this many sampled documents is augmented with corrupted copies.
_CORRUPTION_INTERVAL = 16
# Document-level metrics used by the scorer, each with its number of log-scale bins per doubling.
_DENSE_FEATURES = (
    (rules.letter_coincidence, 4),
    (rules.word_length, 1),
    (rules.fresh_spans, 1),
)
# Prior pseudo-counts: each labeller starts with 16 correct votes out of 20 for each class.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_RIDGE_PENALTY = 0.02
_MAX_ITERATIONS = 10_000
# EM iterations between extrapolation steps, and the most that one such step may change any probability.
_STEPS_PER_LEAP, _LONGEST_LEAP = 100, 0.05
# Return filtered rows to Spark in chunks of at most this size, to avoid copying a whole batch of texts.
_ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class LabelModel:
    """Label model for one fault: its labellers' indices in the votes, the fault-free prior, and their accuracies."""

    places: list[int]
    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good document, and the log-likelihood ratios of good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.right_on_good / (1 - self.right_on_bad)),
            np.log((1 - self.right_on_good) / self.right_on_bad),
        )

    def probability(self, vote_matrix: np.ndarray) -> np.ndarray:
        """Compute ``posterior`` for an in-memory array of votes."""
        (log_odds, good_weights, bad_weights), fault_votes = (
            self.evidence(),
            vote_matrix[..., self.places],
        )
        return _sigmoid(
            log_odds
            + (fault_votes == GOOD) @ good_weights
            + (fault_votes == BAD) @ bad_weights
        )

    def log_likelihood(self, vote_matrix: np.ndarray) -> np.ndarray:
        """Return the log probability of each row of votes, given which labellers abstain."""
        voted_good = vote_matrix[..., self.places] == GOOD
        voted_bad = vote_matrix[..., self.places] == BAD
        log_lik_good = voted_good @ np.log(self.right_on_good) + voted_bad @ np.log1p(
            -self.right_on_good
        )
        log_lik_bad = voted_bad @ np.log(self.right_on_bad) + voted_good @ np.log1p(
            -self.right_on_bad
        )
        return np.logaddexp(
            np.log(self.good_share) + log_lik_good,
            np.log1p(-self.good_share) + log_lik_bad,
        )

    def posterior(self, votes_col: Column) -> Column:
        """Return the probability that a document with these votes is free of the fault."""
        log_odds, *vote_weights = self.evidence()
        for i, (good_weight, bad_weight) in zip(
            self.places, np.transpose(vote_weights).tolist()
        ):
            log_odds += (
                F.when(votes_col[i] == GOOD, good_weight)
                .when(votes_col[i] == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class QualityModel:
    """A label model per fault, and the scorer's weights: one per hashed feature, followed by the intercept."""

    faults: dict[str, LabelModel]
    weights: np.ndarray

    def scores(self, contents: pa.Array) -> np.ndarray:
        """Compute ``score`` for an in-memory array of texts."""
        texts = (
            Text(content.as_py() or b"") for content in contents.cast(pa.large_binary())
        )
        return _sigmoid(
            np.array(
                [
                    features(text) @ self.weights if text.words else -np.inf
                    for text in texts
                ]
            )
        )

    def score(self, text: Column) -> Column:
        """Score the full text from 0 to 1, where 0.5 and above is good. Null or blank text scores 0.

        With this UDF, each task buffers several batches of texts on the heap until their scores return. For large
        tables use ``score_quality`` or ``drop_low_quality``, which avoid that buffering.
        """

        @F.arrow_udf("double")
        def quality_score(contents: pa.Array) -> pa.Array:
            return pa.array(self.scores(contents))

        return quality_score(text.cast("binary"))


def fit_label_model(
    patterns: np.ndarray, doc_counts: np.ndarray, labeller_indices: list[int]
) -> LabelModel:
    """Fit a label model by expectation-maximisation (EM) on distinct vote patterns and their document counts.

    A labeller's two accuracies are constrained to sum to at least 1, so a vote never favours the opposite class.

    When many models fit the votes equally well, as with two labellers, only the prior distinguishes them. Its effect
    per iteration shrinks as the corpus grows, so periodic Aitken extrapolation speeds up convergence. Fitting stops
    when the posteriors converge, or when an extrapolation and the iterations after it don't improve the likelihood.
    The likelihood is bounded, so the loop always terminates.
    """
    voted_good = patterns[:, labeller_indices] == GOOD
    voted_bad = patterns[:, labeller_indices] == BAD
    posterior = np.where(voted_bad.any(axis=1), 0.5 ** voted_bad.sum(axis=1), 1.0)
    delta, log_lik = np.zeros_like(posterior), -np.inf
    for iteration in itertools.count(1):
        good_counts = doc_counts * posterior
        bad_counts = doc_counts * (1 - posterior)
        sensitivity = (good_counts @ voted_good + _PRIOR_RIGHT) / (
            good_counts @ (voted_good | voted_bad) + _PRIOR_VOTES
        )
        specificity = (bad_counts @ voted_bad + _PRIOR_RIGHT) / (
            bad_counts @ (voted_good | voted_bad) + _PRIOR_VOTES
        )
        good_prior = (good_counts.sum() + _PRIOR_RIGHT) / (
            doc_counts.sum() + _PRIOR_VOTES
        )
        model = LabelModel(
            labeller_indices,
            good_prior,
            sensitivity,
            np.maximum(specificity, 1 - sensitivity),
        )
        prev_posterior = posterior
        posterior = model.probability(patterns)
        if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-6):
            return model
        prev_delta = delta
        delta = posterior - prev_posterior
        if iteration % _STEPS_PER_LEAP == 0:
            prev_log_lik = log_lik
            log_lik = np.average(model.log_likelihood(patterns), weights=doc_counts)
            if not log_lik > prev_log_lik + 1e-6:
                return model
            posterior = np.clip(
                posterior + _aitken_factor(prev_delta, delta) * delta, 0, 1
            )


def fit_quality_model(
    docs: DataFrame,
    *,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_size: int = 2000,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on ``docs`` (doc_id, text). The label models use the votes on all documents.

    The scorer is fitted in a single task, on a stratified sample of at most ``sample_size`` documents per predicted
    class, so that bad documents are learned well even when they are rare. Null and blank texts are ignored, long texts
    are not truncated, and a duplicate doc_id is sampled once. With no training data, every text with words scores 0.5.
    """
    indices_by_fault = defaultdict(list)
    for i, labeller in enumerate(labellers):
        indices_by_fault[labeller.fault].append(i)
    if not 1 <= max(map(len, indices_by_fault.values()), default=0) <= _MAX_LABELLERS:
        raise ValueError(
            f"give between 1 and {_MAX_LABELLERS} labellers for each fault"
        )

    def apply_labellers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_votes = pa.array(
                [votes(text.as_py(), labellers) for text in batch["text"]],
                pa.list_(pa.int8()),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "votes": batch_votes})

    texts = docs.filter(F.col("text").rlike(r"\S")).selectExpr(
        "bigint(doc_id)", "binary(text)"
    )
    doc_votes = materialize(
        texts.mapInArrow(apply_labellers, "doc_id long, votes array<tinyint>")
    )
    label_models = _fit_label_models(doc_votes, indices_by_fault, len(labellers))
    posterior = math.prod(
        model.posterior(F.col("votes")) for model in label_models.values()
    )
    sample_ids = stratified_sample_ids(
        doc_votes.withColumn("good", posterior >= 0.5), "good", sample_size, seed
    )
    sample = (
        texts.join(F.broadcast(sample_ids), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    return QualityModel(
        label_models, _fit_scorer(sample, labellers, list(label_models.values()))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return doc_id, ``score`` and ``keep`` (score >= threshold) for every row, without deduplicating or shuffling."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    texts = docs.selectExpr("doc_id", "binary(text)")
    scored = texts.mapInArrow(score_batches, texts.schema[:1].add("score", "double"))
    return scored.withColumn("keep", F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` marks as ``keep``."""
    # The rename resolves the column according to the session's case sensitivity setting.
    text_index = docs.withColumnRenamed("text", "text").columns.index("text")

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_ROWS_PER_CHUNK):
                yield chunk.filter(model.scores(chunk[text_index]) >= threshold)

    # Use positional column names, because duplicate or dotted names can't pass through Arrow.
    renamed = docs.toDF(*map(str, range(len(docs.columns))))
    try:
        return renamed.mapInArrow(filter_batches, renamed.schema).toDF(*docs.columns)
    except PySparkNotImplementedError:
        # Year-month intervals are also unsupported, so fall back to the UDF, which buffers rows on the heap.
        return docs.filter(model.score(F.col("text")) >= threshold)


def features(text: Text) -> np.ndarray:
    """Return square-root frequencies of hashed words, in-document word frequency bins and byte 4-grams of the shape.

    A few binned document-level metrics are hashed into the same feature space.
    """
    num_words = len(text.words)
    counts = np.fromiter(text.word_counts.values(), np.int64, len(text.word_counts))
    padded = b"  " + text.shape + b"  "
    ngrams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    word_hashes = np.fromiter(map(zlib.crc32, text.word_counts), np.uint32, len(counts))
    frequency_bins = np.where(counts > 2, np.log2(num_words / counts) + 2, 1).astype(
        np.uint32
    )
    metric_hashes = [
        zlib.crc32(
            f"{metric.__name__} {math.log2(metric(text)) * resolution // 1}".encode()
        )
        for metric, resolution in _DENSE_FEATURES
    ]
    frequencies = (
        _hash_features(ngrams) / len(ngrams)
        + (
            _hash_features(word_hashes, counts) / 4
            + _hash_features(frequency_bins, counts)
        )
        / num_words
    )
    return np.append(
        np.sqrt(frequencies + _hash_features(np.array(metric_hashes, np.uint32)) / 16),
        1,
    ).astype(np.float32)


def _aitken_factor(prev_delta: np.ndarray, delta: np.ndarray) -> float:
    """Estimate the remaining change as a capped multiple of ``delta``, assuming linear convergence (Aitken, 1926)."""
    rate = delta @ prev_delta / (prev_delta @ prev_delta)
    max_factor = _LONGEST_LEAP / np.abs(delta).max()
    return min(rate / (1 - rate), max_factor) if rate < 1 else max_factor


def _fit_label_models(
    doc_votes: DataFrame, indices_by_fault: dict[str, list[int]], num_labellers: int
) -> dict[str, LabelModel]:
    """Fit a label model per fault, counting the documents per vote pattern for all faults in a single pass."""
    fault_votes = (
        F.array(*(F.col("votes")[i] for i in indices))
        for indices in indices_by_fault.values()
    )
    pattern_counts = sorted(
        doc_votes.select(F.posexplode(F.array(*fault_votes)))
        .groupBy("pos", "col")
        .count()
        .collect()
    )
    models = {}
    for fault_index, (fault, indices) in enumerate(indices_by_fault.items()):
        fault_counts = [
            (pattern, count)
            for pos, pattern, count in pattern_counts
            if pos == fault_index
        ]
        patterns = np.zeros((len(fault_counts), num_labellers), np.int8)
        patterns[:, indices] = np.reshape(
            [pattern for pattern, _ in fault_counts], (-1, len(indices))
        )
        models[fault] = fit_label_model(
            patterns, np.array([count for _, count in fault_counts]), indices
        )
    return models


def _fit_scorer(
    sample: DataFrame, labellers: Sequence[Labeller], label_models: list[LabelModel]
) -> np.ndarray:
    """Build the training examples and fit the scorer on the executors, collecting only the weights to the driver."""

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in (
                (doc_id.as_py(), text.as_py()) for doc_id, text in zip(*batch.columns)
            ):
                texts = [
                    text,
                    *(
                        make_corrupted_copies(text)
                        if zlib.crc32(text) % _CORRUPTION_INTERVAL == 0
                        else ()
                    ),
                ]
                vote_matrix = np.array([votes(text, labellers) for text in texts])
                yield pa.record_batch(
                    {
                        "doc_id": [doc_id] * len(texts),
                        "posterior": math.prod(
                            model.probability(vote_matrix) for model in label_models
                        ),
                        "features": [features(Text(text)).tobytes() for text in texts],
                    }
                )

    def fit_weights(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        matrix = np.frombuffer(
            b"".join(table["features"].to_pylist()), np.float32
        ).reshape(len(table), -1)
        return pa.table(
            {
                "weights": [
                    _fit_logistic(matrix.astype(float), table["posterior"].to_numpy())
                ]
            }
        )

    examples = sample.mapInArrow(
        build_examples, "doc_id long, posterior double, features binary"
    )
    result = (
        examples.groupBy().applyInArrow(fit_weights, "weights array<double>").first()
    )
    return np.array(result.weights) if result else np.zeros(2**_FEATURE_BITS + 1)


def _hash_features(keys: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(
        (keys * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS), counts, 2**_FEATURE_BITS
    )


def _fit_logistic(matrix: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression on soft labels, using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        log_odds = matrix @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + _RIDGE_PENALTY * weights @ weights / 2

    weights = np.zeros(matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(matrix @ weights)
        gradient = matrix.T @ (predicted - targets) + _RIDGE_PENALTY * weights
        scaled = matrix * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-3:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise RuntimeError("the quality scorer did not settle")


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
