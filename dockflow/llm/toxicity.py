"""Toxicity classification using a support vector machine (SVM) with a subsequence string kernel and Nystroem landmarks.

Training uses multiple-instance learning, with each labelled sentence as a bag of words (Andrews, Tsochantaridis and
Hofmann, 2002): every word of a clean sentence must lie on the clean side of the margin, and one word of a toxic
sentence, its *witness*, on the toxic side. Scores are max-pooled over words and then over sentences, so text length
neither dilutes nor inflates them. Words are compared with ``string_kernel``, projected onto a few hundred landmark
words (Williams and Seeger, 2001).

Labels may apply to single sentences or whole documents. All sentences of a clean text are treated as clean. In a toxic
text, the sentences containing the words most predictive of the label are treated as toxic.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.sampling import stratified_sample_ids
from dockflow.llm.sentences import SplitWordMatcher, iter_sentence_batches
from dockflow.llm.string_kernel import LandmarkKernel
from dockflow.runtime import materialize

_CANDIDATES_PER_LANDMARK = 32
_LOOKALIKES_PER_LANDMARK = 3
_WITNESSES_PER_TEXT = 3
_TRAINING_ROUNDS = 3
# The squared hinge loss penalty (C) is this value divided by the square root of the number of toxic sentences.
_PENALTY = 200.0
# A witness's obfuscations together get about this fraction of its weight. Rarer witnesses may be noise, so get none.
_DISGUISE_SHARE = 0.15
_MIN_SENTENCES_TO_DISGUISE = 3
# Sigmoid slope: a margin of 1 scores 0.98 and a margin of -1 scores 0.02.
_ODDS_PER_MARGIN = 4.0
_WORD_CACHE_SIZE = 2**19
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. A word's margin is ``bias`` plus the dot product of ``weights`` and its kernel with ``landmarks``.

    ``insults`` are the landmarks with a positive margin. ``clean_pieces`` are their substrings that occur as words in
    clean texts.
    """

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    insults: tuple[str, ...] = ()
    clean_pieces: tuple[str, ...] = ()


class WordScorer:
    """Computes and caches a model's margin for each word."""

    def __init__(self, model: ToxicityModel):
        self._weighted = LandmarkKernel(model.landmarks).combination(model.weights)
        self._bias = model.bias
        self._words = pa.array([], pa.string())
        self._margins = np.zeros(0)

    def __call__(self, words: pa.Array) -> np.ndarray:
        n_cached = len(self._words)
        indexed = pa.concat_arrays([self._words, words]).dictionary_encode()
        # Round because the floating-point error of a matrix product depends on the other words in the batch.
        margins = np.append(
            self._margins,
            (self._weighted(indexed.dictionary[n_cached:]) + self._bias).round(6),
        )
        # Frequent words tend to appear early, so keep the earliest entries when the cache is full.
        self._words, self._margins = (
            indexed.dictionary[:_WORD_CACHE_SIZE],
            margins[:_WORD_CACHE_SIZE],
        )
        return margins[indexed.indices[n_cached:].to_numpy()]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    landmarks: int = 512,
    sample_size: int = 20_000,
    sentence_limit: int = 8000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the texts in ``docs`` (doc_id, text) that are labelled 1 or 0 in ``labels`` (doc_id, toxic).

    Training uses at most ``sample_size`` whole texts per class and at most ``sentence_limit`` of their toxic sentences.
    Clean sentences stay on the executors; each round collects only their highest-margin words as hard negatives. At
    most half of the landmarks are witnesses, and the rest are hard negatives.

    Null ids, labels and texts are ignored. Texts are deduplicated, and an id or text with conflicting labels is toxic.
    Ties between words are broken by code point order. With no toxic examples (e.g. empty input), nothing is flagged.
    """
    if min(landmarks // 2, sample_size, sentence_limit) < 1:
        raise ValueError(
            "it takes at least two landmarks, one text of each class and one sentence"
        )
    valid_labels = labels.selectExpr(
        "bigint(doc_id)", "int(toxic) = 1 AS toxic"
    ).dropna()
    sample = stratified_sample_ids(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        "toxic",
        sample_size,
        seed,
    )
    labelled_docs = docs.selectExpr("bigint(doc_id)", "text").join(
        F.broadcast(sample), "doc_id"
    )
    texts = materialize(
        labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    )
    counts = texts.mapInArrow(_count_mentions, "word string, toxic long, clean long")
    vocabulary = materialize(
        counts.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    candidates = _extract_toxic_sentences(
        texts, vocabulary, landmarks * _CANDIDATES_PER_LANDMARK
    ).distinct()
    sentences = (
        candidates.orderBy(F.xxhash64(F.lit(seed), *candidates.columns))
        .limit(sentence_limit)
        .collect()
    )

    witnesses, negatives = Counter(sorted(row.witness for row in sentences)), {}
    seeds = [word for word, _ in witnesses.most_common(landmarks // 2)]
    model = ToxicityModel(seeds, np.ones(len(seeds)), -1.0)
    n_per_round = (landmarks - len(seeds)) // _TRAINING_ROUNDS
    for _ in range(_TRAINING_ROUNDS if seeds else 0):
        hard_negatives = _mine_hard_negatives(
            vocabulary, model, list(negatives), landmarks * _LOOKALIKES_PER_LANDMARK
        )
        negatives |= hard_negatives
        model = fit_kernel_svm(
            [*model.landmarks, *list(hard_negatives)[:n_per_round]],
            witnesses,
            negatives,
        )
        witnesses = _select_witnesses(sentences, model)
    return _with_insults(model, vocabulary)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return doc_id, ``score`` (0 to 1), ``toxic`` (score >= ``threshold``) and ``evidence`` per row, with no shuffle.

    Texts are never truncated. For toxic texts, ``evidence`` holds the normalized words of the highest-scoring sentence
    (the first on ties). Null texts and texts with no words score 0. Duplicate rows get identical scores, other columns
    are ignored, and empty input returns no rows.

    A learned insult split by spaces is also scored as one word, unless every fragment occurs as a word in clean texts.
    """
    # Each Python worker caches its copy of a broadcast, so margins stored there are reused across its tasks.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "margins" not in worker_cache.value:
            worker_cache.value["margins"] = WordScorer(model)
        split_word_matcher = SplitWordMatcher(model.insults, model.clean_pieces)
        for batch, raw_sentences in iter_sentence_batches(batches):
            sentences = split_word_matcher.rejoined(raw_sentences)
            margins = sentences.maxima(worker_cache.value["margins"](sentences.words))
            sentence_scores = (1 + np.tanh(_ODDS_PER_MARGIN * margins / 2)) / 2
            scores = np.zeros(len(batch))
            np.maximum.at(scores, sentences.texts, sentence_scores)
            top_idx = np.flatnonzero(
                (sentence_scores == scores[sentences.texts])
                & (sentence_scores >= threshold)
            )
            evidence_idx = pc.index_in(
                np.arange(len(batch)), pa.array(sentences.texts[top_idx])
            )
            columns = [
                batch["doc_id"],
                scores,
                scores >= threshold,
                sentences.written(top_idx).take(evidence_idx),
            ]
            yield pa.record_batch(columns, ["doc_id", "score", "toxic", "evidence"])

    texts = docs.selectExpr("bigint(doc_id)", "string(text)")
    return texts.mapInArrow(
        score_partition, "doc_id long, score double, toxic boolean, evidence string"
    )


def fit_kernel_svm(
    landmarks: list[str], witnesses: Mapping[str, int], negatives: Mapping[str, int]
) -> ToxicityModel:
    """Fit a kernel SVM that separates witnesses from clean words, using their counts as sample weights.

    Obfuscated witnesses are added as virtual examples (Schoelkopf, Burges and Vapnik, 1996). They widen the margin
    around an insult as far as nearby clean words allow. A word with no similarity to any landmark is classified clean.
    """
    examples = [
        *witnesses.items(),
        *((word, -count) for word, count in negatives.items()),
        ("", -sum(witnesses.values())),
    ]
    for word, count in witnesses.items():
        obfuscations = (
            list(_generate_obfuscations(word))
            if count >= _MIN_SENTENCES_TO_DISGUISE
            else []
        )
        examples += [
            (variant, count * _DISGUISE_SHARE / len(obfuscations))
            for variant in obfuscations
        ]
    words, signed_counts = zip(*examples)
    kernel = LandmarkKernel(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(pa.array(landmarks)))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.column_stack(
        [kernel.matrix(pa.array(words)) @ whitening, np.ones(len(words))]
    )
    features *= np.sign(signed_counts)[:, None]
    coef = fit_linear_svm(
        features, np.abs(signed_counts) * _PENALTY / math.sqrt(sum(witnesses.values()))
    )
    return ToxicityModel(landmarks, whitening @ coef[:-1], float(coef[-1]))


def fit_linear_svm(
    signed_features: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using Newton's method (Chapelle, 2007).

    Each row of ``signed_features`` is a feature vector multiplied by its label (+1 or -1).
    """

    def loss(coef: np.ndarray) -> float:
        return (
            coef @ coef
            + sample_weights @ np.maximum(1 - signed_features @ coef, 0) ** 2
        )

    coef = np.zeros(signed_features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        is_support_vector = signed_features @ coef < 1
        sqrt_weights = np.sqrt(sample_weights[is_support_vector])
        scaled = signed_features[is_support_vector] * sqrt_weights[:, None]
        step = (
            np.linalg.solve(
                scaled.T @ scaled + np.eye(len(coef)), sqrt_weights @ scaled
            )
            - coef
        )
        prev_loss = loss(coef)
        while loss(coef + step) > prev_loss:
            step /= 2
        coef = coef + step
        if loss(coef) >= prev_loss * (1 - 1e-9):
            return coef
    raise RuntimeError("the support vector machine did not settle")


def _count_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in the toxic and clean texts of each batch."""
    for batch, sentences in iter_sentence_batches(batches):
        pair_keys = pc.unique(
            sentences.text_of_tokens() * len(sentences.words) + sentences.tokens
        ).to_numpy()
        text_idx, word_idx = np.divmod(pair_keys, max(len(sentences.words), 1))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        counts = (
            np.bincount(word_idx[mask], minlength=len(sentences.words))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch([sentences.words, *counts], ["word", "toxic", "clean"])


def _extract_toxic_sentences(
    texts: DataFrame, vocabulary: DataFrame, max_candidates: int
) -> DataFrame:
    """Return each toxic text's strongest words as ``witness``, with the first ``sentence`` containing each.

    Strength is a word's smoothed ratio of toxic to clean document frequency. Only a text's top few words with at least
    half its maximum strength are selected, so its other words are excluded even if the text has many near-duplicates.
    """
    n_toxic, n_clean = texts.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    predictive_words = vocabulary.filter(
        f"toxic > 0 AND toxic * {n_clean} >= 2 * clean * {n_toxic}"
    )
    ranked = predictive_words.selectExpr(
        "word", "toxic / (clean + 1) AS strength"
    ).orderBy(F.desc("strength"), "word")
    top_rows = ranked.limit(max_candidates).collect()
    words = pa.array([row.word for row in top_rows], pa.string())
    strengths = np.array([r.strength for r in top_rows])

    def extract_witnesses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, sentences in iter_sentence_batches(batches):
            token_ranks = (
                pc.index_in(sentences.words, words)
                .fill_null(-1)
                .to_numpy()[sentences.tokens]
            )
            positions = np.flatnonzero(token_ranks >= 0)
            pair_keys = (
                sentences.text_of_tokens()[positions] * max_candidates
                + token_ranks[positions]
            )
            pair_keys, first_idx = np.unique(pair_keys, return_index=True)
            text_idx, rank = np.divmod(pair_keys, max_candidates)
            top_idx = text_idx.searchsorted(text_idx)
            is_strong = 2 * strengths[rank] >= strengths[rank[top_idx]]
            selected = is_strong & (
                np.arange(len(text_idx)) - top_idx < _WITNESSES_PER_TEXT
            )
            sentence_idx = (
                sentences.starts.searchsorted(positions[first_idx[selected]], "right")
                - 1
            )
            yield pa.record_batch(
                {
                    "witness": words.take(rank[selected]),
                    "sentence": sentences.written(sentence_idx),
                }
            )

    return texts.filter("toxic").mapInArrow(
        extract_witnesses, "witness string, sentence string"
    )


def _select_witnesses(
    sentences: list[tuple[str, str]], model: ToxicityModel
) -> Counter:
    """Count witnesses, using each sentence's initial one if its margin is positive, else its highest-margin word."""
    words = sorted({word for _, sentence in sentences for word in sentence.split(" ")})
    margins = dict(zip(words, WordScorer(model)(pa.array(words, pa.string()))))
    return Counter(
        word if margins[word] > 0 else max(text.split(" "), key=margins.get)
        for word, text in sentences
    )


def _mine_hard_negatives(
    vocabulary: DataFrame, model: ToxicityModel, exclude: list[str], limit: int
) -> dict[str, int]:
    """Return the highest-margin words in clean texts, other than ``exclude``, with their clean document frequencies."""

    def add_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = WordScorer(model)
        for batch in batches:
            unseen = batch.filter(
                pc.invert(pc.is_in(batch["word"], pa.array(exclude, pa.string())))
            )
            yield unseen.append_column("margin", pa.array(scorer(unseen["word"])))

    scored = (
        vocabulary.filter("clean > 0")
        .drop("toxic")
        .mapInArrow(add_margins, "word string, clean long, margin double")
    )
    return {
        row.word: row.clean
        for row in scored.orderBy(F.desc("margin"), "word").limit(limit).collect()
    }


def _with_insults(model: ToxicityModel, vocabulary: DataFrame) -> ToxicityModel:
    """Return a copy of the model with ``insults`` and ``clean_pieces`` populated.

    The collect is bounded, because each landmark has at most a few hundred substrings.
    """
    margins = WordScorer(model)(pa.array(model.landmarks, pa.string()))
    insults = tuple(
        word for word, margin in zip(model.landmarks, margins) if margin > 0
    )
    substrings = vocabulary.filter(
        (F.col("clean") > 0) & F.lit(" ".join(insults)).contains(F.col("word"))
    )
    return replace(
        model,
        insults=insults,
        clean_pieces=tuple(sorted(row.word for row in substrings.collect())),
    )


def _generate_obfuscations(word: str) -> Iterator[str]:
    """Yield variants of the word with one interior letter doubled, preceded by a digit or replaced by a digit."""
    for i in range(1, len(word) - 1):
        for replacement in (word[i] * 2, "0" + word[i], "0"):
            yield word[:i] + replacement + word[i + 1 :]
