"""Nearest-centroid language identification with multiple centroids per language.

Texts are represented as L2-normalized TF-IDF vectors of hashed character n-grams. Each language's labelled texts are
clustered so that different scripts and registers get their own centroids. A text is assigned the language of the
centroid with the highest cosine similarity, and is rejected if it scores far below that centroid's labelled texts.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.sampling import stratified_sample_ids
from dockflow.runtime import materialize, spread

UNDETERMINED = "und"
_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 3
# Limits the size of the broadcast model (256 kB per centroid).
_MAX_CENTROIDS = 1024
_ASCII_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters else 0x20
    for byte in range(256)
)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights of the hashed n-grams, a centroid matrix with one column per cluster, and each cluster's language."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]


def fit_language_model(
    labelled: DataFrame, *, clusters: int = 4, sample_size: int = 1000, seed: int = 0
) -> LanguageModel:
    """Fit a model on ``labelled`` (doc_id, text, lang), ignoring rows with a null language or no letters.

    Document frequencies use all rows. Centroids are fitted on at most ``sample_size`` full texts per language.
    Duplicate rows count toward the frequencies but are sampled once. Empty input yields a model with no centroids.
    """
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample_ids = materialize(
        stratified_sample_ids(
            materialize(labelled.select("doc_id", "lang")), "lang", sample_size, seed
        )
    )
    if sample_ids.select("lang").distinct().count() * clusters > _MAX_CENTROIDS:
        raise ValueError(f"languages times clusters must not exceed {_MAX_CENTROIDS}")
    idf = _compute_idf(labelled)

    def fit_centroids(group: pa.Table) -> pa.Table:
        vectors = [
            _tfidf_unit_vector(text.as_py(), idf)
            for text in group.sort_by("doc_id")["text"]
        ]
        centroids = _fit_spherical_kmeans(
            vectors, clusters, np.random.default_rng(seed)
        )
        return pa.table({"lang": group["lang"][:1], "centroids": [centroids.ravel()]})

    sample = labelled.select("doc_id", "lang", "text").join(
        F.broadcast(sample_ids), ["doc_id", "lang"]
    )
    fitted = (
        spread(sample.dropDuplicates(["doc_id", "lang"]), "lang")
        .groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroids array<float>")
        .toArrow()
        .sort_by("lang")
    )
    flat_centroids = fitted["centroids"].combine_chunks()
    languages = np.repeat(
        fitted["lang"].to_numpy(), flat_centroids.value_lengths().to_numpy() // len(idf)
    ).tolist()
    return LanguageModel(
        idf,
        flat_centroids.flatten().to_numpy().reshape(-1, len(idf)).T.copy(),
        languages,
    )


def assign_nearest_centroids(
    docs: DataFrame, model: LanguageModel, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols`` plus each full text's ``centroid``, its language (``nearest``) and the cosine ``score``.

    Ties are broken by language sort order. If the text is null or has no letters, or the model is empty, the
    centroid is null, the language is "und" and the score is 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.idf, model.centroids)
    )

    @F.arrow_udf("centroid int, score double")
    def nearest_centroid_udf(texts: pa.Array) -> pa.Array:
        matches = [
            _find_nearest_centroid(text.as_py(), *broadcast_model.value)
            for text in texts
        ]
        return pa.array(
            matches, pa.struct({"centroid": pa.int32(), "score": pa.float64()})
        )

    language = F.get(F.lit(model.languages).cast("array<string>"), F.col("centroid"))
    return (
        docs.select(*keep_cols, nearest_centroid_udf("text").alias("_found"))
        .select(*keep_cols, "_found.*")
        .withColumn("nearest", F.coalesce(language, F.lit(UNDETERMINED)))
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    labelled: DataFrame | None = None,
    deviations: float = 4.0,
) -> DataFrame:
    """Return doc_id, ``nearest``, ``score``, ``rejected`` and ``language`` for each row of ``docs`` (doc_id, text).

    ``language`` is the nearest language, or "und" if the text is rejected. A text is rejected if its score is at least
    ``deviations`` standard deviations below the mean score of the correctly classified ``labelled`` texts (text, lang)
    assigned to its centroid. This threshold is clamped to between 10% and 50% of the mean. Labels are used only to
    calibrate thresholds. If ``labelled`` is omitted, they come from the lang column of ``docs``, which is then scanned
    only once. The output has one row per input row, including duplicates, so empty input yields no rows.
    """
    if labelled is None:
        scored = calibration = materialize(
            assign_nearest_centroids(docs, model, "doc_id", "lang")
        )
    else:
        scored = assign_nearest_centroids(docs, model, "doc_id")
        calibration = materialize(assign_nearest_centroids(labelled, model, "lang"))
    mean_score = F.avg("score")
    min_score = F.greatest(
        F.least(mean_score - deviations * F.stddev_pop("score"), mean_score / 2),
        mean_score / 10,
    )
    thresholds = (
        calibration.filter(F.col("lang") == F.col("nearest"))
        .groupBy("centroid")
        .agg(min_score.alias("least_score"))
    )
    is_rejected = F.col("score") <= F.coalesce("least_score", F.lit(0.0))
    return scored.join(F.broadcast(thresholds), "centroid", "left").select(
        "doc_id",
        "nearest",
        "score",
        is_rejected.alias("rejected"),
        F.when(is_rejected, UNDETERMINED).otherwise(F.col("nearest")).alias("language"),
    )


def _hash_ngrams(text: str) -> np.ndarray:
    """Return the feature index of each character n-gram, after lowercasing and delimiting words with single spaces."""
    normalized = (
        b" ".join(text.encode().translate(_ASCII_LETTERS_ONLY).split()).decode().lower()
    )
    code_points = np.frombuffer(f" {normalized} ".encode("utf-32-le"), "<u4")
    hashes = [code_points * np.uint32(0x9E3779B1)]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[offset:]) * np.uint32(0x85EBCA6B))
    return np.concatenate(hashes) >> (32 - _FEATURE_BITS)


def _tfidf_unit_vector(text: str, idf: np.ndarray) -> SparseVector:
    features, counts = np.unique(_hash_ngrams(text), return_counts=True)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / np.linalg.norm(weights)


def _find_nearest_centroid(
    text: str | None, idf: np.ndarray, centroids: np.ndarray
) -> tuple[int | None, float]:
    if not centroids.size or not any(map(str.isalpha, text or "")):
        return None, 0.0
    features, weights = _tfidf_unit_vector(text, idf)
    similarities = weights @ centroids.take(features, axis=0)
    return int(similarities.argmax()), min(float(similarities.max()), 1.0)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-partition document frequencies. An extra feature holds the total document count."""
    num_features = 2**_FEATURE_BITS

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(num_features + 1, np.int64)
        for batch in batches:
            doc_freqs[num_features] += len(batch)
            for text in batch["text"]:
                # NumPy fancy indexing increments a duplicate index only once.
                doc_freqs[_hash_ngrams(text.as_py()).astype(np.intp)] += 1
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_freqs),
                "documents": doc_freqs[doc_freqs > 0],
            }
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, documents long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(num_features + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[num_features]) / (1 + doc_freqs[:num_features]))
    ).astype(np.float32)


def _fit_spherical_kmeans(
    vectors: list[SparseVector], clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``clusters`` unit centroids from a random assignment, until mean cosine similarity converges."""
    assignments = rng.permutation(len(vectors)) % clusters
    score = 0.0
    while True:
        sums = np.zeros((clusters, 2**_FEATURE_BITS), np.float32)
        for cluster_id, (features, weights) in zip(assignments, vectors):
            sums[cluster_id, features] += weights
        sums = sums[np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        similarities = np.array(
            [
                centroids.take(features, axis=1) @ weights
                for features, weights in vectors
            ]
        )
        assignments = similarities.argmax(axis=1)
        previous_score = score
        score = similarities.max(axis=1).mean()
        if score - previous_score < 1e-4:
            return centroids
