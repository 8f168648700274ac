"""Tests for language identification. The languages defined here are synthetic."""

import math
import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from dockflow.llm.languages import fit_language_model, identify_languages
from dockflow.llm.queries import document_languages
from tests.llm.corpus import documents
from tests.support import read_table_rows, collect_tuples

SYLLABLES = {
    "north": "ka ri to mu se na".split(),
    "south": "blo ven dra gil pho wez".split(),
    "south, second script": "да ми ро ку ле зя".split(),
    "unknown": "αβ γδ εζ ηθ".split(),
}


def text(variant, seed, num_words=40):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[variant], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def test_fits_centroid_per_script_and_rejects_unknown_languages(spark):
    variants = list(SYLLABLES)[:3]
    labelled = [(n, text(variants[n % 3], n), variants[n % 3][:5]) for n in range(90)]
    labelled += [labelled[0], (90, None, "ghost"), (91, "123", "ghost")]
    cases = [
        (text("north", 100).upper(), "north"),
        (text("south", 101), "south"),
        (text("south, second script", 102), "south"),
        (text("south", 103, 5) + " " + text("north", 103, 100_000), "north"),
        (text("unknown", 104), "und"),
        *((non_alpha_text, "und") for non_alpha_text in (None, "", "12 € 😀")),
    ]
    docs = documents(
        spark,
        labelled + [(100 + n, content, None) for n, (content, _) in enumerate(cases)],
        "lang",
    )
    model = fit_language_model(docs, clusters=2, sample_size=40)
    assert model.languages == ["north", "north", "south", "south"]
    assert model.centroids[:, 2] @ model.centroids[:, 3] < 0.2

    predictions = collect_tuples(identify_languages(docs, model))
    assert len(predictions) == len(labelled) + len(cases)
    assert [row[-1] for row in predictions[-len(cases) :]] == [
        language for _, language in cases
    ]
    assert predictions[-4][1] != "und" and predictions[-4][3]
    assert [row[1:3] for row in predictions[-3:]] == [("und", 0.0)] * 3

    unlabelled = docs.filter("doc_id >= 100").drop("lang")
    assert (
        collect_tuples(identify_languages(unlabelled, model, labelled=docs))
        == predictions[-len(cases) :]
    )


@pytest.mark.parametrize("rows", [[], [(None, "some words", None)]])
def test_language_is_undetermined_without_training_labels(spark, rows):
    docs = documents(spark, rows, "lang")
    assert collect_tuples(identify_languages(docs, fit_language_model(docs))) == [
        (None, "und", 0.0, True, "und")
    ] * len(rows)


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, larger_sample, tmp_path
):
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_table_rows(larger_sample, "documents")
    ]
    holdout_labels = {
        doc_id: lang
        for doc_id, _, lang in rows
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    masked_rows = [
        (doc_id, content, "hidden" if doc_id in holdout_labels else lang)
        for doc_id, content, lang in rows
    ]
    documents(spark, masked_rows, "lang").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = collect_tuples(document_languages(spark, str(tmp_path)))
    assert len(report) == len(rows) and all(
        0 <= row[3] <= 1 and row[2] != "hidden" for row in report
    )
    predictions = {
        doc_id: language for doc_id, held_out, language, *_ in report if held_out
    }
    assert predictions.keys() == holdout_labels.keys()
    assert (
        np.mean(
            [predictions[doc_id] == lang for doc_id, lang in holdout_labels.items()]
        )
        >= 0.98
    )


def reference_ngrams(content):
    code_points = [
        *map(
            ord,
            f" {' '.join(re.findall('[A-Za-z\x80-\U0010ffff]+', content)).lower()} ",
        )
    ]
    ngram_counts = Counter()
    for start, code_point in enumerate(code_points):
        ngram_hash = code_point * 0x9E3779B1 % 2**32
        ngram_counts[ngram_hash >> 16] += 1
        for next_code_point in code_points[start + 1 : start + 3]:
            ngram_hash = (ngram_hash + next_code_point) * 0x85EBCA6B % 2**32
            ngram_counts[ngram_hash >> 16] += 1
    return ngram_counts


def test_single_centroid_scores_match_reference_tf_idf_cosine_similarity(spark, sample):
    def l2_normalize(weights):
        norm = math.hypot(*weights.values())
        return Counter({ngram: weight / norm for ngram, weight in weights.items()})

    rows = [
        row
        for row in read_table_rows(sample, "documents")[:80]
        if any(map(str.isalpha, row["text"]))
    ]
    term_freqs = [reference_ngrams(row["text"]) for row in rows]
    doc_freqs = Counter(ngram for tf in term_freqs for ngram in tf)
    idf = {
        ngram: 1 + math.log((1 + len(rows)) / (1 + count))
        for ngram, count in doc_freqs.items()
    }
    vectors = [
        l2_normalize(
            {ngram: (1 + math.log(count)) * idf[ngram] for ngram, count in tf.items()}
        )
        for tf in term_freqs
    ]
    centroids = {
        lang: l2_normalize(
            sum(
                (vector for vector, row in zip(vectors, rows) if row["lang"] == lang),
                Counter(),
            )
        )
        for lang in {row["lang"] for row in rows}
    }
    docs = documents(
        spark, [(n, row["text"], row["lang"]) for n, row in enumerate(rows)], "lang"
    )
    predictions = collect_tuples(
        identify_languages(docs, fit_language_model(docs, clusters=1))
    )
    for (_, nearest, score, *_), vector in zip(predictions, vectors, strict=True):
        similarities = {
            lang: sum(vector[ngram] * centroid[ngram] for ngram in vector)
            for lang, centroid in centroids.items()
        }
        assert (nearest, score) == (
            max(similarities, key=similarities.get),
            pytest.approx(max(similarities.values()), abs=1e-4),
        )


def test_similarity_ties_are_broken_alphabetically(spark):
    docs = documents(
        spark, [(1, text("north", 1), "zu"), (2, text("north", 1), "af")], "lang"
    )
    assert collect_tuples(
        identify_languages(docs, fit_language_model(docs)), "nearest"
    ) == [("af",), ("af",)]
