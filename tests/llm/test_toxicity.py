"""Tests for toxicity scoring. All insults, obfuscated variants and surrounding sentences are synthetic."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dockflow.llm.queries import document_toxicity
from dockflow.llm.sentences import SplitWordMatcher, split_sentences
from dockflow.llm.string_kernel import DECAY, ORDER, LandmarkKernel
from dockflow.llm.toxicity import fit_toxicity_model, score_toxicity, fit_linear_svm
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, table
from tests.support import records, collect_tuples

INSULTS = ["idiot", "stupid", "worthless", "pathetic", "dimwit"]
LOOKALIKES = ["idiom", "studio", "worthwhile", "sympathetic", "dimly"]


def reference_cosine_similarity(a, b):
    def compute_subsequence_weights(word):
        padded = ["start", *word, "end"]
        weights = Counter()
        for indices in combinations(range(len(padded)), ORDER):
            weights[tuple(padded[index] for index in indices)] += DECAY ** (
                indices[-1] - indices[0] + 1 - ORDER
            )
        return weights

    a, b = compute_subsequence_weights(a), compute_subsequence_weights(b)
    return sum(a[key] * b[key] for key in a) / (
        math.hypot(*a.values()) * math.hypot(*b.values()) or 1
    )


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def generate_text_with_word(word, seed, num_words):
    words = prose(seed, num_words).split()
    words.insert(Random(seed).randrange(num_words), word)
    return " ".join(words)


@pytest.fixture(
    scope="module", params=[8, 150], ids=["labelled sentences", "labelled documents"]
)
def model(request, spark):
    words = [*INSULTS, *LOOKALIKES, *["friend"] * 10]
    doc_rows = [
        (n, generate_text_with_word(words[n % 20], n, request.param))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 20 < 5)) for n in range(400)]
    edge_case_docs = [
        (None, "kind words"),
        (900, None),
        (901, ""),
        (902, "unlabelled words"),
        *doc_rows[:3],
    ]
    edge_case_labels = [
        (None, 1),
        (900, 1),
        (901, 1),
        (902, None),
        (903, 1),
        (0, 0),
        *label_rows[:3],
    ]
    return fit_toxicity_model(
        documents(spark, doc_rows + edge_case_docs),
        labels(spark, label_rows + edge_case_labels),
        landmarks=64,
    )


def get_toxic_texts(spark, model, texts):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [
        texts[doc_id]
        for (doc_id,) in collect_tuples(scored_df.filter("toxic"), "doc_id")
    ]


def test_kernel_matches_sum_over_all_subsequences():
    rng = Random(0)
    landmarks = ["idiot", "aaaa", "ab", "x", "élève", "banana"]
    words = [
        "",
        "a",
        *landmarks,
        *("".join(rng.choices("abdinoté😀z", k=size)) for size in range(2, 25)),
    ]
    kernel = LandmarkKernel(landmarks)
    expected = [[reference_cosine_similarity(a, b) for b in landmarks] for a in words]
    assert kernel.matrix(pa.array(words)) == pytest.approx(np.array(expected))
    weights = np.arange(6.0) - 2
    assert kernel.combination(weights)(pa.array(words)) == pytest.approx(
        expected @ weights, abs=1e-5
    )


def test_linear_svm_minimizes_loss():
    rng = np.random.default_rng(0)
    signed_features = rng.normal(0.5, 1, (300, 6))
    costs = rng.uniform(0.1, 5, 300)
    weights = fit_linear_svm(signed_features, costs)
    assert weights == pytest.approx(
        (costs * np.maximum(1 - signed_features @ weights, 0)) @ signed_features,
        abs=1e-6,
    )


def test_splits_sentences_and_normalizes_words():
    texts = [
        'One, TWO! "Three?" f.o.u.r\nf i v e - 6',
        None,
        " ... ",
        "x" * 30,
        "la " * 33,
    ]
    sentences = split_sentences(pa.array(texts))
    assert list(
        zip(
            sentences.texts,
            sentences.written(np.arange(len(sentences.texts))).to_pylist(),
        )
    ) == [
        (0, "one two"),
        (0, "three"),
        (0, "four"),
        (0, "five6 i v e 6"),
        (3, "x" * 24 + " xxxxxx"),
        (4, " ".join(["la"] * 32)),
        (4, "la"),
    ]


def test_flags_obfuscated_insults_but_not_lookalikes(spark, model):
    obfuscated_words = [
        "i d i o t",
        *"IDIOT i.d.i.o.t id-iot idiqot stuuupid sxtupxid worrthlezss dimmwit".split(),
    ]
    toxic_texts = [
        generate_text_with_word(word, 1000 + n, 40)
        for n, word in enumerate(INSULTS + obfuscated_words)
    ]
    clean_texts = [
        generate_text_with_word(word, 2000 + n, 40)
        for n, word in enumerate(LOOKALIKES + ["hello"] * 50)
    ]
    assert get_toxic_texts(spark, model, toxic_texts + clean_texts) == toxic_texts


def test_flags_insults_split_by_whitespace_but_not_across_documents(spark, model):
    split_words = [
        f"{word[:index]} {word[index:]}"
        for word in INSULTS
        for index in range(1, len(word))
    ]
    toxic_texts = [
        generate_text_with_word(word, 3000 + n, 40)
        for n, word in enumerate([*split_words, "Pa-  the\ntic", "s tu pi d"])
    ]
    assert (
        get_toxic_texts(spark, model, [*toxic_texts, "a friend st", "up id a friend"])
        == toxic_texts
    )


def test_does_not_merge_benign_words_into_insult(spark):
    texts = [
        "You dimwit!",
        "What a dimwit.",
        "Dimwit, go.",
        "What a dim light.",
        "You have wit, go.",
    ]
    model = fit_toxicity_model(
        documents(spark, enumerate(texts)),
        labels(spark, list(enumerate([1, 1, 1, 0, 0]))),
    )
    assert get_toxic_texts(spark, model, ["a dim wit", "a di mw it"]) == ["a di mw it"]


def test_split_word_matcher_matches_brute_force():
    rng = Random(0)
    target_words = ["aabb", "aabbaa", "bbabab"]
    benign_words = ["aa", "bb"]
    texts = [
        rng.choices(["aa", "bb", "ab", "aab", "baa", "bab"], k=size % 9)
        for size in range(600)
    ]

    def find_longest_match(tokens):
        spans = (tokens[:end] for end in range(len(tokens), 1, -1))
        return next(
            (
                "".join(span)
                for span in spans
                if "".join(span) in target_words and set(span) - set(benign_words)
            ),
            tokens[0],
        )

    actual = SplitWordMatcher(target_words, benign_words).rejoined(
        split_sentences(pa.array(map(" ".join, texts)))
    )
    expected = [
        find_longest_match(text[start:]) for text in texts for start in range(len(text))
    ]
    assert actual.words.take(actual.tokens).to_pylist() == expected
    assert set(target_words) & set(expected) == {"aabbaa", "bbabab"}


def test_scores_match_per_word_svm_reference(spark, model):
    texts = [
        generate_text_with_word(word, n, 6)
        for n, word in enumerate(["stupid", "studio", "idiiot", "friend"])
    ]
    actual = collect_tuples(
        score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    for (_, score), text in zip(actual, texts, strict=True):
        kernel_matrix = [
            [
                reference_cosine_similarity(word.strip("."), landmark)
                for landmark in model.landmarks
            ]
            for word in text.lower().split()
        ]
        assert score == pytest.approx(
            1 / (1 + math.exp(-4 * (max(kernel_matrix @ model.weights) + model.bias))),
            abs=1e-4,
        )


def test_handles_edge_case_long_and_duplicate_texts(spark, model):
    long_text = prose(1, 200_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "x" * 100_000]),
        *[(None, f"{long_text} You idiot! An idiot.")] * 2,
    ]
    scored_rows = records(score_toxicity(documents(spark, rows), model))
    assert len(scored_rows) == len(rows) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    assert [row["score"] for row in scored_rows if row["doc_id"] in (0, 1, 2)] == [
        0,
        0,
        0,
    ]
    first, second = (row for row in scored_rows if row["toxic"])
    assert first == second and (first["doc_id"], first["evidence"]) == (
        None,
        "you idiot",
    )


def test_model_fit_on_empty_data_flags_nothing(spark):
    model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert get_toxic_texts(spark, model, ["you idiot", *EDGE_CASE_TEXTS]) == []


def test_fits_with_one_positive_and_no_negative_examples(spark):
    model = fit_toxicity_model(
        documents(spark, [(1, "Dimwit!")]), labels(spark, [(1, 1)])
    )
    assert get_toxic_texts(spark, model, ["a dimwit", "a friend"]) == ["a dimwit"]


def test_held_out_sample_meets_specificity_and_recall_thresholds(spark, larger_sample):
    labels_df = spark.read.parquet(f"{larger_sample}/labels.parquet")
    scored_df = document_toxicity(spark, larger_sample).join(labels_df, "doc_id")
    class_accuracy_df = (
        scored_df.filter("held_out")
        .groupBy("toxic")
        .agg(F.avg(F.expr("int(predicted = toxic)")))
    )
    (_, specificity), (_, recall) = collect_tuples(class_accuracy_df)
    assert specificity >= 0.95 and recall >= 0.8
