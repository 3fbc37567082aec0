"""Tests for the quality and toxicity classifiers. Low-quality and toxic samples are synthetic."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from evenkeel.llm.calibration import find_optimal_thresholds
from evenkeel.llm.convnet import ConvNet
from evenkeel.llm.quality import drop_low_quality, fit_quality_model, quality_score
from evenkeel.llm.queries import quality_scores, toxicity_scores
from evenkeel.llm.samples import get_document_labels
from evenkeel.llm.tables import read_documents, read_labels
from evenkeel.llm.toxicity import TrainingConfig, fit_toxicity_model, flag_toxic
from tests.comparison import assert_same_rows
from tests.event_log import recorded_tasks
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_words, prose, table_rows


def labels(spark, rows):
    label_rows = [(doc_id, label, label) for doc_id, label in rows]
    return spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(
    ("query", "label", "recall"),
    [(quality_scores, "quality", 0.99), (toxicity_scores, "toxic", 0.85)],
)
def test_held_out_accuracy(spark, large_dir, query, label, recall):
    y_true = {row["doc_id"]: row[label] for row in table_rows(large_dir, "labels")}
    rows = query(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert len(rows) == 10_000 and all(0 <= row.score <= 1 for row in rows)
    confusion = Counter(
        (y_true.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion[1, 1] >= recall * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 0] >= 0.95 * (confusion[0, 0] + confusion[0, 1])


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_scores_ignore_held_out_labels_language_and_source(
    spark, sample_dir, tmp_path, query
):
    docs = read_documents(spark, sample_dir).withColumns(
        {"lang": lit("x"), "source": lit("y")}
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    is_held_out = (crc32(col("doc_id").cast("string")) % 5 == 0).cast("int")
    flipped = {name: F.abs(col(name) - is_held_out) for name in ("quality", "toxic")}
    read_labels(spark, sample_dir).withColumns(flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scores = [
        query(spark, path).select("doc_id", "score") for path in (sample_dir, tmp_path)
    ]
    assert dict(scores[0].collect()) == pytest.approx(
        dict(scores[1].collect()), abs=1e-8
    )


def test_only_labelled_ids_are_shuffled(spark):
    docs = spark.range(500_000).toDF("doc_id")
    labels_df = spark.range(-10, 10).select(
        col("id").alias("doc_id"), lit(1).alias("toxic")
    )
    with recorded_tasks(spark) as tasks:
        doc_labels = get_document_labels(docs, labels_df, "toxic")
    assert_same_rows(doc_labels, [(doc_id, 1.0) for doc_id in range(10)])
    assert sum(task.shuffle_rows_read for task in tasks) < 100


def test_joins_labels_without_broadcast(spark, odd_docs, no_broadcast):
    labels_df = labels(spark, [(1, 1), (None, 0), (5, 1), (5, 0), (6, None), (99, 0)])
    assert_same_rows(
        get_document_labels(odd_docs, labels_df, "toxic"), [(1, 1.0), (5, 0.5)]
    )


def test_quality_score_is_cosine_weighted_knn_average(spark):
    texts = [
        prose(n, 30) if n % 3 else prose(n, 30).replace(" ", " | ") for n in range(60)
    ]
    labels_df = labels(spark, [(n, int(n % 3 > 0 and n % 10 > 0)) for n in range(60)])
    model = fit_quality_model(
        documents(spark, texts), labels_df, 40, n_dims=8, n_neighbours=5
    )
    assert model.vectors.shape == (40, 8)
    unseen = [prose(n, 30).replace(" ", " | ", n) for n in range(100, 110)] + [
        prose(99)
    ]
    scored = (
        documents(spark, unseen).select("text", quality_score("text", model)).collect()
    )
    for text, score in scored:
        similarities = [
            float(model.embed([text])[0] @ vector) for vector in model.vectors
        ]
        weights, neighbour_labels = zip(*sorted(zip(similarities, model.labels))[-5:])
        assert score == pytest.approx(np.average(neighbour_labels, weights=weights))


def test_quality_handles_edge_cases_ties_and_empty_training_set(
    spark, odd_docs, no_docs
):
    labels_df = labels(
        spark, [(1, 1), (None, 0), (5, 1), (5, 0), (6, None), (8, 0), (99, 0)]
    )
    model = fit_quality_model(odd_docs, labels_df, n_neighbours=1)
    assert model.scores([prose(2), "x" * 300_000, "", " "]).tolist() == [0.5, 0, 0, 0]
    filtered = drop_low_quality(odd_docs, model)
    assert filtered.columns == odd_docs.columns
    assert {row.doc_id for row in filtered.collect()} - {9} == {None, 5, 6, 7}

    tied_examples = documents(spark, ["ab cd", "cd ab"]), labels(
        spark, [(0, 0), (1, 1)]
    )
    assert fit_quality_model(*tied_examples, n_neighbours=1).scores(
        ["ab cd"]
    ).tolist() == [0.5]
    assert fit_quality_model(no_docs, labels_df).scores(["some text", ""]).tolist() == [
        0.5,
        0,
    ]


def test_convnet_max_pools_over_all_windows_of_each_text():
    rng = np.random.default_rng(0)
    network = ConvNet(rng.random(30), 4, (1, 2, 3), 2, seed=1)
    texts = [rng.integers(1, 30, (size, 2)) for size in (0, 1, 395, 2, 1000)]

    def predict(text):
        vectors = np.pad(network.embeddings[text].sum(axis=1), ((3, 3), (0, 0)))
        windows = (vectors[start : start + 3] for start in range(len(text) + 3))
        pooled = np.max(
            [np.einsum("wfd,wd->f", network.filters, x) for x in windows], axis=0
        )
        log_odds = (pooled + network.filter_biases).clip(
            0
        ) @ network.output + network.output_bias
        return 1 / (1 + np.exp(-log_odds[0]))

    assert network.probabilities(texts) == pytest.approx(
        list(map(predict, texts)), abs=1e-6
    )


def test_convnet_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ConvNet(rng.random(30), 4, (1, 2, 3), 2, seed=1)
    for name in ("embeddings", "filters", "filter_biases", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    texts = [rng.integers(1, 30, (size, 2)) for size in (1, 4, 9)]
    targets = np.array([1, 0, 1])
    dense_grads, row_indices, row_grads = network.gradients(texts, targets)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)

    def compute_loss():
        return -np.log(np.abs(network.probabilities(texts) - (1 - targets))).mean()

    params = [
        network.filters,
        network.filter_biases,
        network.output,
        network.output_bias,
    ]
    params.append(network.embeddings[1:])
    for weights, grads in zip(params, [*dense_grads, embedding_grads[1:]]):
        step = 1e-7 * rng.standard_normal(weights.shape) * (weights != 0)
        base_loss = compute_loss()
        weights += step
        assert compute_loss() - base_loss == pytest.approx(
            (grads * step).sum(), rel=1e-3, abs=0
        )


@pytest.mark.parametrize("seed", [TrainingConfig.seed, 3, 4])
def test_detects_toxic_phrase_at_end_of_long_text_without_overfitting_duplicates(
    spark, seed
):
    insults = ["rotten turnip", "blockhead"]
    harmless = ["rotten fruit", "a turnip", "turnip rotten"]
    toxic = [f"{prose(n, 20)} {insults[n % 2]} {prose(n + 500, 9)}" for n in range(300)]
    toxic += [
        replace_words(f"{prose(7, 60)} zebra crossing blockhead", n) for n in range(60)
    ]
    clean = [
        f"{prose(n, 20)} {harmless[n % 3]} {prose(n + 500, 9)}"
        for n in range(2000, 2900)
    ]
    labels_df = labels(spark, enumerate([1] * len(toxic) + [0] * len(clean)))
    model = fit_toxicity_model(
        documents(spark, toxic + clean), labels_df, TrainingConfig(seed=seed)
    )
    long_text = prose(9999, 5000)
    assert (
        min(model.scores([f"{long_text} {phrase.upper()}!" for phrase in insults]))
        > 0.5
    )
    assert (
        max(model.scores([f"{long_text} {phrase}" for phrase in [*harmless, "zebra"]]))
        < 0.5
    )


def test_detects_unseen_forms_of_short_and_long_stems(spark):
    suffixes = ["".join(letters) for letters in itertools.product("abcdef", repeat=3)]
    forms = [
        stem + suffix for stem in ("yux", "overgrim", "overgrow") for suffix in suffixes
    ]
    texts = [
        f"{prose(n, 15)} {form} {prose(n + 900, 5)}" for n, form in enumerate(forms)
    ]
    texts += [prose(n, 20) for n in range(2000, 3000)]
    labels_df = labels(
        spark, [(n, int(n < 2 * len(suffixes))) for n in range(len(texts))]
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    scores = model.scores(
        [f"{prose(9999)} {word}" for word in ("Yuxy", "overgrimly", "overgrown")]
    )
    assert (scores > 0.5).tolist() == [True, True, False]


def test_finds_optimal_threshold_per_language(spark):
    biased_low = [("shy", 0.05, 0)] * 20 + [("shy", 0.305, 1)] * 10
    biased_high = [("eager", 0.695, 0)] * 20 + [("eager", 1.0, 1)] * 10
    df = spark.createDataFrame(
        [*biased_low, *biased_high, ("rare", 0.1, 1)], ["lang", "score", "label"]
    )
    assert_same_rows(
        find_optimal_thresholds(df, "lang"),
        [("shy", 0.3), ("eager", 0.7), ("rare", 0.5)],
    )


def test_toxicity_handles_edge_cases_and_empty_training_set(spark, odd_docs, no_docs):
    labels_df = labels(
        spark, [(1, 1), (2, 0), (None, 1), (5, 1), (5, 0), (6, None), (7, 0), (9, 1)]
    )
    config = TrainingConfig(max_chars=10_000, n_steps=20)
    rows = flag_toxic(odd_docs, labels_df, config).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(row[0], row[2]) for row in EDGE_CASE_ROWS]
    )
    assert all(
        0 <= row.score <= 1 and row.flagged == (row.score >= row.threshold)
        for row in rows
    )
    assert all(row.score == 0 for row in rows if row.doc_id in (1, 2, 3, 9))
    assert flag_toxic(odd_docs, labels_df.limit(0), config).filter("flagged").isEmpty()
    assert flag_toxic(no_docs, labels_df, config).collect() == []
