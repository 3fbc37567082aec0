"""Toxicity scoring with a convolutional classifier and per-language thresholds.

Spark builds the vocabulary from a bounded sample, and the network is trained in NumPy. The model
is then broadcast to score the corpus in a single scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, when, xxhash64, zeroifnull

from evenkeel.functions.draws import DEFAULT_SEED
from evenkeel.llm.calibration import DEFAULT_THRESHOLD, find_optimal_thresholds
from evenkeel.llm.convnet import ConvNet
from evenkeel.llm.samples import bounded_sample, get_document_labels, get_sample_texts
from evenkeel.llm.vocabulary import Vocabulary, build_vocabulary
from evenkeel.llm.workers import map_texts
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.lineage import materialize


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and hyperparameters. The network shape determines the broadcast size."""

    max_toxic: int = 2500
    max_clean: int = 7500
    max_chars: int = 40_000_000
    n_buckets: int = 2**18
    n_dims: int = 8
    widths: Sequence[int] = (1, 2, 3)
    filters_per_width: int = 8
    n_steps: int = 600
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class ToxicityModel:
    """A hashed embedding vocabulary and its convolutional network."""

    vocabulary: Vocabulary
    network: ConvNet

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 if it has no words."""
        buckets = self.vocabulary.encode(texts)
        return self.network.probabilities(buckets).round(5) * [
            len(text) > 0 for text in buckets
        ]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on documents with a ``toxic`` label (0 or 1), up to the sample limits in ``config``.

    Null labels and ids are skipped. Duplicate texts count once, with their mean label. If there are
    no examples, the network is left untrained and scores every text well below 0.5.
    """
    examples = _sample_training_examples(
        docs, get_document_labels(docs, labels, "toxic"), config
    )
    vocabulary = build_vocabulary(examples, config.n_buckets)
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [buckets.ravel() for buckets in vocabulary_bc.value.encode(texts)]

    encoded = map_texts("text", encode, pa.list_(pa.int32()))
    table = examples.select("draw", "label", encoded.alias("words")).toArrow()
    order = np.argsort(table["draw"].to_numpy())
    texts = [table["words"][i].values.to_numpy().reshape(-1, 2) for i in order]
    architecture = config.n_dims, config.widths, config.filters_per_width
    network = ConvNet(vocabulary.hints, *architecture, config.seed)
    if texts:
        network.fit(texts, table["label"].to_numpy()[order], config.n_steps)
    return ToxicityModel(vocabulary, network)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score toxicity from 0 to 1 using only the full text. Null and wordless texts score 0."""
    model_bc = SparkSession.active().sparkContext.broadcast(model)
    return map_texts(text, lambda texts: model_bc.value.scores(texts), pa.float64())


def flag_toxic(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged`` for every row.

    The model is trained on 7/8 of the labels. The rest calibrate per-language thresholds, since the
    model is less confident on languages with few examples. Null and unlabelled languages use a
    threshold of 0.5. Scores at or above the threshold are flagged.

    Duplicate rows are preserved. Null and wordless texts score 0, and rows with a null id are
    scored normally. Extra columns are ignored, and empty input returns no rows.
    """
    is_calibration = pmod(xxhash64("doc_id"), lit(8)) == 0
    model = fit_toxicity_model(docs, labels.filter(~is_calibration), config)
    score = toxicity_score("text", model).alias("score")
    scores = materialize(docs.select("doc_id", "lang", score))
    calibration_labels = get_document_labels(
        docs, labels.filter(is_calibration), "toxic"
    )
    thresholds = materialize(
        find_optimal_thresholds(
            lookup_join(scores, calibration_labels, "doc_id"), "lang"
        )
    )
    joined = lookup_join(scores, thresholds, "lang", "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    flagged = (joined.score >= joined.threshold).alias("flagged")
    return joined.select(*scores.columns, "threshold", flagged)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample full texts from both classes in hash order, up to ``max_chars`` in total."""
    toxic = bounded_sample(labels.filter("label >= 0.5"), config.max_toxic, "doc_id")
    clean = bounded_sample(labels.filter("label < 0.5"), config.max_clean, "doc_id")
    # Rehash the sampling key to interleave the classes, which were sampled at different rates.
    texts = materialize(
        get_sample_texts(docs, toxic.union(clean)).withColumn("draw", xxhash64("draw"))
    )
    running_chars = F.sum(zeroifnull(length("text"))).over(Window.orderBy("draw"))
    within_limit = texts.select(
        when(running_chars <= config.max_chars, texts.draw).alias("draw")
    )
    return texts.filter(texts.draw <= within_limit.agg(F.max("draw")).first()[0])
