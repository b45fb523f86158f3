"""Document quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Each feature has a linear weight and a latent vector, and pairwise interactions are dot products of those vectors.
The sum over all pairs equals half the difference between the squared sum and the sum of squares of the vectors, so
scoring is linear in a document's feature count. Training fits one model per shard and averages the parameters.
Scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    floor,
    lit,
    log1p,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from spendlens.llm.core.arrays import (
    to_binary_array,
    get_binary_buffers,
    list_parent_indices,
    find_runs,
)
from spendlens.llm.core.staging import StagingArea, write_table
from spendlens.llm.core.tasks import (
    Columns,
    add_computed_columns,
    map_groups,
    map_slices,
)
from spendlens.llm.quality_features import FEATURE_COUNT, SparseFeatures, featurise
from spendlens.operators.frames import summarise

_PRIOR_SCORE = 0.9
_INIT_SCALE = 0.01
_EXAMPLES_PER_SHARD = 4096
_BATCH_SIZE = 32
_MIN_STEPS = 100
_WEIGHT_RATE, _FACTOR_RATE = 0.3, 0.03
_DECAY = 1e-3
_EXAMPLES_SCHEMA = "ticket bigint, label double, slots binary, values binary"


class FactorisationMachine(NamedTuple):
    """A factorisation machine with a fixed-size feature space.

    Attributes:
        bias: Intercept, in log-odds.
        parameters: One row per feature, holding its linear weight followed by its latent vector.
        metadata: Names of the columns used as features in addition to the text.
    """

    bias: float
    parameters: np.ndarray
    metadata: tuple[str, ...]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the new directory ``path`` as a single-row Parquet table."""
        row = {
            "bias": [self.bias],
            "parameters": [self.parameters.astype("<f4").tobytes()],
            "metadata": pa.array([self.metadata], pa.list_(pa.string())),
        }
        write_table(spark.createDataFrame(pa.table(row)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorisationMachine:
        """Load a model written to ``path`` by ``save``."""
        bias, parameters, metadata = spark.read.parquet(path).first()
        return cls(
            bias,
            np.frombuffer(parameters, "<f4").reshape(FEATURE_COUNT, -1),
            tuple(metadata),
        )

    def forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return positive-class probabilities, parameters scaled by each feature value, and their per-row sums."""
        terms = self.parameters.take(features.slots, axis=0) * features.values[:, None]
        sums = np.add.reduceat(terms, features.offsets[:-1])
        sum_squares = np.add.reduceat(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), features.offsets[:-1]
        )
        log_odds = (
            self.bias
            + sums[:, 0]
            + (np.square(sums[:, 1:]).sum(axis=1) - sum_squares) / 2
        )
        return (1 + np.tanh(log_odds.astype(np.float64) / 2)) / 2, terms, sums

    def gradient(
        self, features: SparseFeatures, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices and the total log loss gradient with respect to their parameters."""
        scores, terms, sums = self.forward(features)
        row_indices = list_parent_indices(np.diff(features.offsets))
        gradients = sums[row_indices] - terms
        gradients[:, 0] = 1
        gradients *= ((scores - labels)[row_indices] * features.values)[:, None]
        order = np.argsort(features.slots, kind="stable")
        starts, _ = find_runs(features.slots[order])
        return features.slots[order[starts]], np.add.reduceat(gradients[order], starts)


def _hash_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each metadata value. Numbers are bucketed by sign and order of magnitude; null is its own category."""

    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            number = docs[name].cast("double")
            return signum(number) * floor(log1p(F.abs(number)) + 1)
        return docs[name].cast("string")

    return (
        array(*(xxhash64(lit(name), to_category(name)) for name in columns))
        .cast("array<bigint>")
        .alias("metadata")
    )


def _extract_features(docs: pa.RecordBatch) -> SparseFeatures:
    return featurise(
        docs["text"], docs["metadata"].flatten().to_numpy().reshape(docs.num_rows, -1)
    )


def _build_examples(docs: pa.RecordBatch) -> Columns:
    slots, values, offsets = _extract_features(docs)
    feature_columns = {
        "slots": to_binary_array(slots, offsets),
        "values": to_binary_array(values, offsets),
    }
    return {"ticket": docs["ticket"], "label": docs["label"], **feature_columns}


def _train_shard(shard: pa.Table, start: Broadcast, seed: Sequence[int]) -> Columns:
    """Run Adagrad on one shard and return the updated parameters. Small shards get multiple passes."""
    shard = shard.sort_by([("ticket", "ascending"), ("label", "ascending")])
    slots, offsets = get_binary_buffers(shard["slots"])
    features = SparseFeatures(
        slots.view(np.int32),
        get_binary_buffers(shard["values"])[0].view(np.float32),
        offsets // 4,
    )
    labels = shard["label"].to_numpy()
    rng = np.random.default_rng(seed)

    model = start.value._replace(parameters=start.value.parameters.copy())
    learning_rates = np.array(
        [_WEIGHT_RATE, *[_FACTOR_RATE] * (model.parameters.shape[1] - 1)], np.float32
    )
    squared_grad_sums = np.ones_like(model.parameters)
    num_batches = math.ceil(len(labels) / _BATCH_SIZE)
    for _ in range(math.ceil(_MIN_STEPS / num_batches)):
        for batch_indices in np.array_split(rng.permutation(len(labels)), num_batches):
            active_slots, gradient = model.gradient(
                features.take(batch_indices), labels[batch_indices]
            )
            gradient += _DECAY * model.parameters[active_slots]
            squared_grad_sums[active_slots] += np.square(gradient)
            model.parameters[active_slots] -= (
                learning_rates * gradient / np.sqrt(squared_grad_sums[active_slots])
            )
    return {
        "shard": shard["shard"][:1],
        "examples": [len(labels)],
        "parameters": [model.parameters.tobytes()],
    }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_examples: int = 32_768,
    epochs: int = 4,
    seed: int = 0,
) -> FactorisationMachine:
    """Train a binary classifier on documents whose ``quality`` label is 0 or 1.

    Labels with any other value or no matching document are ignored, and multiple labels for one id are averaged.
    Duplicate documents count once. With no training examples, the model falls back to a prior score of about
    0.9. The result is deterministic for a given input and seed, regardless of row order or partitioning.

    Args:
        docs: Input documents.
        labels: ``doc_id`` and ``quality`` for a subset of the documents.
        metadata: Columns of ``docs`` to use as features in addition to the text.
        rank: Dimension of each feature's latent vector.
        max_examples: Maximum number of labelled documents; larger inputs are sampled using ``seed``. One model is
            collected to the driver per 4,096 examples.
        epochs: Number of rounds of per-shard training and parameter averaging.
        seed: Random seed for sampling, latent vector initialisation and example order.
    """
    spark = docs.sparkSession
    parameters = (
        np.random.default_rng(seed)
        .normal(0, _INIT_SCALE, (FEATURE_COUNT, 1 + rank))
        .astype(np.float32)
    )
    parameters[:, 0] = 0
    model = FactorisationMachine(
        math.log(_PRIOR_SCORE / (1 - _PRIOR_SCORE)), parameters, tuple(metadata)
    )

    mean_labels = summarise(
        labels.filter("quality IN (0, 1)"), "doc_id", label="avg(quality)"
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)
    labelled_docs = docs.select("doc_id", "text", _hash_metadata(docs, metadata)).join(
        broadcast(sampled_labels), "doc_id"
    )
    keyed_docs = labelled_docs.withColumn(
        "ticket", xxhash64("doc_id", "text", "metadata")
    )
    with StagingArea(spark) as staging:
        examples = staging.stage(
            map_slices(keyed_docs, _build_examples, _EXAMPLES_SCHEMA)
        )
        if not (
            num_shards := math.ceil(
                examples.select("ticket").distinct().count() / _EXAMPLES_PER_SHARD
            )
        ):
            return model
        sharded = examples.withColumn(
            "shard", expr(f"int(pmod(ticket, {num_shards}))")
        ).repartitionById(num_shards, "shard")
        for epoch in range(epochs):
            broadcast_model = spark.sparkContext.broadcast(model)
            train_shard = partial(
                _train_shard, start=broadcast_model, seed=(seed, epoch)
            )
            schema = "shard int, examples bigint, parameters binary"
            results = sorted(
                map_groups(
                    sharded.dropDuplicates(["shard", "ticket"]),
                    ["shard"],
                    train_shard,
                    schema,
                ).collect()
            )
            broadcast_model.destroy()
            shard_parameters = [
                np.frombuffer(result.parameters, np.float32) for result in results
            ]
            mean_parameters = np.average(
                shard_parameters,
                axis=0,
                weights=[result.examples for result in results],
            )
            model = model._replace(
                parameters=mean_parameters.astype(np.float32).reshape(parameters.shape)
            )
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add a ``score`` column with the predicted probability that each document is high quality.

    Texts with no words are still scored from their structure and metadata features.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {"score": broadcast_model.value.forward(_extract_features(batch))[0]}

    return add_computed_columns(
        docs, score_batch, "score double", "text", _hash_metadata(docs, model.metadata)
    )


def drop_low_quality(
    docs: DataFrame, model: FactorisationMachine, threshold: float
) -> DataFrame:
    """Filter ``docs`` to rows scoring at least ``threshold``, leaving their columns unchanged."""
    wrapped = docs.select("text", *model.metadata, struct("*").alias("document"))
    return (
        score_quality(wrapped, model)
        .filter(col("score") >= threshold)
        .select("document.*")
    )
