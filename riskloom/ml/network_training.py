"""Distributed neural network training with local updates and periodic parameter averaging.

The examples are scaled and shuffled once into size-bounded shards on shared storage. Each training
round is a Spark job: every task starts from the current parameters and runs Adam on one shard, and
the results are averaged (McMahan et al., 2017, "Communication-Efficient Learning of Deep Networks
from Decentralized Data"). The average is checkpointed to shared storage between rounds, so the
driver collects only the final network, and a failed task is simply retried from its shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, cycle
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from riskloom.functions.sqltext import quote
from riskloom.ml.matrix import INPUTS_COLUMN, FeatureMatrix, to_numpy
from riskloom.ml.network import Network
from riskloom.ml.scaling import Scaler
from riskloom.ml.splits import filter_labelled
from riskloom.sources.scratch import materialize, create_scratch_folder
from riskloom.sources.tables import write_parquet

AVERAGING_FAN_IN = 16

# Adam's decay rates for the first and second moments, and its epsilon to avoid division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_ADAM_EPSILON = 1e-7
# Number of parameters updated per block, so that intermediate results stay in the CPU cache.
_ADAM_BLOCK = 32_768


@dataclass(frozen=True)
class NetworkSettings:
    """Training hyperparameters. An epoch is one pass over all rows, at any table or cluster size.

    Each round trains on ``shards`` shards, one per task, so increase it to use a larger cluster. A
    shard has at most about ``shard_rows`` rows, and an epoch runs as many rounds as needed.
    """

    hidden: tuple[int, ...] = (400, 160, 64, 26, 12)
    dropout: float = 0.3
    epochs: int = 4
    batch_size: int = 32
    learning_rate: float = 0.005
    shards: int = 4
    shard_rows: int = 32_768
    seed: int = 0


# Two epochs at Adam's standard learning rate.
TWO_PASS_RECIPE = NetworkSettings(epochs=2, learning_rate=0.001)


class _ModelReplica(NamedTuple):
    """The result of training on ``rows`` examples; ``state`` holds parameters and Adam moments."""

    rows: int
    steps: int
    loss: float
    state: np.ndarray


_REPLICA_SCHEMA = "rows long, steps long, loss double, state binary"
_ShardTask = Callable[[_ModelReplica, np.ndarray, np.ndarray], _ModelReplica]


class NetworkTrainer:
    """Fits ``scaler`` and trains a network on the feature matrix rows labelled 0 or 1."""

    def __init__(self, matrix: FeatureMatrix, label: str, settings: NetworkSettings):
        self._spark = matrix.rows.sparkSession
        self._settings = settings
        self._widths = (len(matrix.features), *settings.hidden)
        labelled_df = filter_labelled(matrix.rows, label)
        examples_df = labelled_df.selectExpr(
            INPUTS_COLUMN, f"CAST({quote(label)} AS FLOAT) AS label"
        )
        num_rows, num_positives = examples_df.agg(
            count("label"), F.sum("label")
        ).first()
        if not num_rows:
            raise ValueError("there are no labelled rows to train on")

        num_shards = settings.shards * math.ceil(
            num_rows / (settings.shards * settings.shard_rows)
        )
        self.scaler = Scaler.fit(FeatureMatrix(examples_df, matrix.features))
        scale_fn = partial(_scale_batches, self.scaler)
        scaled_df = examples_df.repartition(num_shards).mapInArrow(
            scale_fn, f"{INPUTS_COLUMN} binary, label float"
        )
        shards_df = materialize(scaled_df.withColumn("shard", spark_partition_id()))
        # Each shard is one file, and the file names sort in shard order.
        self._paths = sorted(
            map(unquote, shards_df.inputFiles()), key=lambda path: (len(path), path)
        )
        self._schema = shards_df.schema

        init_fn = partial(
            _init_replica,
            self._widths,
            (num_positives + 1) / (num_rows + 2),
            settings.seed,
        )
        self._current = self._spark.range(1, numPartitions=1).mapInArrow(
            init_fn, _REPLICA_SCHEMA
        )
        self._steps = 0
        # Each round reads the last checkpoint from one folder and writes its average to the other.
        checkpoint_dir = create_scratch_folder(self._spark)
        self._folders = cycle([f"{checkpoint_dir}/even", f"{checkpoint_dir}/odd"])

    @property
    def steps(self) -> int:
        """The number of Adam steps taken to reach the current parameters."""
        return self._steps

    def run_epoch(self) -> float:
        """Train on every shard and return the mean batch loss, computed with dropout enabled."""
        train_fn = partial(_train_shard, self._widths, self._settings)
        round_metrics = []
        for round_paths in batched(self._paths, self._settings.shards):
            self._current = write_parquet(
                self._average_over(round_paths, train_fn), next(self._folders)
            )
            self._steps, *metrics = self._current.select(
                "steps", "loss", "rows"
            ).collect()[0]
            round_metrics.append(metrics)
        losses, row_counts = zip(*round_metrics)
        return float(np.average(losses, weights=row_counts))

    def network(self) -> Network:
        """Return the current network, ready for inference.

        Averaged weights produce different activations from those of any single replica, so the
        batch normalisation statistics are recomputed on all training rows.
        """
        stats_df = self._average_over(
            self._paths, partial(_compute_batch_norm_stats, self._widths)
        )
        network = Network(
            self._widths, _average_replicas(stats_df.toArrow().to_batches()).state
        )
        for layer in network.layers[1:-1]:
            layer.variance[:] = np.maximum(layer.variance - layer.mean**2, 0)
        return network

    def _average_over(self, paths: Sequence[str], task: _ShardTask) -> DataFrame:
        """Run ``task`` on each of the consecutive shards in ``paths``; average by tree aggregation.

        The result is one replica, whose size depends on the architecture and not on the data.
        """

        def process_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            initial_replicas, inputs, labels = [], [], []
            for batch in batches:
                initial_replicas += _read_replicas(
                    [batch.select(_ModelReplica._fields).drop_null()]
                )
                if examples := batch.select([INPUTS_COLUMN, "label"]).drop_null():
                    values = np.frombuffer(
                        b"".join(examples[INPUTS_COLUMN].to_pylist()), np.float32
                    )
                    inputs.append(values.reshape(len(examples), -1))
                    labels.append(examples["label"].to_numpy())
            if labels:
                shard = np.concatenate(inputs), np.concatenate(labels)
                yield _replica_to_batch(task(*initial_replicas, *shard))

        shards_df = self._spark.read.schema(self._schema).parquet(*paths)
        num_partitions = len(paths)
        initial_replicas_df = self._current.withColumn(
            "shard", expr(f"explode(sequence(0, {num_partitions - 1}))")
        )
        combined_df = shards_df.unionByName(
            initial_replicas_df, allowMissingColumns=True
        )
        # A scan combines small files and splits large ones, so repartition to keep shards intact.
        replicas_df = combined_df.repartitionById(num_partitions, "shard").mapInArrow(
            process_shard, _REPLICA_SCHEMA
        )
        while num_partitions > 1:
            num_partitions = math.ceil(num_partitions / AVERAGING_FAN_IN)
            replicas_df = replicas_df.repartition(num_partitions).mapInArrow(
                _average_partition, _REPLICA_SCHEMA
            )
        return replicas_df


def _scale_batches(
    scaler: Scaler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scale inputs and serialize each row as float32 bytes, to avoid per-element copies in Spark."""
    for batch in batches:
        scaled = scaler.apply(to_numpy(batch[INPUTS_COLUMN])).astype(np.float32)
        yield pa.record_batch(
            {INPUTS_COLUMN: [row.tobytes() for row in scaled], "label": batch["label"]}
        )


def _init_replica(
    widths: tuple[int, ...], base_rate: float, seed: int, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    params = Network.initial(widths, base_rate, seed).parameters
    yield _replica_to_batch(
        _ModelReplica(0, 0, 0.0, np.concatenate([params, 0 * params, 0 * params]))
    )


def _train_shard(
    widths: tuple[int, ...],
    settings: NetworkSettings,
    start: _ModelReplica,
    inputs: np.ndarray,
    labels: np.ndarray,
) -> _ModelReplica:
    state = start.state.copy()
    network = Network(widths, np.split(state, 3)[0])
    block_offsets = range(_ADAM_BLOCK, len(network.parameters), _ADAM_BLOCK)
    blocks = np.split(state.reshape(3, -1), block_offsets, axis=1)
    rng = np.random.default_rng(
        [settings.seed, start.steps, TaskContext.get().partitionId()]
    )
    num_batches = math.ceil(len(labels) / settings.batch_size)
    step, losses = start.steps, []
    for indices in np.array_split(rng.permutation(len(labels)), num_batches):
        loss, grads = network.backpropagate(
            inputs[indices], labels[indices], settings.dropout, rng
        )
        step += 1
        bias_correction = math.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        step_size = settings.learning_rate * bias_correction
        for (params, first_moment, second_moment), grad in zip(
            blocks, np.split(grads, block_offsets)
        ):
            first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (grad * grad - second_moment)
            params -= (
                step_size * first_moment / (np.sqrt(second_moment) + _ADAM_EPSILON)
            )
        losses.append(loss)
    return _ModelReplica(len(labels), step, float(np.mean(losses)), state)


def _compute_batch_norm_stats(
    widths: tuple[int, ...],
    start: _ModelReplica,
    inputs: np.ndarray,
    labels: np.ndarray,
) -> _ModelReplica:
    network = Network(widths, np.split(start.state, 3)[0].copy())
    network.measure_statistics(inputs)
    # Unlike variances, mean squares can be averaged over shards.
    for layer in network.layers[1:-1]:
        layer.variance[:] += layer.mean**2
    return _ModelReplica(len(labels), start.steps, start.loss, network.parameters)


def _replica_to_batch(replica: _ModelReplica) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{**replica._asdict(), "state": replica.state.tobytes()}]
    )


def _read_replicas(batches: Iterable[pa.RecordBatch]) -> Iterator[_ModelReplica]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _ModelReplica(
                **row | {"state": np.frombuffer(row["state"], np.float32)}
            )


def _average_replicas(batches: Iterable[pa.RecordBatch]) -> _ModelReplica | None:
    """Average the replicas in ``batches``, weighted by row count."""
    total_rows = max_steps = loss_sum = state_sum = 0
    for replica in _read_replicas(batches):
        total_rows += replica.rows
        max_steps = max(max_steps, replica.steps)
        loss_sum += replica.rows * replica.loss
        state_sum += replica.rows * replica.state.astype(float)
    return (
        _ModelReplica(
            total_rows,
            max_steps,
            loss_sum / total_rows,
            (state_sum / total_rows).astype(np.float32),
        )
        if total_rows
        else None
    )


def _average_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if averaged := _average_replicas(batches):
        yield _replica_to_batch(averaged)
