"""A trained network bundled with its feature scaler."""

from __future__ import annotations

import io
import json
import logging
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from riskloom.ml.matrix import INPUTS_COLUMN, FeatureMatrix, to_numpy
from riskloom.ml.network import Network
from riskloom.ml.network_training import NetworkSettings, NetworkTrainer
from riskloom.ml.scaling import Scaler
from riskloom.sources import files

log = logging.getLogger(__name__)

_MODEL_FILE = "network.npz"
# The low-order bits of a matrix product depend on a row's position in the batch. Round the scores
# so that identical features produce identical results.
_SCORE_DECIMALS = 12
_MATMUL_BATCH_SIZE = 512


@dataclass(frozen=True)
class NetworkModel:
    """Scores raw features in batch or streaming DataFrames. Scoring never refits any state."""

    scaler: Scaler
    network: Network

    @classmethod
    def fit(
        cls,
        matrix: FeatureMatrix,
        label_col: str,
        settings: NetworkSettings = NetworkSettings(),
    ) -> NetworkModel:
        """Train on the rows whose label is 0 or 1."""
        trainer = NetworkTrainer(matrix, label_col, settings)
        for epoch in range(1, settings.epochs + 1):
            loss = trainer.run_epoch()
            log.info("epoch %d of %d: loss %.4f", epoch, settings.epochs, loss)
        return cls(trainer.scaler, trainer.network())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> NetworkModel:
        """Load a saved model from ``model_dir``."""
        with np.load(
            io.BytesIO(files.read_bytes(spark, f"{model_dir}/{_MODEL_FILE}"))
        ) as arrays:
            scaler = Scaler.from_dict(json.loads(str(arrays["scaler"])))
            return cls(
                scaler, Network(tuple(arrays["widths"].tolist()), arrays["parameters"])
            )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the feature names, scaler statistics, architecture and weights to a single file."""
        buffer = io.BytesIO()
        np.savez(buffer, scaler=json.dumps(asdict(self.scaler)), **asdict(self.network))
        files.write_bytes(spark, f"{model_dir}/{_MODEL_FILE}", buffer.getvalue())

    def score(
        self, data: DataFrame | FeatureMatrix, output_col: str = "probability"
    ) -> DataFrame:
        """Replace the feature columns, or their assembled array, with the default probability."""
        scaler = self.scaler
        matrix = (
            FeatureMatrix.of(data, scaler.features)
            if isinstance(data, DataFrame)
            else data
        )
        if list(matrix.features) != scaler.features:
            raise ValueError(
                "the matrix does not hold the features that the model was trained on"
            )
        network = Network(
            self.network.widths, self.network.parameters.astype(np.float64)
        )

        def predict(inputs: pa.Array) -> pa.Array:
            starts = range(0, len(inputs), _MATMUL_BATCH_SIZE)
            batches = (
                to_numpy(inputs.slice(start, _MATMUL_BATCH_SIZE)) for start in starts
            )
            probabilities = [network.predict(scaler.apply(batch)) for batch in batches]
            return pa.array(np.concatenate(probabilities).round(_SCORE_DECIMALS))

        return matrix.rows.withColumn(
            output_col, arrow_udf(predict, "double")(INPUTS_COLUMN)
        ).drop(INPUTS_COLUMN)
