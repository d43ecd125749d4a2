"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sqltext import literal
from riskloom.sources.files import hadoop_path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave it unset; it then gets a temporary folder until it ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="riskloom-")
        fs, jvm_path = hadoop_path(spark, root)
        fs.deleteOnExit(jvm_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint root that is deleted on application exit."""
    path = f"{checkpoint_root(spark).rstrip('/')}/riskloom-{uuid.uuid4().hex}"
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)
    fs.deleteOnExit(jvm_path)
    return path


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database that stores managed tables in a scratch directory and return its name."""
    name = f"riskloom_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {literal(create_scratch_folder(spark))}"
    )
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a scratch Parquet table and read it back, truncating its lineage."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in row format, far cheaper than ``materialize`` for hundreds of columns."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
