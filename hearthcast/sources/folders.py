"""Helpers for the cluster's shared directory and for path lookups on any Spark-supported file system."""

import tempfile
import threading
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SETUP_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="hearthcast-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared directory."""
    return (
        output_dir
        or f"{get_shared_folder(spark)}/hearthcast/{job_name}-{uuid.uuid4().hex}"
    )


def get_fingerprinted_folder(
    spark: SparkSession, parent_dir: str, input_paths: Iterable[str]
) -> str:
    """Return a path under ``parent_dir`` that changes whenever an input file is added, removed or modified.

    A job that stores its completed steps there can resume after an interruption, but only with the same inputs.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(input_paths))
    )
    fingerprint = files_df.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]
    return f"{parent_dir}/inputs-{fingerprint}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).globStatus(path)
    return [match.getPath().toString() for match in matches or ()]
