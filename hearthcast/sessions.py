"""SparkSession setup for the command-line entry points."""

from pyspark.sql import SparkSession


def create_spark_session(command: str, spark_ui: bool = False) -> SparkSession:
    """Get or create a SparkSession that cleans up checkpoints once they are no longer referenced."""
    builder = SparkSession.builder.appName(f"hearthcast {command}").config(
        "spark.ui.enabled", spark_ui
    )
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()
