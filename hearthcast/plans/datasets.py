"""Loaders for datasets shared by several reports. Model tables already include the train/test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.operators.model_tables import (
    build_complete_sales,
    build_list_price_table,
    with_split,
    build_zero_filled_sales,
)
from hearthcast.sources.tables import read_releases, read_tracker


def load_complete_sales(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    """Load the rows of a geographic level that have a sale price and no missing features."""
    return with_split(build_complete_sales(read_tracker(spark, data_dir, level)), level)


def load_filled_zip_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all zip rows, filling missing values with zero."""
    return with_split(
        build_zero_filled_sales(read_tracker(spark, data_dir, "zip")), "zip"
    )


def load_county_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the county rows that have a list price."""
    return with_split(
        build_list_price_table(read_tracker(spark, data_dir, "county")), "county"
    )


def load_county_with_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the county tracker with its releases, flagging each row's source with ``in_tracker``."""
    tracker_df = read_tracker(spark, data_dir, "county").withColumn(
        "in_tracker", F.lit(True)
    )
    return tracker_df.unionByName(
        read_releases(spark, data_dir).withColumn("in_tracker", F.lit(False))
    )
