"""Encodings fitted on training data: region indexing, one-hot encoding and scaling."""

from pyspark.sql import DataFrame, SparkSession

from hearthcast.operators.encoding import build_region_dictionary, with_sparse_vectors
from hearthcast.operators.scaling import FeatureRanges
from hearthcast.plans.datasets import load_complete_sales, load_county_listings
from hearthcast.schema import LIST_FEATURES, SALE_FEATURES, VERSION_KEY
from hearthcast.sources.console import show
from hearthcast.sources.tables import read_trackers, with_level


def region_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each level's region names by frequency, reserving the next index for null and unseen names."""
    return build_region_dictionary(read_trackers(spark, data_dir))


def region_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sparse vector per county row with a list price, one-hot encoding region names seen in training."""
    df = with_level(load_county_listings(spark, data_dir), "county")
    vectors_df = with_sparse_vectors(
        df, LIST_FEATURES, build_region_dictionary(df.filter("is_train"))
    )
    return vectors_df.select(
        *VERSION_KEY, "is_train", "vector_size", "slots", "slot_values"
    )


def minmax_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of each feature in the complete neighborhood training rows."""
    train_df = load_complete_sales(spark, data_dir, "neighborhood").filter("is_train")
    return FeatureRanges.fit(train_df, SALE_FEATURES).table(spark)


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale all complete neighborhood rows using the training ranges, and print those ranges."""
    df = load_complete_sales(spark, data_dir, "neighborhood")
    ranges = FeatureRanges.fit(df.filter("is_train"), SALE_FEATURES)
    show("Feature ranges in the training rows", ranges.table(spark))
    scaled_df = df.withColumns(ranges.scaled()).select(
        *VERSION_KEY, "is_train", *SALE_FEATURES, "label"
    )
    return scaled_df if ranges.n_rows else scaled_df.filter("false")
