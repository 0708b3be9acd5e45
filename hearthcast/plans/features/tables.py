"""Model tables for each missing-value policy, and their train/test split assignments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.splits import HOLDOUT, cross_validation
from hearthcast.functions.values import all_finite, count_missing, zero_filled
from hearthcast.operators.model_tables import (
    NULL_POLICIES,
    SALE_INPUTS,
    TARGETS,
    build_complete_sales,
    build_list_price_table,
    with_split,
    build_zero_filled_sales,
)
from hearthcast.schema import (
    LEVELS,
    LIST_FEATURES,
    MONTH_KEY,
    SALE_FEATURES,
    SALE_PRICE,
    VERSION_KEY,
)
from hearthcast.sources.tables import read_tracker, read_trackers, union, with_level


def features_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector and sale price of every complete state and neighborhood row."""
    df = build_complete_sales(read_trackers(spark, data_dir, ("state", "neighborhood")))
    return df.select(
        "geo_level", *VERSION_KEY, F.array(*SALE_FEATURES).alias("features"), "label"
    )


def features_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled feature vector and sale price of every zip row, with imputation indicators."""
    flagged_df = read_tracker(spark, data_dir, "zip").withColumns(
        {
            "n_filled": count_missing(*SALE_FEATURES),
            "label_filled": ~all_finite(SALE_PRICE),
        }
    )
    return build_zero_filled_sales(flagged_df).select(
        *VERSION_KEY,
        F.array(*SALE_FEATURES).alias("features"),
        "label",
        "n_filled",
        "label_filled",
    )


def features_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric feature vector and the raw and log list price of every county row with a list price."""
    labels = (
        target.from_price(F.col("label")).alias(f"label_{target.name}")
        for target in TARGETS
    )
    df = build_list_price_table(read_tracker(spark, data_dir, "county"))
    return df.select(*VERSION_KEY, F.array(*LIST_FEATURES).alias("features"), *labels)


def null_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retained row counts and sale price statistics for each level and missing-value policy."""

    def aggregate_impact(policy: str) -> Column:
        is_kept = f"kept_by_{policy}"
        return F.expr(f"""struct(
            '{policy}' AS policy,
            count_if({is_kept}) AS n_kept,
            count(*) - count_if({is_kept}) AS n_dropped,
            sum(if({is_kept}, n_missing, 0)) AS n_filled,
            avg(label) FILTER (WHERE {is_kept}) AS label_mean,
            stddev_pop(label) FILTER (WHERE {is_kept}) AS label_stddev
        )""")

    df = read_trackers(spark, data_dir).select(
        "geo_level",
        count_missing(*SALE_INPUTS).alias("n_missing"),
        zero_filled(SALE_PRICE).alias("label"),
        *(
            all_finite(*required_cols).alias(f"kept_by_{policy}")
            for policy, required_cols in NULL_POLICIES.items()
        ),
    )
    impacts = F.array(*map(aggregate_impact, NULL_POLICIES))
    return (
        df.groupBy("geo_level")
        .agg(impacts.alias("impacts"))
        .selectExpr("geo_level", "inline(impacts)")
    )


def split_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test split, holdout role and cross-validation fold for each month of each series."""

    def assign_splits(level: str) -> DataFrame:
        months_df = with_split(
            read_tracker(spark, data_dir, level).select(*MONTH_KEY).distinct(), level
        )
        is_train = F.col("is_train")
        holdout_role = F.when(
            HOLDOUT.part().isin(*HOLDOUT.held_out), "validate"
        ).otherwise("fit")
        return with_level(months_df, level).select(
            "geo_level",
            *MONTH_KEY,
            F.when(is_train, "train").otherwise("test").alias("split"),
            F.when(is_train, holdout_role).alias("holdout"),
            F.when(is_train, cross_validation(level).part()).alias("fold"),
        )

    return union(map(assign_splits, LEVELS))
