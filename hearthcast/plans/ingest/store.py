"""Build the partitioned table of the latest tracker records for all geographic levels."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.values import finite_or_null
from hearthcast.limits import MAX_ROWS_PER_KEY
from hearthcast.operators.hot_keys import join_broadcast_or_salted
from hearthcast.operators.versions import newest, deduplicate_hot_regions
from hearthcast.schema import MEASURES, SALE_PRICE, VERSION_KEY
from hearthcast.sources.folders import materialize, resolve_output_folder
from hearthcast.sources.tables import read_trackers, create_small_dataframe, write_table

PARTITION_COLUMNS = ["geo_level", "year"]


def write_store(
    trackers: DataFrame, output_dir: str, input_counts: DataFrame
) -> DataFrame:
    """Write the latest version of each month, partitioned by level and year, with NaN and infinity as null.

    ``input_counts`` holds the row count, ``n_input``, for each level and year. Rows are shuffled
    once, so the same task deduplicates them and writes the output file.
    """
    repartitioned = _repartition_by_file(
        deduplicate_hot_regions(trackers).withColumn("year", F.year("period_begin")),
        input_counts,
    )
    latest = newest(repartitioned, within=[*PARTITION_COLUMNS, "_file"]).drop("_file")
    measures = {name: finite_or_null(name) for name in MEASURES}
    return write_table(
        latest.withColumns(measures), output_dir, "tracker_store", PARTITION_COLUMNS
    )


def tracker_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the store and reconcile input row counts against duplicate, superseded and stored rows."""
    trackers = read_trackers(spark, data_dir)
    input_counts = materialize(
        trackers.groupBy("geo_level", F.year("period_begin").alias("year")).agg(
            F.count("*").alias("n_input"),
            F.count_distinct(*VERSION_KEY).alias("n_versions"),
        )
    )
    stored_counts = (
        write_store(
            trackers,
            resolve_output_folder(spark, output_dir, "tracker_store"),
            input_counts,
        )
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("n_stored"),
            F.count_distinct("region_id").alias("n_regions"),
            F.count(SALE_PRICE).alias("n_priced"),
            F.sum("homes_sold").alias("homes_sold"),
        )
    )
    return input_counts.join(stored_counts, PARTITION_COLUMNS).selectExpr(
        *PARTITION_COLUMNS,
        "n_input",
        "n_input - n_versions AS n_copies",
        "n_versions - n_stored AS n_superseded",
        "n_stored",
        "n_regions",
        "n_priced",
        "homes_sold",
    )


def _repartition_by_file(df: DataFrame, input_counts: DataFrame) -> DataFrame:
    """Repartition into one partition per ``_file``, bucketing by region within each level and year.

    A small year gets one file. A large year is split into files of roughly one shuffle partition each.
    """
    spark = df.sparkSession
    partition_sizes = input_counts.select(*PARTITION_COLUMNS, "n_input").collect()
    rows_per_shuffle_partition = sum(row.n_input for row in partition_sizes) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_file = max(rows_per_shuffle_partition, MAX_ROWS_PER_KEY.of(spark))
    file_ranges, total_files = [], 0
    for level, year, n_input in partition_sizes:
        n_files = ceil(n_input / rows_per_file)
        file_ranges.append((level, year, total_files, n_files))
        total_files += n_files
    file_lookup = create_small_dataframe(
        spark, file_ranges, "geo_level string, year int, first_file int, n_files int"
    )
    file_id = F.expr("first_file + pmod(hash(region_id), n_files) AS _file")
    return (
        join_broadcast_or_salted(df, file_lookup, PARTITION_COLUMNS)
        .select(*df.columns, file_id)
        .repartitionById(max(total_files, 1), "_file")
    )
