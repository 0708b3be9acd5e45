"""Raw CSV ingestion, schema inference and lossless tracker export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.csv_fields import (
    as_date,
    as_double,
    as_integer,
    as_time,
    split_record,
)
from hearthcast.functions.values import count_missing, finite_or_null
from hearthcast.operators.export_lines import (
    ACCEPTED_COLUMNS,
    parse_headers,
    classify_lines,
)
from hearthcast.operators.lookups import join_lookup
from hearthcast.schema import MEASURES, SALE_PRICE, TRACKER_SCHEMA
from hearthcast.sources.csv_files import read_csv, write_csv
from hearthcast.sources.folders import resolve_output_folder
from hearthcast.sources.tables import read_export_lines, read_tracker, write_table


def ingest_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Load export lines into ``lines/shelf=accepted`` and ``lines/shelf=quarantine``; return the former.

    One write fills both, so they always belong to the same run, and a rerun replaces them.
    """
    stored_df = write_table(
        classify_lines(lines_df), output_dir, "lines", partition_by=["shelf"]
    )
    return stored_df.filter("shelf = 'accepted'").select(*ACCEPTED_COLUMNS)


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw exports with differing headers into one typed table, quarantining invalid lines."""
    return ingest_lines(
        read_export_lines(spark, data_dir),
        resolve_output_folder(spark, output_dir, "csv_ingest"),
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every non-empty field, per file and column.

    Repeated headers and lines with malformed quoting or the wrong field count are ignored.
    """
    valid_headers_df = parse_headers(lines_df).filter("names IS NOT NULL")
    layouts_df = valid_headers_df.selectExpr(
        "file_id", "header_text", "size(names) AS n_fields"
    )
    records_df = join_lookup(lines_df, layouts_df, ["file_id"]).filter(
        "line_text != header_text"
    )
    fields_df = records_df.withColumn(
        "fields", split_record(F.col("line_text"))
    ).select(
        "file_id",
        F.expr("posexplode(if(size(fields) = n_fields, fields, NULL))").alias(
            "position", "text"
        ),
    )
    text = F.col("text")
    field_type = (
        F.when(text == "", "empty")
        .when(as_integer(text).isNotNull(), "bigint")
        .when(as_double(text).isNotNull(), "double")
        .when(as_date(text).isNotNull(), "date")
        .when(as_time(text).isNotNull(), "timestamp")
        .otherwise("string")
    )
    type_counts_df = (
        fields_df.groupBy("file_id", "position", field_type.alias("kind"))
        .agg(F.count("*").alias("n"))
        .groupBy("file_id", "position")
        .pivot("kind", ["empty", "bigint", "double", "date", "timestamp", "string"])
        .sum("n")
    )
    columns_df = valid_headers_df.select(
        "file_id", F.posexplode("names").alias("position", "column_name")
    )
    column_stats_df = columns_df.join(
        type_counts_df.hint("merge"), ["file_id", "position"], "left"
    ).fillna(0)
    return column_stats_df.withColumn(
        "n_values", F.expr("bigint + double + date + timestamp + string")
    ).selectExpr(
        "file_id",
        "position + 1 AS column_no",
        "column_name",
        """CASE n_values WHEN 0 THEN 'string' WHEN bigint THEN 'bigint' WHEN bigint + double THEN 'double'
           WHEN date THEN 'date' WHEN timestamp THEN 'timestamp' ELSE 'string' END AS inferred_type""",
        "n_values",
        "empty AS n_empty",
        "n_values - bigint - double AS n_not_numeric",
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types, revealing non-numeric values in otherwise numeric columns."""
    return infer_types(read_export_lines(spark, data_dir))


def csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the neighborhood tracker as CSV, read it back and return yearly control totals."""
    tracker_df = read_tracker(spark, data_dir, "neighborhood")
    path = write_csv(
        tracker_df,
        resolve_output_folder(spark, output_dir, "csv_export"),
        "neighborhood_tracker",
    )
    n_null = F.expr(" + ".join(f"int({name} IS NULL)" for name in MEASURES))
    return (
        read_csv(spark, path, TRACKER_SCHEMA)
        .groupBy(F.year("period_begin").alias("year"), "region")
        .agg(
            F.count("*").alias("n"),
            F.sum(n_null).alias("n_null"),
            F.sum(count_missing(*MEASURES)).alias("n_missing"),
            F.sum(finite_or_null(SALE_PRICE)).alias("prices"),
        )
        .groupBy("year")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(region IS NULL, n, 0)) AS n_null_region"),
            F.expr("sum(if(region = '', n, 0)) AS n_empty_region"),
            F.expr("count(region) AS n_names"),
            F.expr("sum(n * coalesce(octet_length(region), 0)) AS region_bytes"),
            F.expr("sum(n_null) AS n_null_cells"),
            F.expr("sum(n_missing - n_null) AS n_nonfinite_cells"),
            F.expr("sum(prices) AS price_sum"),
        )
    )
