"""Validate raw CSV files before a model job reads them: infer column types and report data quality problems."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.csv_fields import as_double, split_record
from hearthcast.operators.lookups import join_stored_lookup
from hearthcast.operators.model_tables import SALE_INPUTS
from hearthcast.operators.text_lines import as_export_lines, located
from hearthcast.plans.ingest.exports import infer_types
from hearthcast.schema import LIST_MEASURES, LIST_PRICE
from hearthcast.sources.console import show
from hearthcast.sources.csv_files import write_csv
from hearthcast.sources.folders import materialize, resolve_output_folder
from hearthcast.sources.tables import read_export_lines, union, write_table


def run(spark: SparkSession, sources: Mapping[str, str], output_dir: str) -> DataFrame:
    """Run ``check_lines`` on each level's CSV files in ``sources``. Files of any size are split across tasks."""
    lines = union(
        as_export_lines(located(spark.read.text(path)), level)
        for level, path in sources.items()
    )
    return check_lines(materialize(lines), output_dir)


def job_csv_preflight(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the export lines in a data folder."""
    return check_lines(
        read_export_lines(spark, data_dir),
        resolve_output_folder(spark, output_dir, "csv_preflight"),
    )


def check_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Validate each export line as one record, write and return ``problems``, and print counts by problem type.

    A file whose first line is missing or unparseable is flagged ``no_header`` and not validated further. An absent
    measure that the level's job requires is a ``missing_column``. Subsequent lines can be flagged ``repeated_header``,
    ``malformed`` or, for required fields, ``not_numeric``. Per-file line and problem counts
    are written as CSV to ``files``, and inferred types to ``column_types``.
    """
    headers = materialize(_parse_headers(lines))
    line_counts = materialize(
        lines.groupBy(
            *(name for name in ("file_id", "path") if name in lines.columns)
        ).count()
    )
    headerless_files = line_counts.join(headers, "file_id", "left_anti").select(
        "file_id", F.lit(1).alias("line_no")
    )
    missing_columns = F.transform(
        F.filter("needed", lambda x: x["place"] < 0),
        lambda x: _problem_struct("missing_column", x),
    )
    records = join_stored_lookup(
        lines.filter("line_no != 1"), headers.drop("line_no"), ["file_id"]
    )
    checks = [
        (headerless_files, F.array(_problem_struct("no_header"))),
        (headers, missing_columns),
        (
            records.filter("header IS NOT NULL").withColumn(
                "fields", split_record(F.col("line_text"))
            ),
            _line_problems(),
        ),
    ]
    exploded_df = union(
        df.select("file_id", "line_no", F.inline(problem_array))
        for df, problem_array in checks
    )
    problems = write_table(exploded_df, output_dir, "problems")

    problem_counts = problems.groupBy("file_id").agg(F.count("*").alias("n_problems"))
    file_stats = (
        line_counts.withColumnRenamed("count", "n_lines")
        .join(problem_counts, "file_id", "left")
        .fillna(0)
    )
    write_csv(file_stats, output_dir, "files")
    write_csv(infer_types(lines), output_dir, "column_types")
    totals = problems.groupBy("problem").agg(
        F.count("*").alias("n"), F.count_distinct("file_id").alias("n_files")
    )
    show("Problems found", totals.orderBy("problem"))
    return problems


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse valid headers. ``needed`` holds each required measure's ``name`` and index (``place``, -1 if absent)."""
    parsed_df = lines.filter("line_no = 1").withColumn(
        "names", F.transform(split_record(F.col("line_text")), F.lower)
    )
    is_county = F.col("geo_level") == "county"
    required_measures = F.when(
        is_county, F.lit([LIST_PRICE, *LIST_MEASURES])
    ).otherwise(F.lit([*SALE_INPUTS]))

    def locate_column(name: Column) -> Column:
        return F.struct(
            name.alias("name"),
            (F.array_position("names", name) - 1).cast("int").alias("place"),
        )

    return parsed_df.filter("names IS NOT NULL").select(
        "file_id",
        "line_no",
        F.col("line_text").alias("header"),
        F.size("names").alias("n_fields"),
        F.transform(required_measures, locate_column).alias("needed"),
    )


def _line_problems() -> Column:
    def get_field(measure: Column) -> Column:
        return F.get("fields", measure["place"])

    non_numeric_measures = F.filter(
        "needed", lambda x: (get_field(x) != "") & as_double(get_field(x)).isNull()
    )
    return (
        F.when(
            F.expr("line_text = header"), F.array(_problem_struct("repeated_header"))
        )
        .when(
            F.expr("array_size(fields) IS DISTINCT FROM n_fields"),
            F.array(_problem_struct("malformed")),
        )
        .otherwise(
            F.transform(
                non_numeric_measures,
                lambda x: _problem_struct("not_numeric", x, get_field(x)),
            )
        )
    )


def _problem_struct(
    problem: str, measure: Column | None = None, text: Column | None = None
) -> Column:
    return F.struct(
        F.lit(None if measure is None else measure["name"])
        .cast("string")
        .alias("column_name"),
        F.lit(problem).alias("problem"),
        F.lit(text).cast("string").alias("field_text"),
    )
