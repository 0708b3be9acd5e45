"""Parse raw CSV export lines into typed records.

Each line is joined to its file's header metadata and parsed independently, so no file is ever
collected into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.csv_fields import READERS, split_record
from hearthcast.operators.lookups import join_lookup
from hearthcast.schema import TRACKER_SCHEMA, VERSION_KEY

LINE_KEY = ("file_id", "line_no", "geo_level")
ACCEPTED_COLUMNS = (*LINE_KEY, *TRACKER_SCHEMA.names)
QUARANTINE_COLUMNS = (*LINE_KEY, "line_text", "reason")

# Tracker column names grouped by SQL type.
_COLUMNS_BY_TYPE = {
    dtype: [
        field.name for field in TRACKER_SCHEMA if field.dataType.simpleString() == dtype
    ]
    for dtype in READERS
}


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header_text`` and parsed column ``names``, which are null if the quoting is invalid."""
    text = F.col("line_text")
    return lines_df.filter("line_no = 1").select(
        "file_id", text.alias("header_text"), split_record(text).alias("names")
    )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Classify each line as ``header``, ``accepted`` or ``quarantine`` in the ``shelf`` column.

    Accepted lines have the tracker columns. The others keep their ``line_text``; the ``reason``
    for quarantine is ``malformed`` (invalid quoting, wrong field count or no parsable header) or
    ``bad_key`` (a key column is missing or cannot be parsed as its type).
    """
    reason_expr = f"""CASE
        WHEN line_no = 1 THEN NULL
        WHEN well_formed IS NOT TRUE THEN 'malformed'
        WHEN {" OR ".join(f"{name} IS NULL" for name in VERSION_KEY)} THEN 'bad_key'
    END"""
    category_expr = "CASE WHEN line_no = 1 THEN 'header' WHEN reason IS NULL THEN 'accepted' ELSE 'quarantine' END"
    classified_df = (
        _parse_typed_columns(lines_df)
        .withColumn("reason", F.expr(reason_expr))
        .withColumn("shelf", F.expr(category_expr))
    )
    return classified_df.withColumn(
        "line_text", F.expr("if(shelf = 'accepted', NULL, line_text)")
    ).drop("well_formed")


def _get_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``n_fields`` and the header index of each column (-1 if absent), grouped by SQL type."""

    def get_column_indices(columns: list[str]) -> Column:
        return F.transform(
            F.lit(columns),
            lambda name: (F.array_position("names", name) - 1).cast("int"),
        )

    headers_df = parse_headers(lines_df).withColumn(
        "names", F.transform("names", F.lower)
    )
    index_cols = (
        get_column_indices(columns).alias(f"{dtype}_places")
        for dtype, columns in _COLUMNS_BY_TYPE.items()
    )
    return headers_df.select(
        "file_id", F.array_size("names").alias("n_fields"), *index_cols
    )


def _parse_typed_columns(lines_df: DataFrame) -> DataFrame:
    """Parse lines into typed tracker columns and add a ``well_formed`` flag."""

    # One loop per type instead of one expression per column keeps the generated code small enough
    # for the JVM to compile.
    def parse_values(dtype: str) -> Column:
        return F.transform(
            F.transform(f"{dtype}_places", lambda index: F.get("fields", index)),
            READERS[dtype],
        )

    fields_df = join_lookup(
        lines_df, _get_file_layouts(lines_df), ["file_id"]
    ).withColumn("fields", split_record(F.col("line_text")))
    column_exprs = {
        name: f"{dtype}_values[{i}]"
        for dtype, columns in _COLUMNS_BY_TYPE.items()
        for i, name in enumerate(columns)
    }
    return fields_df.withColumns(
        {f"{dtype}_values": parse_values(dtype) for dtype in _COLUMNS_BY_TYPE}
    ).selectExpr(
        *LINE_KEY,
        "line_text",
        "array_size(fields) = n_fields AS well_formed",
        *(f"{column_exprs[name]} AS {name}" for name in TRACKER_SCHEMA.names),
    )
