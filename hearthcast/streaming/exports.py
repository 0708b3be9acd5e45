"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hearthcast.errors import UnusableInput
from hearthcast.operators.export_lines import (
    ACCEPTED_COLUMNS,
    QUARANTINE_COLUMNS,
    classify_lines,
)
from hearthcast.operators.text_lines import as_export_lines, located
from hearthcast.schema import EXPORT_LINES_SCHEMA, SALE_PRICE, TRACKER_SCHEMA
from hearthcast.sources.commits import CommittedTable
from hearthcast.sources.folders import resolve_output_folder
from hearthcast.sources.tables import CSV_LINES_TABLE, table_path
from hearthcast.streaming.runner import (
    process_available_batches,
    stream_table,
    stream_text,
)

CLASSIFIED_LINES_SCHEMA = StructType(
    [*EXPORT_LINES_SCHEMA, *TRACKER_SCHEMA, StructField("reason", StringType())]
)
LOAD_REPORT_SCHEMA = """
    file_id bigint, n_accepted bigint, n_malformed bigint, n_bad_key bigint, n_priced bigint, last_period date
"""


class ExportLoad:
    """Manages the output tables of a streaming CSV load."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._lines = CommittedTable(
            spark, f"{output_dir}/lines", CLASSIFIED_LINES_SCHEMA
        )
        self._report = CommittedTable(spark, f"{output_dir}/report", LOAD_REPORT_SCHEMA)

    def add(self, lines_df: DataFrame, number: int) -> None:
        """Load a batch of complete files as commit ``number``. Raise ``UnusableInput`` if a file spans batches."""
        if self._report.commits(before=number):
            file_ids_df = lines_df.select("file_id").distinct()
            if split_file := file_ids_df.join(
                self._report.appended(before=number), "file_id", "left_semi"
            ).first():
                raise UnusableInput(
                    f"The lines of file_id {split_file.file_id} arrived in more than one batch. Deliver each export "
                    "whole, or load into a new output folder without a limit on the files per batch."
                )
        classified_df = self._lines.commit(
            number, classify_lines(lines_df), partition_by=["shelf"]
        )
        file_stats_df = classified_df.groupBy("file_id").agg(
            F.expr("count_if(shelf = 'accepted') AS n_accepted"),
            F.expr("count_if(reason = 'malformed') AS n_malformed"),
            F.expr("count_if(reason = 'bad_key') AS n_bad_key"),
            F.expr(
                f"count({SALE_PRICE}) FILTER (WHERE shelf = 'accepted') AS n_priced"
            ),
            F.expr(
                "max(period_begin) FILTER (WHERE shelf = 'accepted') AS last_period"
            ),
        )
        self._report.commit(number, file_stats_df)

    def accepted(self) -> DataFrame:
        """Return all accepted records with typed columns."""
        return self._lines.appended_parts("shelf", ["accepted"]).select(
            *ACCEPTED_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, excluding headers, with their raw text and rejection reason."""
        return self._lines.appended_parts("shelf", ["quarantine"]).select(
            *QUARANTINE_COLUMNS
        )

    def report(self) -> DataFrame:
        """Return one row per loaded file with its accepted and rejected line counts."""
        return self._report.appended()


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the available export lines and return the load report. Each export must arrive in a single batch."""
    output_path = resolve_output_folder(spark, output_dir, "stream_csv_ingest")
    loader = ExportLoad(spark, output_path)
    process_available_batches(
        stream_table(
            spark,
            table_path(data_dir, CSV_LINES_TABLE),
            EXPORT_LINES_SCHEMA,
            files_per_batch,
        ),
        loader.add,
        output_path,
    )
    return loader.report()


def load_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load the new CSV files in ``<landing_dir>/<geo_level>/`` and return the load report with their paths."""
    output_path = resolve_output_folder(spark, output_dir, "load_landing_folder")
    loader = ExportLoad(spark, output_path)
    files_table = CommittedTable(
        spark, f"{output_path}/files", "file_id bigint, path string"
    )

    def load_batch(batch_df: DataFrame, number: int) -> None:
        lines_df = as_export_lines(batch_df)
        files_table.commit(number, lines_df.select("file_id", "path").distinct())
        loader.add(lines_df, number)

    process_available_batches(
        located(stream_text(spark, f"{landing_dir}/*/*.csv", files_per_batch)),
        load_batch,
        output_path,
    )
    return files_table.appended().join(loader.report(), "file_id")
