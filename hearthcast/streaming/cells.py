"""Partition tables into cells so that each batch reads and writes only the affected partitions.

A cell is the partition for one month and one region hash bucket, named like ``2025-01_3of16``. A month's
bucket count is derived from its row count on first arrival, and parsed from the partition names afterwards.
"""

from collections.abc import Collection
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.limits import MAX_ROWS_PER_KEY
from hearthcast.operators.versions import deduplicate_versions
from hearthcast.schema import VERSION_KEY
from hearthcast.sources.commits import CommittedTable

MAX_BUCKETS = 256


@dataclass(frozen=True)
class Cells:
    """A batch's partition layout: the bucket count per month and the total row count."""

    n_buckets: dict[str, int]
    n_rows: int

    @classmethod
    def of(cls, batch_df: DataFrame, table: CommittedTable, batch_id: int) -> "Cells":
        """Build the batch's layout, reusing bucket counts committed before ``batch_id`` and sizing any new months."""
        existing_buckets = {
            month_of(cell): int(cell.rpartition("of")[2])
            for cell, _ in table.parts("cell", before=batch_id)
        }
        rows_per_bucket = MAX_ROWS_PER_KEY.of(batch_df.sparkSession)
        month_counts = batch_df.groupBy(format_year_month()).count().collect()
        n_buckets = {
            month: existing_buckets.get(
                month, min(ceil(count / rows_per_bucket), MAX_BUCKETS)
            )
            for month, count in month_counts
        }
        return cls(n_buckets, sum(count for _, count in month_counts))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``cell`` partition column. Rows must belong to months present in the batch."""
        months = F.lit(list(self.n_buckets))
        bucket_counts = F.lit(list(self.n_buckets.values()))
        n_buckets = F.map_from_arrays(
            months.cast("array<string>"), bucket_counts.cast("array<int>")
        )[format_year_month()]
        bucket = F.pmod(F.xxhash64("region_id"), n_buckets)
        return df.withColumn(
            "cell",
            F.concat(format_year_month(), F.lit("_"), bucket, F.lit("of"), n_buckets),
        )

    def names(self, df: DataFrame) -> set[str]:
        """Collect the distinct cell names for ``df``; there are at most ``MAX_BUCKETS`` per month."""
        return {row.cell for row in self.assign(df).select("cell").distinct().collect()}


def format_year_month() -> Column:
    """Format ``period_begin`` as a year-month string, such as ``2025-01``."""
    return F.substring_index(F.col("period_begin").cast("string"), "-", 2)


def month_of(cell: str) -> str:
    """Extract the month from a cell name."""
    return cell.partition("_")[0]


def get_cells_in_months(table: CommittedTable, months: Collection[str]) -> set[str]:
    """Return the names of the table's cell partitions for the given months."""
    return {cell for cell, _ in table.parts("cell") if month_of(cell) in months}


def read_stored_cells(
    table: CommittedTable, df: DataFrame, cells: Cells, batch_id: int
) -> tuple[DataFrame, int]:
    """Return the contents and row count of the partitions affected by ``df``, as they were before ``batch_id``."""
    if not table.commits(before=batch_id):
        return table.latest_parts("cell", before=batch_id), 0
    existing_df = table.latest_parts("cell", cells.names(df), before=batch_id)
    return existing_df, existing_df.count()


def find_new_versions(
    table: CommittedTable, df: DataFrame, cells: Cells, batch_id: int
) -> DataFrame:
    """Return the deduplicated versions not committed before ``batch_id``, with a ``cell`` column added."""
    new_df = deduplicate_versions(df)
    if table.commits(before=batch_id):
        existing_df = table.appended_parts("cell", cells.names(df), before=batch_id)
        new_df = new_df.join(existing_df, list(VERSION_KEY), "left_anti")
    return cells.assign(new_df)


def append_new_versions(
    table: CommittedTable, df: DataFrame, batch_id: int
) -> DataFrame:
    """Append and return the versions not present in earlier commits."""
    cells = Cells.of(df, table, batch_id)
    return table.commit_parts(
        batch_id, find_new_versions(table, df, cells, batch_id), "cell", cells.n_rows
    ).drop("cell")
