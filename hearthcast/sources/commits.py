"""Versioned Parquet tables stored as immutable commits."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthcast.limits import MAX_ROWS_PER_KEY
from hearthcast.sources.folders import glob_paths
from hearthcast.sources.tables import create_small_dataframe, write_table


@dataclass(frozen=True)
class CommittedTable:
    """A table stored as one ``<path>/commit=<n>`` directory per commit.

    A commit is visible only once its ``_SUCCESS`` marker exists, so an interrupted write leaves the
    table unchanged. Retrying commit ``n`` is idempotent as long as it reads with ``before=n``.
    Superseded directories are not deleted; cleanup is left to the owner's retention policy.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def commits(self, before: int | None = None) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/commit=*/_SUCCESS")
        numbers = (
            int(marker.split("/")[-2].removeprefix("commit=")) for marker in markers
        )
        return sorted(number for number in numbers if before is None or number < before)

    def commit(
        self, number: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write commit ``number`` unless it has already completed, and return its rows."""
        if glob_paths(self.spark, f"{self.path}/commit={number}/_SUCCESS"):
            return (
                self.spark.read.schema(df.schema)
                .parquet(f"{self.path}/commit={number}")
                .select(*df.columns)
            )
        return write_table(df, self.path, f"commit={number}", partition_by)

    def commit_parts(
        self,
        number: int,
        df: DataFrame,
        partition_col: str,
        max_rows: int | None = None,
    ) -> DataFrame:
        """Write a commit partitioned by ``partition_col``, splitting large partitions into multiple files.

        If ``max_rows`` indicates a small commit, repartition it across all cores. AQE coalesces by
        size in bytes and would otherwise leave a single task to write every partition sequentially.
        """
        if max_rows is not None and max_rows <= MAX_ROWS_PER_KEY.of(self.spark):
            return self.commit(
                number,
                df.repartition(
                    self.spark.sparkContext.defaultParallelism, partition_col
                ),
                [partition_col],
            )
        return self.commit(number, df.hint("rebalance", partition_col), [partition_col])

    def commit_years(self, number: int, df: DataFrame) -> DataFrame:
        """Write a commit partitioned by the year of ``period_begin``."""
        return self.commit_parts(
            number, df.withColumn("year", F.year("period_begin")), "year"
        ).drop("year")

    def appended(self, before: int | None = None) -> DataFrame:
        """Read the union of all commits."""
        return self._read(
            [f"{self.path}/commit={number}" for number in self.commits(before)]
        )

    def appended_parts(
        self, partition_col: str, values: Collection[str], before: int | None = None
    ) -> DataFrame:
        """Read the given partitions across all commits."""
        return self._read(
            [
                path
                for value, path in self.parts(partition_col, before)
                if value in values
            ]
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest commit, for small tables where each commit is a full snapshot."""
        return self._read(
            [f"{self.path}/commit={number}" for number in self.commits(before)[-1:]]
        )

    def latest_parts(
        self,
        partition_col: str,
        values: Collection[str] | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Read the latest version of the given partitions (default: all), assuming commits replace whole partitions."""
        latest_paths = dict(self.parts(partition_col, before))
        return self._read(
            [
                path
                for value, path in latest_paths.items()
                if values is None or value in values
            ]
        )

    def latest_years(
        self, before: int | None = None, years: Collection[int] | None = None
    ) -> DataFrame:
        """Read the latest version of the given year partitions (default: all)."""
        return self.latest_parts(
            "year", None if years is None else set(map(str, years)), before
        )

    def parts(
        self, partition_col: str, before: int | None = None
    ) -> list[tuple[str, str]]:
        """List the ``(value, path)`` of every partition in the completed commits, oldest commit first."""
        completed = set(self.commits(before))
        paths = glob_paths(self.spark, f"{self.path}/commit=*/{partition_col}=*")
        numbered_paths = sorted(
            (int(re.findall(r"/commit=(-?\d+)/", path)[-1]), path) for path in paths
        )
        return [
            (path.rpartition("=")[2], path)
            for number, path in numbered_paths
            if number in completed
        ]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


def collect_years(df: DataFrame) -> list[int]:
    """Collect the distinct years of ``period_begin``; there are few enough to fit on the driver."""
    return [row[0] for row in df.select(F.year("period_begin")).distinct().collect()]
