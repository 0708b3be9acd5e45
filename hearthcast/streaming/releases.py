"""Maintain the latest county metrics and state totals from a stream of releases that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from hearthcast.functions.statistics import weighted_mean
from hearthcast.functions.values import positive_or_null
from hearthcast.operators.versions import newest
from hearthcast.plans.ingest.releases import compare_releases, upsert_report_columns
from hearthcast.schema import MONTH_KEY, SALE_PRICE, TRACKER_SCHEMA, VERSION_KEY
from hearthcast.sources.commits import CommittedTable
from hearthcast.sources.folders import materialize, resolve_output_folder
from hearthcast.streaming.cells import (
    Cells,
    get_cells_in_months,
    format_year_month,
    month_of,
    read_stored_cells,
    find_new_versions,
)
from hearthcast.streaming.runner import process_available_batches, stream_releases

VERSIONS_SCHEMA = StructType([TRACKER_SCHEMA[name] for name in VERSION_KEY])
CURRENT_SCHEMA = (
    StructType([*TRACKER_SCHEMA])
    .add("first_published", TimestampNTZType())
    .add("n_versions", LongType())
)

SUM_COLUMNS = ("homes_sold", "new_listings", "inventory")
CONTRIBUTIONS_SCHEMA = StructType(
    [
        TRACKER_SCHEMA[name]
        for name in (*VERSION_KEY, "state_code", *SUM_COLUMNS, SALE_PRICE)
    ]
)
TOTALS_SCHEMA = """
    state_code string, period_begin date, n_series bigint,
    homes_sold bigint, new_listings bigint, inventory bigint, mean_price double
"""


def stream_release_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each county-month's latest version into ``current``, with its first publication time and version count.

    The ``versions`` table stores each version key once, so duplicates are detected even months later.
    A batch rewrites only the partitions of ``current`` that receive a new version.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream_release_upsert")
    versions_table = CommittedTable(spark, f"{output_path}/versions", VERSIONS_SCHEMA)
    current_table = CommittedTable(spark, f"{output_path}/current", CURRENT_SCHEMA)
    value_struct = F.struct(
        *(name for name in TRACKER_SCHEMA.names if name not in MONTH_KEY)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        cells = Cells.of(batch_df, versions_table, batch_id)
        new_versions_df = materialize(
            find_new_versions(versions_table, batch_df, cells, batch_id)
        )
        versions_table.commit_parts(
            batch_id, new_versions_df.select(*VERSION_KEY, "cell"), "cell", cells.n_rows
        )
        existing_df, n_existing = read_stored_cells(
            current_table, new_versions_df, cells, batch_id
        )
        updates_df = new_versions_df.withColumns(
            {"first_published": F.col("last_updated"), "n_versions": F.lit(1)}
        )
        merged_df = (
            existing_df.unionByName(updates_df.drop("cell"))
            .groupBy(*MONTH_KEY)
            .agg(
                F.max_by(value_struct, "last_updated").alias("figures"),
                F.min("first_published").alias("first_published"),
                F.sum("n_versions").alias("n_versions"),
            )
            .select(*MONTH_KEY, "figures.*", "first_published", "n_versions")
        )
        current_table.commit_parts(
            batch_id, cells.assign(merged_df), "cell", n_existing + cells.n_rows
        )

    process_available_batches(
        stream_releases(spark, data_dir, files_per_batch), upsert_batch, output_path
    )
    return current_table.latest_parts("cell").select(
        *VERSION_KEY, "first_published", "n_versions", *upsert_report_columns()
    )


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain monthly state totals in ``totals``, where a restated row replaces its previous contribution.

    ``contributions`` stores the latest values per county-month, and ``subtotals`` aggregates them by cell.
    To avoid drift, each batch recomputes the changed cells' subtotals and then the affected months' totals.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream_monthly_totals")
    contributions_table = CommittedTable(
        spark, f"{output_path}/contributions", CONTRIBUTIONS_SCHEMA
    )
    subtotals_table = CommittedTable(
        spark, f"{output_path}/subtotals", f"{TOTALS_SCHEMA}, priced_sales double"
    )
    totals_table = CommittedTable(spark, f"{output_path}/totals", TOTALS_SCHEMA)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        cells = Cells.of(batch_df, contributions_table, batch_id)
        existing_df, n_existing = read_stored_cells(
            contributions_table, batch_df, cells, batch_id
        )
        changed_cells = cells.names(
            compare_releases(existing_df, batch_df.select(*VERSION_KEY)).filter(
                "outcome != 'stale'"
            )
        )
        merged_df = cells.assign(newest(existing_df.unionByName(batch_df))).filter(
            F.col("cell").isin(changed_cells)
        )
        committed_df = contributions_table.commit_parts(
            batch_id, merged_df, "cell", n_existing + cells.n_rows
        )
        subtotals_table.commit_parts(
            batch_id,
            _compute_subtotals(committed_df),
            "cell",
            n_existing + cells.n_rows,
        )

        affected_month_cells = get_cells_in_months(
            subtotals_table, set(map(month_of, changed_cells))
        )
        by_state_month = subtotals_table.latest_parts(
            "cell", affected_month_cells, before=batch_id + 1
        ).groupBy("state_code", "period_begin")
        sum_exprs = (F.sum(name).alias(name) for name in ("n_series", *SUM_COLUMNS))
        totals_df = by_state_month.agg(
            *sum_exprs,
            weighted_mean(F.col("mean_price"), "priced_sales").alias("mean_price"),
        )
        totals_table.commit_parts(
            batch_id, totals_df.withColumn("month", format_year_month()), "month"
        )

    process_available_batches(
        stream_releases(spark, data_dir, files_per_batch).select(
            *CONTRIBUTIONS_SCHEMA.names
        ),
        update_totals,
        output_path,
    )
    return totals_table.latest_parts("month")


def _compute_subtotals(contributions_df: DataFrame) -> DataFrame:
    price = positive_or_null(SALE_PRICE)
    return contributions_df.groupBy("cell", "state_code", "period_begin").agg(
        F.count("*").alias("n_series"),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in SUM_COLUMNS),
        weighted_mean(price, "homes_sold").alias("mean_price"),
        F.sum(
            F.when(price.isNotNull(), positive_or_null("homes_sold").cast("double"))
        ).alias("priced_sales"),
    )
