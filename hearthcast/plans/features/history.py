"""Point-in-time model tables that avoid look-ahead bias by using only data published at the time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.functions.values import finite_or_null, zero_filled
from hearthcast.operators.versions import keep_max_by
from hearthcast.plans.datasets import load_county_with_releases
from hearthcast.schema import LIST_PRICE, MEASURES, MONTH_KEY, SALE_PRICE, SERIES_KEY


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each county month's final list price with the latest features available at the start of the month.

    Features come from the series' most recent earlier month published by then, using its latest version as
    of that date; the tracker takes precedence over a release on ties. ``restated_later`` flags features that
    were revised afterwards. Months with no previously published data get nulls.

    No join is needed. Versions that become available in the same month are deduplicated first, so the calendar
    bounds the size of each series, and a single window then forward-fills the latest source to each month.
    """
    published_df = load_county_with_releases(spark, data_dir).withColumns(
        {
            "known_from": F.expr(
                "add_months(trunc(greatest(period_begin, date(last_updated)), 'month'), 1)"
            ),
            "label": finite_or_null(LIST_PRICE),
            "features": F.array(
                *(zero_filled(name) for name in MEASURES if name != SALE_PRICE)
            ),
        }
    )
    version_order = F.struct("last_updated", "in_tracker")
    versions_df = keep_max_by(
        published_df,
        [*MONTH_KEY, "known_from"],
        version_order,
        ["last_updated", "label", "features"],
    )

    series_window = Window.partitionBy(*SERIES_KEY)
    month_window = series_window.orderBy("period_begin").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    flagged_df = versions_df.withColumn(
        "restated_later",
        F.col("last_updated") < F.max("last_updated").over(month_window),
    )
    source_sql = "struct(period_begin AS source_month, last_updated AS source_updated, features, restated_later)"
    events_df = flagged_df.selectExpr(
        *SERIES_KEY,
        f"stack(2, known_from, NULL, {source_sql}, period_begin, if(restated_later, NULL, label), NULL)"
        " AS (period_begin, label, source)",
    )
    filled_df = events_df.withColumn(
        "source", F.max("source").over(series_window.orderBy("period_begin"))
    )
    return filled_df.filter("label IS NOT NULL").select(*MONTH_KEY, "label", "source.*")
