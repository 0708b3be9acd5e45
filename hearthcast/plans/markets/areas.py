"""Metro, state and national metrics aggregated from smaller regions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.functions.months import monthly_window, lag_by_range
from hearthcast.functions.statistics import weighted_mean
from hearthcast.functions.values import finite_or_null
from hearthcast.operators.ordering import (
    compute_cumulative_distribution,
    with_rank_and_median,
    value_at_rank,
)
from hearthcast.operators.reshape import name_at, posexplode_values
from hearthcast.operators.versions import (
    get_latest_prices,
    newest,
    deduplicate_hot_regions,
)
from hearthcast.schema import LEVELS, MONTH_KEY, SALE_PRICE, SERIES_KEY, VERSION_KEY
from hearthcast.sources.folders import materialize
from hearthcast.sources.tables import read_tracker, read_trackers

# Maps each buyer behavior metric to its weight column: the count it is a mean or share of.
BEHAVIOR_WEIGHTS = {
    "avg_sale_to_list": "homes_sold",
    "sold_above_list": "homes_sold",
    "median_dom": "homes_sold",
    "off_market_in_two_weeks": "pending_sales",
    "price_drops": "inventory",
}

# Maps each rollup scope to the SQL expression for its area key.
SCOPES = {"metro": "string(metro_id)", "state": "state_code", "country": "'all'"}

REGION_MONTH = ("region_id", "period_begin")

POSITIVE_SALES = "sum(greatest(homes_sold, 0))"


def buyer_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate zip-level bidding, time-on-market and price drop metrics by state, property type and quarter."""
    columns = [
        "state_code",
        *BEHAVIOR_WEIGHTS,
        *dict.fromkeys(BEHAVIOR_WEIGHTS.values()),
    ]
    latest = newest(read_tracker(spark, data_dir, "zip"), columns)
    quarter = F.trunc("period_begin", "quarter").alias("quarter_begin")
    return latest.groupBy("state_code", "property_type", quarter).agg(
        F.count_distinct("region_id").alias("n_regions"),
        F.expr(POSITIVE_SALES).alias("homes_sold"),
        *(
            weighted_mean(finite_or_null(name), weight).alias(name)
            for name, weight in BEHAVIOR_WEIGHTS.items()
        ),
    )


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up neighborhoods to metro, state and national totals, with the exact sales-weighted median price."""
    count_columns = ("homes_sold", "new_listings", "inventory")
    group_keys = ["scope_no", "area", "period_begin"]
    columns = ["metro_id", "state_code", *count_columns]
    tracker = read_tracker(spark, data_dir, "neighborhood")
    versions = deduplicate_hot_regions(
        tracker.select(*VERSION_KEY, SALE_PRICE, *columns)
    )
    # Range partitioning gives each task whole regions for a few months, so it counts them locally and shuffles few partial aggregates.
    latest = get_latest_prices(
        versions.repartitionByRange("period_begin", "region_id"),
        *columns,
        within=REGION_MONTH,
    )
    areas = [F.expr(area) for area in SCOPES.values()]
    flagged = latest.withColumn("is_first", F.array(*map(_is_first_region_row, areas)))
    by_scope = (
        materialize(flagged.drop(*SERIES_KEY, "month_no"))
        .select("*", posexplode_values(areas))
        .withColumnsRenamed({"position": "scope_no", "value": "area"})
        .filter("area IS NOT NULL")
    )
    valid_sales = by_scope.filter(
        "period_begin IS NOT NULL AND price IS NOT NULL AND homes_sold > 0"
    )
    is_national = name_at([*SCOPES], "scope_no") == "country"
    weight = F.col("homes_sold")
    regional_distribution = compute_cumulative_distribution(
        valid_sales.filter(~is_national), group_keys, "price", weight, few_repeats=True
    )
    price_distribution = regional_distribution.unionByName(
        compute_cumulative_distribution(
            valid_sales.filter(is_national), group_keys, "price", weight
        )
    )
    # Each aggregate reads columns from one side of the union; those columns are null on the other side.
    grouped = by_scope.unionByName(
        price_distribution, allowMissingColumns=True
    ).groupBy(*group_keys)
    totals = grouped.agg(
        F.expr("count_if(is_first[scope_no]) AS n_regions"),
        *(F.sum(name).alias(name) for name in count_columns),
        value_at_rank("price", "(weight_total + 1) div 2").alias("typical_price"),
    )
    return totals.select(
        name_at([*SCOPES], "scope_no").alias("scope"),
        "area",
        "period_begin",
        "n_regions",
        *count_columns,
        "typical_price",
    )


def _is_first_region_row(area: Column) -> Column:
    """Flag the first row per region, area and month. A region's property types can belong to different areas."""
    preceding_window = (
        Window.partitionBy(*REGION_MONTH)
        .orderBy("property_type")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.col("region_id").isNotNull() & ~F.array_contains(
        F.collect_set(area).over(preceding_window), area
    )


def level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each state's published sales and price against the aggregates of each lower geographic level."""
    group_keys = ["state_code", "property_type", "period_begin"]
    latest = get_latest_prices(
        read_trackers(spark, data_dir), "state_code", "homes_sold"
    ).filter("state_code IS NOT NULL")
    metrics = F.struct(
        F.count("*").alias("n_regions"),
        F.expr(POSITIVE_SALES).alias("sold"),
        weighted_mean(F.col("price"), "homes_sold").alias("price"),
    )
    # Each group has at most one entry per level, so a small map avoids three outer joins.
    paired = (
        latest.groupBy(*group_keys, "geo_level")
        .agg(metrics.alias("figures"))
        .groupBy(*group_keys)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(geo_level, figures))) AS levels"
            )
        )
        .withColumn(
            "geo_level",
            F.explode(F.lit([level for level in LEVELS if level != "state"])),
        )
        .withColumns(
            {"own": F.expr("levels[geo_level]"), "state": F.expr("levels['state']")}
        )
    )
    return paired.filter("own IS NOT NULL OR state IS NOT NULL").selectExpr(
        "geo_level",
        *group_keys,
        "coalesce(own.n_regions, 0) AS n_regions",
        "own.sold AS level_sold",
        "state.sold AS state_sold",
        "try_divide(own.sold, state.sold) AS coverage",
        "own.price AS level_price",
        "state.price AS state_price",
    )


def state_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked monthly price index per state, using series priced in consecutive months to avoid composition bias."""
    priced = get_latest_prices(
        read_tracker(spark, data_dir, "neighborhood"), "state_code"
    ).filter("price IS NOT NULL")
    log_changes = priced.withColumn(
        "move",
        F.log("price") - F.log(lag_by_range("price", 1, monthly_window(SERIES_KEY))),
    )
    monthly_links = (
        log_changes.filter("state_code IS NOT NULL")
        .groupBy("state_code", "period_begin")
        .agg(
            F.count("move").alias("n_pairs"),
            F.expr("coalesce(avg(move), 0) AS log_link"),
        )
    )
    # Each state now has at most one row per month. Missing months are forward-filled.
    state_window = Window.partitionBy("state_code").orderBy("period_begin")
    chained = monthly_links.withColumns(
        {
            "price_index": 100
            * F.exp(
                F.sum("log_link").over(state_window)
                - F.first("log_link").over(state_window)
            ),
            "until": F.coalesce(
                F.add_months(F.lead("period_begin").over(state_window), -1),
                "period_begin",
            ),
        }
    )
    return chained.withColumn(
        "month", F.expr("explode(sequence(period_begin, until, INTERVAL 1 MONTH))")
    ).selectExpr(
        "state_code",
        "month AS period_begin",
        "if(month = period_begin, n_pairs, 0) AS n_pairs",
        "if(month = period_begin, exp(log_link), 1) AS link",
        "price_index",
    )


def metro_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each neighborhood's price within its metro area, property type and month, and compare it with the group median."""
    latest = get_latest_prices(
        read_tracker(spark, data_dir, "neighborhood"), "metro_id"
    ).drop("month_no")
    group_keys = ["metro_id", "property_type", "period_begin"]
    ranked = with_rank_and_median(
        materialize(latest.dropna(subset=["price", "metro_id"])),
        group_keys,
        "price",
        tiebreak=["region_id"],
    )
    return ranked.selectExpr(
        *MONTH_KEY,
        "metro_id",
        "price",
        "group_size AS n_peers",
        "median AS metro_median",
        "price / median AS relative_price",
        "rank AS price_rank",
    )
