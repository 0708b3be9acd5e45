"""Column names, keys and schemas of the market tables.

A *tracker* holds the monthly measures for one geographic level. A *series* is one region and
property type. A month of a series can be published several times; each publication is a
*version*, and a version can be delivered several times as exact *duplicates*.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LEVELS = ("state", "county", "zip", "neighborhood")

SERIES_KEY = ("region_id", "property_type")
MONTH_KEY = (*SERIES_KEY, "period_begin")
VERSION_KEY = (*MONTH_KEY, "last_updated")

SALE_PRICE = "median_sale_price"
LIST_PRICE = "median_list_price"

COUNTS = ("homes_sold", "pending_sales", "new_listings", "inventory")

# Features of the sale price models, in feature vector order.
SALE_FEATURES = (
    *COUNTS,
    LIST_PRICE,
    "median_ppsf",
    "median_list_ppsf",
    "avg_sale_to_list",
    "sold_above_list",
    "median_dom",
    "off_market_in_two_weeks",
    "inventory_yoy",
    "median_sale_price_yoy",
)

MEASURES = (
    *SALE_FEATURES,
    "new_listings_yoy",
    "pending_sales_yoy",
    "months_of_supply",
    "price_drops",
    SALE_PRICE,
)

# Numeric features of the list price models, in feature vector order.
LIST_MEASURES = tuple(name for name in MEASURES if name not in (LIST_PRICE, SALE_PRICE))
LIST_FEATURES = (*LIST_MEASURES, "month", "year")

# Label column for each level's model job.
LABELS = {
    "state": SALE_PRICE,
    "county": LIST_PRICE,
    "zip": SALE_PRICE,
    "neighborhood": SALE_PRICE,
}

TRACKER_SCHEMA = StructType(
    [
        StructField("region_id", LongType()),
        StructField("property_type", StringType()),
        StructField("period_begin", DateType()),
        StructField("last_updated", TimestampNTZType()),
        StructField("region", StringType()),
        StructField("state_code", StringType()),
        StructField("metro_id", LongType()),
        *(
            StructField(name, LongType() if name in COUNTS else DoubleType())
            for name in MEASURES
        ),
    ]
)

EXPORT_LINES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("geo_level", StringType()),
        StructField("line_text", StringType()),
    ]
)


def tracker_columns(level: str) -> list[str]:
    """Return the columns published for a level; the state tracker has no ``metro_id``."""
    return [
        name for name in TRACKER_SCHEMA.names if (level, name) != ("state", "metro_id")
    ]
