"""Column names and types of the feed, the model and the stored targets."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(18, 4)

# The fifteen business columns of a feed record, in delivery (CSV header) order.
FEED_FIELDS = [
    StructField("log_date", DateType()),
    StructField("store_id", StringType()),
    StructField("product_id", StringType()),
    StructField("category", StringType()),
    StructField("region", StringType()),
    StructField("inventory_level", IntegerType()),
    StructField("units_sold", IntegerType()),
    StructField("units_ordered", IntegerType()),
    StructField("demand_forecast", AMOUNT),
    StructField("price", AMOUNT),
    StructField("discount", AMOUNT),
    StructField("weather_condition", StringType()),
    StructField("holiday_promotion", BooleanType()),
    StructField("competitor_pricing", AMOUNT),
    StructField("seasonality", StringType()),
]
FEED_COLUMNS = [f.name for f in FEED_FIELDS]

# The columnar feed adds the arrival instant and the delivery file.
FEED_SCHEMA = StructType(
    FEED_FIELDS
    + [StructField("loaded_at", TimestampType()), StructField("source_file", StringType())]
)

# Header names of delivered CSV files, in order.
CSV_HEADER = [
    "Date",
    "Store ID",
    "Product ID",
    "Category",
    "Region",
    "Inventory Level",
    "Units Sold",
    "Units Ordered",
    "Demand Forecast",
    "Price",
    "Discount",
    "Weather Condition",
    "Holiday/Promotion",
    "Competitor Pricing",
    "Seasonality",
]

# A daily record is identified by these columns; pair-first order lets one
# sort serve both de-duplication and per-pair windows.
PAIR = ["store_id", "product_id"]
RECORD_KEY = ["store_id", "product_id", "log_date", "region", "category"]

# A feed row enters the inventory log only when all of these are present.
LOG_REQUIRED = ["log_date", "store_id", "region", "product_id", "category", "weather_condition", "seasonality"]

# Fact measures: feed column -> fact column.
FACT_MEASURES = [
    ("inventory_level", "inventory"),
    ("units_sold", "units_sold"),
    ("units_ordered", "units_ord"),
    ("demand_forecast", "demand"),
    ("price", "price"),
    ("discount", "discount"),
]

FACT_COLUMNS = [
    "log_date",
    "store_key",
    "product_key",
    "inventory",
    "units_sold",
    "units_ord",
    "demand",
    "price",
    "discount",
    "weather_key",
    "holiday_flag",
    "competition",
    "season_key",
]
