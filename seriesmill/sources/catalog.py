"""Series config reader for the built-in defaults and Parquet, CSV or JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.schemas import SERIES_CONFIG

# Default series as (symbol, name, source, unit, request symbol). Only metals have a request symbol.
DEFAULT_SERIES = (
    ("FEDFUNDS", "Federal Funds Rate", "FRED", "Percent", None),
    ("UNRATE", "Unemployment Rate", "FRED", "Percent", None),
    (
        "CPIAUCSL",
        "Consumer Price Index for All Urban Consumers: All Items",
        "FRED",
        "Index",
        None,
    ),
    ("SP500", "S&P 500 Index", "FRED", "Index", None),
    (
        "GDPC1",
        "Real Gross Domestic Product",
        "FRED",
        "Billion of Chained 2017 Dollars",
        None,
    ),
    ("NASDAQCOM", "NASDAQ Composite Index", "FRED", "Index", None),
    (
        "WTI",
        "West Texas Intermediate Crude Oil",
        "ALPHA_VANTAGE",
        "USD per Barrel",
        None,
    ),
    ("BRENT", "Brent Crude Oil", "ALPHA_VANTAGE", "USD per Barrel", None),
    ("NATURAL_GAS", "Natural Gas", "ALPHA_VANTAGE", "USD per MMBtu", None),
    ("WHEAT", "Wheat", "ALPHA_VANTAGE", "USD per Bushel", None),
    ("CORN", "Corn", "ALPHA_VANTAGE", "USD per Bushel", None),
    ("GOLD_SILVER_HISTORY", "Gold", "ALPHA_VANTAGE", "USD per Ounce", "GOLD"),
    ("GOLD_SILVER_HISTORY", "Silver", "ALPHA_VANTAGE", "USD per Ounce", "SILVER"),
)


def read_config(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the series config at ``path``, or return the default series if no path is given.

    The format is inferred from the file extension. Configs are hand-written, so malformed records
    fail the read instead of being quarantined.
    """
    if path is None:
        entries = [(pos, *series) for pos, series in enumerate(DEFAULT_SERIES)]
        return spark.createDataFrame(entries, SERIES_CONFIG)
    reader = spark.read.schema(SERIES_CONFIG)
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    if path.endswith((".json", ".jsonl")):
        return reader.json(path, mode="FAILFAST")
    return reader.parquet(path)
