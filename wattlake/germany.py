"""Reference data for Germany: the signal catalog, market area and weather sites, using public source identifiers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattlake import schemas
from wattlake.catalog import HOME_PRICE, Catalog, Signal
from wattlake.functions.sql import literal, literal_frame
from wattlake.sources.lake import Lake
from wattlake.sources.legacy import migrate

# The market source's series IDs, by category. HOME_PRICE is the price of the DE-LU bidding zone.
FILTER_IDS = {
    "generation": {
        "WIND_ONSHORE": 4067,
        "WIND_OFFSHORE": 1225,
        "SOLAR": 4068,
        "BIOMASS": 4066,
        "HYDROPOWER": 1226,
        "PUMPED_STORAGE": 4070,
        "NATURAL_GAS": 4071,
        "HARD_COAL": 4069,
        "BROWN_COAL": 1223,
        "NUCLEAR": 1224,
        "OTHER_CONVENTIONAL": 1227,
        "OTHER_RENEWABLE": 1228,
    },
    "consumption": {"TOTAL_CONSUMPTION": 410, "RESIDUAL_LOAD": 4359},
    "price": {HOME_PRICE: 4169},
    "neighbour_price": {
        "AUSTRIA": 4170,
        "FRANCE": 254,
        "NETHERLANDS": 256,
        "POLAND": 258,
        "SWITZERLAND": 259,
        "CZECHIA": 261,
        "DENMARK_1": 252,
        "DENMARK_2": 253,
    },
    "forecast": {
        "FORECAST_WIND_ONSHORE": 123,
        "FORECAST_WIND_OFFSHORE": 3791,
        "FORECAST_SOLAR": 125,
        "FORECAST_WIND_SOLAR": 5097,
        "FORECAST_TOTAL": 122,
    },
}

# Pumped storage counts towards total generation only.
RENEWABLES = (
    "WIND_ONSHORE",
    "WIND_OFFSHORE",
    "SOLAR",
    "BIOMASS",
    "HYDROPOWER",
    "OTHER_RENEWABLE",
)

# Market areas: ID, name, and the source's region codes for volumes and prices.
AREAS = [(1, "Germany", "DE", "DE-LU")]

# Weather sites: ID, area ID, slot, name, latitude and longitude.
SITES = [
    (1, 1, "wind_a", "wind_region_brandenburg", 52.41, 12.53),
    (2, 1, "wind_b", "wind_region_schleswig", 54.51, 9.55),
    (3, 1, "solar_a", "solar_region_bavaria", 48.13, 11.58),
    (4, 1, "solar_b", "solar_region_bawue", 48.77, 9.18),
]

CATALOG = Catalog(
    tuple(
        Signal(
            filter_id,
            name,
            category,
            "EUR_MWH" if category.endswith("price") else "MW",
            name in RENEWABLES,
        )
        for category, signals in FILTER_IDS.items()
        for name, filter_id in signals.items()
    )
)


def create_data_folder(spark: SparkSession, data_dir: str) -> None:
    """Seed a data folder with the reference tables for Germany. Fails rather than overwriting an existing table."""
    for name, rows in (
        ("signal_catalog", CATALOG.signals),
        ("market_areas", AREAS),
        ("weather_sites", SITES),
    ):
        literal_frame(spark, schemas.SCHEMAS_BY_TABLE[name], rows).hint(
            "rebalance"
        ).write.parquet(f"{data_dir}/{name}.parquet")


def migrate_single_area_lake(
    lake: Lake, market_root: str, weather_root: str, loaded_at: datetime
) -> None:
    """Migrate a legacy Germany-only lake whose rows use names instead of IDs and have no ingestion timestamp.

    Legacy weather rows also lack an endpoint, so they are treated as forecasts, which archive values supersede.
    """
    common_cols = (
        "timestamp AS ts",
        "value",
        "unit",
        f"{literal(loaded_at)} AS ingested_at",
    )
    signal_expr = f"IF(signal = 'DE_LU', {literal(HOME_PRICE)}, signal) AS signal"
    site_mapping = ", ".join(
        f"{literal(name)}, {literal(site_id)}" for site_id, _, _, name, _, _ in SITES
    )
    site_id_expr = f"coalesce(map({site_mapping})[region], raise_error(concat('Unknown weather site ', region))) AS site_id"

    def transform_market(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"{literal(AREAS[0][0])} AS area_id", signal_expr, *common_cols
        )

    def transform_weather(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            site_id_expr, "signal_type", "'forecast' AS endpoint", *common_cols
        )

    base_schema = "timestamp TIMESTAMP, value DOUBLE, unit STRING"
    migrate(market_root, lake.market, f"{base_schema}, signal STRING", transform_market)
    migrate(
        weather_root,
        lake.weather,
        f"{base_schema}, region STRING, signal_type STRING",
        transform_weather,
    )
