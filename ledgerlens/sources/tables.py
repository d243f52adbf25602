"""Parquet tables of the two source systems.

The sales workbook has landed as six tables (order lines and five lookup
sheets); the game store as a typed catalog plus raw CSV export files. Each
loader takes the folder that holds the ``<table>.parquet`` files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SALES_TABLES = (
    "order_lines",
    "customers",
    "products",
    "delivery_regions",
    "state_sheet",
    "product_budgets",
)


# Expected columns of each source table. A table that lacks one isn't read.
SCHEMAS = {
    "order_lines": (
        "order_number string, order_date timestamp_ntz, customer_name_index bigint, channel string, "
        "warehouse_code string, delivery_region_index bigint, product_description_index bigint, "
        "order_quantity bigint, unit_price double, line_total double, total_unit_cost double, "
        "loaded_at timestamp_ntz"
    ),
    "customers": "customer_index bigint, customer_names string",
    "products": "product_index bigint, product_name string",
    "delivery_regions": (
        "id bigint, name string, county string, state_code string, state string, type string, "
        "latitude double, longitude double, water_area bigint"
    ),
    "state_sheet": "row_no bigint, column_1 string, column_2 string, column_3 string",
    "product_budgets": "product_name string, budget_2017 double",
    "game_catalog": (
        "app_id bigint, name string, release_date string, estimated_owners string, peak_ccu bigint, "
        "required_age bigint, price double, dlc_count bigint, about_the_game string, "
        "supported_languages string, full_audio_languages string, reviews string, header_image string, "
        "website string, support_url string, support_email string, windows boolean, mac boolean, "
        "linux boolean, metacritic_score bigint, metacritic_url string, user_score bigint, positive bigint, "
        "negative bigint, score_rank double, achievements bigint, recommendations bigint, notes string, "
        "average_playtime_forever bigint, average_playtime_two_weeks bigint, median_playtime_forever bigint, "
        "median_playtime_two_weeks bigint, developers string, publishers string, categories string, "
        "genres string, tags string, screenshots string, movies string"
    ),
    "game_csv_files": "path string, content string",
}


def read_table(spark: SparkSession, folder: str, name: str, infer: bool = False) -> DataFrame:
    """One source table; with its declared schema unless ``infer`` is set."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if infer or name not in SCHEMAS:
        return spark.read.parquet(path)
    declared = spark.read.schema(SCHEMAS[name]).parquet(path)
    missing = set(declared.columns).difference(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return declared


@dataclass(frozen=True)
class SalesTables:
    """The six sheets of the sales workbook."""

    order_lines: DataFrame
    customers: DataFrame
    products: DataFrame
    delivery_regions: DataFrame
    state_sheet: DataFrame
    product_budgets: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SALES_TABLES}


def load_sales_tables(spark: SparkSession, folder: str, infer: bool = False) -> SalesTables:
    """The six sheets; ``infer`` reads the columns as stored instead of as declared."""
    return SalesTables(**{name: read_table(spark, folder, name, infer) for name in SALES_TABLES})


def load_game_catalog(spark: SparkSession, folder: str, infer: bool = False) -> DataFrame:
    """The game catalog table; ``infer`` reads its columns as stored."""
    return read_table(spark, folder, "game_catalog", infer)


def load_game_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """The raw CSV export files as (path, content) rows."""
    return read_table(spark, folder, "game_csv_files")
