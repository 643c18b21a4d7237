"""Input tables in a shop's data directory, each stored as `<name>.parquet` (a file or a directory)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom import schemas


@dataclass(frozen=True)
class ShopTable:
    """An input table in a shop's data directory."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


EVENTS = ShopTable("raw_events", schemas.EVENTS)
PRODUCTS = ShopTable("products", schemas.PRODUCTS)
PRODUCT_CHANGES = ShopTable("product_changes", schemas.PRODUCT_CHANGES)
DELIVERIES = ShopTable("late_events", schemas.DELIVERIES)
HITS = ShopTable("tracker_hits", schemas.HITS)
LINES = ShopTable("event_lines", schemas.LINES)
TABLES = (EVENTS, PRODUCTS, PRODUCT_CHANGES, DELIVERIES, HITS, LINES)
