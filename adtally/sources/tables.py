"""Declared schemas and readers for the marketplace tables.

Every input is read with its schema declared here, never inferred, so a
changed file fails loudly and column pruning / filter pushdown reach the
Parquet scan.  Times are wall-clock UTC timestamps without a zone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()
CENTS = T.DecimalType(20, 10)
DOLLARS = T.DecimalType(18, 6)


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POINT = _s(("x", T.DoubleType()), ("y", T.DoubleType()))
RING = T.ArrayType(POINT)

HTTP = _s(("url", T.StringType()), ("status_code", T.IntegerType()),
          ("useragent", T.StringType()), ("forwarded_for", T.StringType()))

SCHEMAS: dict[str, T.StructType] = {
    "organizations": _s(("org_id", T.LongType()), ("name", T.StringType()), ("crm_id", T.StringType()),
                        ("external_id", T.LongType()), ("server_advertiser_id", T.LongType()),
                        ("region_ids", T.ArrayType(T.IntegerType()))),
    "campaigns": _s(("campaign_id", T.LongType()), ("listing_id", T.LongType()), ("org_id", T.LongType()),
                    ("region_id", T.IntegerType()), ("external_id", T.LongType()), ("name", T.StringType()),
                    ("active", T.BooleanType()), ("auto_transfer_enabled", T.BooleanType()),
                    ("auto_transfer_amount", T.LongType()), ("start_date", TS), ("end_date", TS)),
    "flights": _s(("flight_id", T.LongType()), ("campaign_id", T.LongType()), ("external_id", T.LongType()),
                  ("lifetime_cap", T.LongType()), ("stored_revenue", DOLLARS), ("remaining_budget", T.LongType()),
                  ("unsettled_cash", CENTS), ("unsettled_promo", CENTS), ("created_at", TS)),
    "ledger_accounts": _s(("account_id", T.LongType()), ("owner_type", T.StringType()), ("owner_id", T.LongType()),
                          ("fund", T.StringType()), ("name", T.StringType())),
    "journal_lines": _s(("line_id", T.LongType()), ("entry_id", T.LongType()), ("account_id", T.LongType()),
                        ("side", T.StringType()), ("amount", CENTS), ("description", T.StringType()),
                        ("entry_date", T.DateType()), ("created_at", TS)),
    "revenue_deltas": _s(("flight_id", T.LongType()), ("created_at", TS), ("revenue", DOLLARS)),
    "pixel_hits": _s(("hit_time", TS), ("date_key", T.StringType()), ("http", HTTP)),
    "ad_impressions": _s(("flight_id", T.StringType()), ("campaign_id", T.StringType()),
                         ("creative_id", T.StringType()), ("zone_id", T.IntegerType()),
                         ("region_id", T.IntegerType()), ("impression_spend", T.DoubleType()),
                         ("date_key", T.StringType())),
    "served_flights": _s(("flight_id", T.StringType()), ("flight_name", T.StringType()),
                         ("campaign_id", T.StringType()), ("campaign_name", T.StringType()),
                         ("advertiser_id", T.StringType()), ("advertiser_name", T.StringType()),
                         ("rate_type_id", T.StringType()), ("start_date", T.StringType()),
                         ("end_date", T.StringType()), ("priority_id", T.LongType()),
                         ("is_active", T.BooleanType()), ("keywords", T.StringType()),
                         ("custom_targeting", T.StringType())),
    "ad_zones": _s(("zone_id", T.IntegerType()), ("name", T.StringType()), ("date_key", T.StringType())),
    "audience_exposures": _s(("date_key", T.StringType()), ("advertiser_id", T.LongType()),
                             ("flight_id", T.LongType()), ("user_id", T.LongType()),
                             ("categories", T.StringType())),
    "click_log": _s(("click_id", T.LongType()), ("date_key", T.StringType()), ("session_id", T.StringType()),
                    ("flight_id", T.StringType()), ("campaign_id", T.StringType()), ("creative_id", T.StringType()),
                    ("zone_id", T.IntegerType()), ("click_spend", T.DoubleType())),
    "ledger_inbox": _s(("request_id", T.LongType()), ("kind", T.StringType()), ("entry_key", T.LongType()),
                       ("source_org_id", T.LongType()), ("source_campaign_id", T.LongType()), ("org_id", T.LongType()),
                       ("fund", T.StringType()), ("account_id", T.LongType()), ("side", T.StringType()),
                       ("amount", CENTS), ("description", T.StringType())),
    "server_documents": _s(("document_id", T.LongType()), ("kind", T.StringType()), ("date_key", T.StringType()),
                           ("taken_at", TS), ("start_date", T.DateType()), ("end_date", T.DateType()),
                           ("body", T.StringType()), ("response", T.StringType())),
    "category_tree": _s(("category_id", T.IntegerType()), ("name", T.StringType()), ("parent_id", T.IntegerType())),
    # Geography.  A ring lists a polygon's vertices in order (x longitude,
    # y latitude) and closes from its last vertex back to its first.
    "map_features": _s(("feature_id", T.LongType()), ("kind", T.StringType()), ("parent_id", T.LongType()),
                       ("name", T.StringType()), ("longitude", T.DoubleType()), ("latitude", T.DoubleType()),
                       ("country_code", T.StringType()), ("state", T.StringType()), ("ring", RING)),
    "regions": _s(("region_id", T.LongType()), ("name", T.StringType()), ("parent_id", T.LongType()),
                  ("latitude", T.DoubleType()), ("longitude", T.DoubleType())),
    "boundaries": _s(("country_code", T.StringType()), ("state", T.StringType()), ("ring", RING)),
    "region_places": _s(("region_id", T.LongType()), ("place_id", T.LongType())),
    "places": _s(("place_id", T.LongType()), ("name", T.StringType()), ("category", T.StringType()),
                 ("country_code", T.StringType())),
    "postal_shapes": _s(("postal_code", T.StringType()), ("ring", RING)),
}

# Tables of bounded, fixed size (dimension snapshots): safe to broadcast.
FIXED_SIZE_TABLES = frozenset({"ad_zones", "category_tree"})


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).flights``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def stream(self, name: str, max_files_per_trigger: int = 1) -> DataFrame:
        """Read one table as an unbounded stream of Parquet files.

        A table stored as a folder is streamed as its files arrive; a table
        stored as one file is streamed from its folder, filtered by file name.
        """
        path = table_path(self.tables_dir, name)
        reader = (self.spark.readStream.schema(SCHEMAS[name])
                  .option("maxFilesPerTrigger", max_files_per_trigger))
        if _is_dir(self.spark, path):
            return reader.parquet(path)
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
