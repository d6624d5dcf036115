"""Geography jobs: regions placed on the map, and their postal areas.

Regions are placed from the ``map_features`` table.  Postal areas come from
``regions``, ``region_places``, ``places`` and ``postal_shapes``.

Each function takes ``(spark, tables_dir)`` plus keyword parameters and
returns a lazy DataFrame; ``dissolve_regions`` can also store its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import geography as G
from ..operators.outlines import region_outlines
from ..session import ensure_checkpoint_dir, work_dir
from ..sources.tables import Tables


def locate_regions(spark: SparkSession, tables_dir: str, region_ids=None, cell_size: float = 1.0) -> DataFrame:
    """Country and state of the regions on the map, each beside its point; a point that isn't finite is none."""
    features = Tables(spark, tables_dir).map_features
    regions = features.where(F.col("kind") == "region").select(
        F.col("feature_id").alias("region_id"), *[F.when(G.is_finite(F.col(c)), F.col(c)).alias(c) for c in ("latitude", "longitude")])
    outlines = features.where((F.col("kind") == "boundary") & F.forall("ring", lambda p: G.is_finite(p.x) & G.is_finite(p.y)))
    return G.locate_regions(regions, outlines, region_ids, cell_size)


def regions_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.regions_by_country(locate_regions(spark, tables_dir))


def regions_by_state(spark: SparkSession, tables_dir: str, by_country: bool = False) -> DataFrame:
    return G.regions_by_state(locate_regions(spark, tables_dir), by_country)


def region_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.region_misses(locate_regions(spark, tables_dir))


def region_postal_areas(spark: SparkSession, tables_dir: str, parent_id=None, country: str = "US",
                        category: str = "zipcode") -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.region_postal_areas(t.regions, t.region_places, t.places, t.postal_shapes, parent_id, country, category)


def dissolve_regions(spark: SparkSession, tables_dir: str, parent_id=None, country: str = "US",
                     out_path: str | None = None, table: str | None = None) -> DataFrame:
    """Union of the postal areas of each child region name.

    Stored as Parquet at ``out_path`` or as the catalog table ``table`` when
    one is given (replacing what was there), and read back from it.
    """
    areas = region_postal_areas(spark, tables_dir, parent_id, country)
    dissolved = G.dissolve_regions(areas.select("region_name", "ring"))
    if table is not None:
        dissolved.write.mode("overwrite").saveAsTable(table)
        return spark.table(table)
    if out_path is not None:
        dissolved.write.mode("overwrite").parquet(out_path)
        return spark.read.parquet(out_path)
    return dissolved


def dissolved_area(spark: SparkSession, tables_dir: str, parent_id=None, country: str = "US") -> DataFrame:
    """Area, perimeter and boundary edge count of each child region name's union of postal areas."""
    areas = region_postal_areas(spark, tables_dir, parent_id, country)
    return G.dissolved_area(areas.select("region_name", "ring"))


def region_mapping_run(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Place every region of the ``map_features`` table in a country and state, and write the mappings.

    Under ``out_path`` (by default a new folder under the session's shared
    checkpoint folder) go the tables ``regions``, ``by_country``, ``by_state``
    and ``misses``.  The last three hold a row for each code or kind of miss and
    region, ordered by both, so that no code makes one huge row.
    """
    out_path = out_path or work_dir(spark, "region-mapping")
    G.map_regions(Tables(spark, tables_dir).map_features).write.mode("overwrite").parquet(os.path.join(out_path, "regions"))
    mapped = spark.read.parquet(os.path.join(out_path, "regions"))
    by = lambda key: mapped.where(F.col(key).isNotNull()).select(key, "region_id").orderBy(key, "region_id")
    by("country").write.mode("overwrite").parquet(os.path.join(out_path, "by_country"))
    by("state").write.mode("overwrite").parquet(os.path.join(out_path, "by_state"))
    (mapped.select(F.explode("misses").alias("miss"), "region_id").orderBy("miss", "region_id")
           .write.mode("overwrite").parquet(os.path.join(out_path, "misses")))
    return mapped


def write_region_outlines(areas: DataFrame, out_path: str | None = None) -> DataFrame:
    """Outline and area of each region as the union of its postal areas (parent_id, name, ring), stored as a table.

    Without ``out_path`` the table goes to a new folder under the session's shared checkpoint folder.
    """
    spark = areas.sparkSession
    ensure_checkpoint_dir(spark)
    out_path = out_path or work_dir(spark, "region-outlines")
    region_outlines(areas).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
