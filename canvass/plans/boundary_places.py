"""The statewide boundary layer arranged by place, so that a small area can be read from a few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.plans.boundaries import STATEWIDE_BOUNDARIES_SQL, statewide_boundaries
from canvass.session import state_dir

BOX = ["west", "south", "east", "north"]
CURVE_BITS = 16


def with_box(features: DataFrame) -> DataFrame:
    """``features`` with the least and greatest coordinates of their ``geometry``; null without points."""
    points = features.withColumn("_p", F.flatten(F.flatten("geometry")))
    return points.withColumns({
        "west": F.array_min("_p.x"), "south": F.array_min("_p.y"), "east": F.array_max("_p.x"),
        "north": F.array_max("_p.y")}).drop("_p")


def curve_position(longitude: Column, latitude: Column) -> Column:
    """Position on a curve that visits the world square by square, so near places get near positions: the
    bits of both coordinates in turn."""
    def cells(share: Column) -> Column:
        bits = F.floor(share * (2 ** CURVE_BITS - 1)).cast("long")
        # 16 bits move apart in four steps, each halving the groups that stay together
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits
    return cells((longitude + 180) / 360).bitwiseOR(F.shiftleft(cells((latitude + 90) / 180), 1))


def write_by_place(features: DataFrame, path: str, files: int = 64) -> None:
    """Write ``features`` with their boxes under ``path``: as ``layer`` in up to ``files`` files that each hold
    neighbours, and as ``boxes`` the area that each file covers."""
    boxed = with_box(features).withColumn("_place", curve_position(
        (F.col("west") + F.col("east")) / 2, (F.col("south") + F.col("north")) / 2))
    boxed.repartitionByRange(files, "_place").drop("_place").write.parquet(f"{path}/layer")
    written = boxed.sparkSession.read.parquet(f"{path}/layer")
    written.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min("west").alias("west"), F.min("south").alias("south"), F.max("east").alias("east"),
        F.max("north").alias("north")).write.parquet(f"{path}/boxes")


def features_in_area(spark: SparkSession, path: str, west: float, south: float, east: float,
                     north: float) -> DataFrame:
    """Features of a layer written by :func:`write_by_place` whose box meets an area, edges included. Only files
    with such an area are opened."""
    meets = (F.col("west") <= east) & (F.col("east") >= west) & (F.col("south") <= north) & (F.col("north") >= south)
    files = [f"{path}/layer/{r.file}" for r in spark.read.parquet(f"{path}/boxes").where(meets).select(
        "file").collect()]
    layer = spark.read.parquet(f"{path}/layer")
    return spark.read.schema(layer.schema).parquet(*files).where(meets) if files else layer.where("false")


def boundaries_by_place(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Publish the statewide layer by place under ``path`` (a new folder of the shared state if it isn't given)
    and return the box of each feature."""
    path = (path or state_dir(spark, "boundaries-by-place")).rstrip("/")
    write_by_place(statewide_boundaries(spark, base_dir), path)
    return spark.read.parquet(f"{path}/layer").select("layer", "src_row", "county_code", "code", "name", *BOX)


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.
BOUNDARIES_BY_PLACE_SQL = "WITH features AS (" + STATEWIDE_BOUNDARIES_SQL + """)
SELECT layer, src_row, county_code, code, name, list_min(list_transform(p, lambda q: q.x)) AS west,
       list_min(list_transform(p, lambda q: q.y)) AS south, list_max(list_transform(p, lambda q: q.x)) AS east,
       list_max(list_transform(p, lambda q: q.y)) AS north
FROM (SELECT *, flatten(flatten(geometry)) AS p FROM features)"""
