"""Streaming jobs that incrementally update spatial tables from recorded points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tallymap.functions.columns import is_finite, utc_day
from tallymap.operators.spatial.containment import PolygonIndex
from tallymap.operators.spatial.grid import (
    checked_radius,
    explode_to_nearby_cells,
    with_cell,
)
from tallymap.operators.spatial.proximity import distance_join
from tallymap.session import run_concurrently
from tallymap.storage import materialize
from tallymap.streaming.batch_folders import (
    AppendOnlyTable,
    PartitionedAppendTable,
    PartitionedTable,
    SnapshotTable,
)
from tallymap.streaming.job import StreamingJob


class CrewEnvelopes(StreamingJob):
    """Maintain the point count, bounding box and latest timestamp for each crew."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(base_dir)
        self.result = SnapshotTable(
            spark,
            f"{base_dir}/envelopes",
            "point_tag string, n_points bigint, xmin double, ymin double, xmax double, "
            "ymax double, last_recorded_at timestamp",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the micro-batch into each crew's stored bounding box, count and timestamp."""
        points = batch_df.filter(is_finite("x", "y"))
        envelopes = (
            self.result.read(before=batch_id)
            .union(
                points.selectExpr("point_tag", "1", "x", "y", "x", "y", "recorded_at")
            )
            .groupBy("point_tag")
            .agg(
                F.sum("n_points").alias("n_points"),
                *(F.min(name).alias(name) for name in ("xmin", "ymin")),
                *(
                    F.max(name).alias(name)
                    for name in ("xmax", "ymax", "last_recorded_at")
                ),
            )
        )
        self.result.write(envelopes, batch_id)


class ZoneCounts(StreamingJob):
    """Count the points strictly inside each zone per UTC day.

    ``zones`` must have ``zone_id`` and ``geometry`` columns.
    """

    def __init__(self, spark: SparkSession, base_dir: str, zones: DataFrame):
        super().__init__(base_dir)
        self.zones = PolygonIndex.build(materialize(zones, "zones")).stored("zone_id")
        schema = "zone_id bigint, recorded_day date, n_points bigint"
        self.result = PartitionedTable(
            spark, f"{base_dir}/counts", schema, "recorded_day"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join new points to the prebuilt zone index and update the affected date partitions."""
        timestamped = batch_df.dropna(subset="recorded_at")
        points = timestamped.withColumn("recorded_day", utc_day("recorded_at"))
        affected_days = [
            day for (day,) in points.select("recorded_day").distinct().collect()
        ]
        interior_points = self.zones.locate(points, spread_by=["point_id"]).filter(
            "NOT on_boundary"
        )
        counts = (
            self.result.read_partitions(affected_days, before=batch_id)
            .union(interior_points.select("zone_id", "recorded_day", lit(1)))
            .groupBy("zone_id", "recorded_day")
            .agg(F.sum("n_points").alias("n_points"))
        )
        self.result.write(counts, batch_id)


class ClosePairs(StreamingJob):
    """Emit each pair of distinct points strictly closer than ``radius`` once, lower ID first.

    A pair is written in the micro-batch that contains its later point. Historical points are
    stored in a table because a stream-stream join would retain them in its state store forever.

    That table is partitioned into square tiles of side ``radius * radii_per_tile``, and each
    micro-batch reads only the tiles within ``radius`` of its points. Tile indices wrap modulo
    ``tiles_per_side``, which bounds the partition count for any spatial extent. Do not change
    these three settings for an existing ``base_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        radius: float = 2.0,
        radii_per_tile: int = 64,
        tiles_per_side: int = 64,
    ):
        super().__init__(base_dir)
        self.radius = checked_radius(radius)
        self.tile_size = radius * radii_per_tile
        tile_x, tile_y = (pmod(f"_cell_{axis}", lit(tiles_per_side)) for axis in "xy")
        self.tile = (tile_y * tiles_per_side + tile_x).alias("tile")
        schema = "point_id bigint, x double, y double, tile bigint"
        self.points = PartitionedAppendTable(
            spark, f"{base_dir}/points", schema, "tile"
        )
        self.result = AppendOnlyTable(
            spark,
            f"{base_dir}/pairs",
            "left_id bigint, right_id bigint, distance double",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the new points and pair them with nearby new and historical points."""
        new_points = (
            batch_df.filter(is_finite("x", "y")).select("point_id", "x", "y").persist()
        )
        tiled_points = with_cell(new_points, self.tile_size).withColumn(
            "tile", self.tile
        )
        try:
            run_concurrently(
                self.result.spark,
                lambda: self.points.write(tiled_points, batch_id),
                lambda: self.result.write(self._pairs(new_points, batch_id), batch_id),
            )
        finally:
            new_points.unpersist()

    def _pairs(self, new_points: DataFrame, batch_id: int) -> DataFrame:
        nearby_tiles = (
            explode_to_nearby_cells(new_points, self.radius, self.tile_size)
            .select(self.tile)
            .distinct()
        )
        tile_ids = [tile for (tile,) in nearby_tiles.collect()]
        history = self.points.read_partitions(tile_ids, before=batch_id).select(
            new_points.columns
        )
        left_df = history.withColumn("is_earlier", lit(True)).union(
            new_points.select("*", lit(False))
        )
        right_df = new_points.toDF("new_id", "other_x", "other_y")
        n_new = new_points.count()
        return (
            distance_join(
                left_df,
                right_df,
                self.radius,
                spread_by=["point_id"],
                n_right_rows=n_new,
            )
            .filter("is_earlier OR point_id < new_id")
            .selectExpr(
                "least(point_id, new_id) AS left_id",
                "greatest(point_id, new_id) AS right_id",
                "distance",
            )
        )
