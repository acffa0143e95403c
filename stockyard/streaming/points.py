"""Points projected to Web Mercator as they arrive, appended exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.plans.points import project_points
from stockyard.session import new_run_dir
from stockyard.streaming.common import file_stream, run_available

POINT_SCHEMA = "id bigint, val1 string, longitude double, latitude double"


def stream_point_projection(spark: SparkSession, pattern: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Append projected points to the Parquet table at ``target``.

    The file sink records each committed micro-batch in its own log, so a
    restart from ``checkpoint`` neither loses nor repeats rows.
    """
    from pyspark.sql.types import _parse_datatype_string

    points = file_stream(spark, pattern, _parse_datatype_string(POINT_SCHEMA), files_per_batch=files_per_batch)
    out = project_points(points).select("id", "val1", "val_geo_x", "val_geo_y")
    run_available(out.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)


def points_stream_projection_query(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_dir(spark, "points_stream")
    stream_point_projection(spark, f"{root}/geo_points*.parquet", f"{work}/target", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/target")
