"""Repair of invalid polygon geometries by the even-odd rule."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.geometry import GEOMETRY, parse_wkt
from stockyard.operators.rings import OUTPUT_SCHEMA, chain_group
from stockyard.operators.topology import edge_table, even_odd_boundary, validity
from stockyard.session import cut_lineage


def repair(df: DataFrame, id_col: str, geom_col: str, project: Callable[[Column], Column] | None = None) -> DataFrame:
    """Add ``is_valid``, ``repaired`` (geometry) and ``repaired_wkt`` (NULL when valid).

    Valid geometries are left untouched.  Invalid ones become the areal part
    of their even-odd region: for each polygon, the points inside an odd
    number of its rings, united over polygons, every lobe kept and stray
    lines and points dropped.  Only the invalid rows go through the overlay,
    whose pieces are split and classified by Spark joins; the final linking
    of each geometry's boundary pieces into rings is a grouped pandas step.
    ``id_col`` must identify rows uniquely.  ``df`` is read more than once, so
    a costly one should be written first.

    With ``project``, ``metric`` is the region of the projected vertices.
    Edges are straight in the projection, so they cross at other points than
    in the stored coordinates; both regions come from one overlay.
    """
    flagged = validity(df, id_col, geom_col)
    invalid = cut_lineage(flagged.where(~F.col("is_valid")), "invalid")
    outline = F.col(geom_col)
    frames = [outline] if project is None else [outline, project(outline)]
    key = F.col(id_col).cast("string")
    drawn = invalid.select(key.alias("__zid"), F.posexplode(F.array(*frames)).alias("frame", "g"))
    boundary = even_odd_boundary(edge_table(drawn.select(F.concat_ws(":", F.col("frame").cast("string"), "__zid").alias("zid"), "g"), "zid", "g"))
    linked = boundary.groupBy("zid").applyInPandas(chain_group, OUTPUT_SCHEMA)
    of_frame = lambda n: F.max(F.when(F.col("zid").startswith(f"{n}:"), F.col("wkt")))
    fixed = linked.groupBy(F.substring("zid", 3, 2**31 - 1).alias("__zid")).agg(of_frame(0).alias("__wkt"), of_frame(1).alias("__metric"))
    region = lambda wkt: F.coalesce(parse_wkt(F.col(wkt)), F.array().cast(GEOMETRY))
    # Valid rows, most of the vertices, stay where they are.
    kept = {"repaired": outline, "repaired_wkt": F.lit(None).cast("string")}
    mended = {"repaired": region("__wkt"), "repaired_wkt": F.coalesce("__wkt", F.lit("POLYGON EMPTY"))}
    if project is not None:
        kept["metric"], mended["metric"] = project(outline), region("__metric")
    columns = lambda made: [*flagged.columns, *(value.alias(name) for name, value in made.items())]
    valid = flagged.where("is_valid").select(*columns(kept))
    return valid.unionByName(invalid.join(fixed, key == F.col("__zid"), "left").select(*columns(mended)))
