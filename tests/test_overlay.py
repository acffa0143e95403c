"""Shared areas and containment against counts of a fine grid of points, on small invented shapes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockyard.functions.geometry import parse_wkt

SHAPES = {
    "square": "POLYGON ((0 0, 1000 0, 1000 1000, 0 1000, 0 0))",
    "same_other_way": "POLYGON ((1000 1000, 1000 0, 0 0, 0 1000, 1000 1000))",
    "inside": "POLYGON ((200 200, 400 200, 400 400, 200 400, 200 200))",
    "inside_at_border": "POLYGON ((0 0, 300 0, 0 300, 0 0))",
    "beside": "POLYGON ((1000 0, 2000 0, 2000 1000, 1000 1000, 1000 0))",
    "ring": "POLYGON ((-500 -500, 1500 -500, 1500 1500, -500 1500, -500 -500), (100 100, 100 900, 900 900, 900 100, 100 100))",
    "diamond": "POLYGON ((500 -300, 1300 500, 500 1300, -300 500, 500 -300))",
    "two_parts": "MULTIPOLYGON (((100 100, 300 100, 300 300, 100 100)), ((1400 200, 1700 200, 1700 900, 1400 200)))",
    "far": "POLYGON ((90000 0, 91000 0, 91000 1000, 90000 0))",
}


def _holds(geom, x, y):
    inside = np.zeros(x.shape, bool)
    for poly in geom:
        odd = np.zeros(x.shape, bool)
        for ring in poly:
            for a, b in zip(ring[:-1], ring[1:]):
                if a["y"] != b["y"]:
                    odd ^= ((a["y"] > y) != (b["y"] > y)) & (x < a["x"] + (y - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"]))
        inside |= odd
    return inside


@pytest.fixture(scope="module")
def shapes(spark):
    return spark.createDataFrame(list(SHAPES.items()), "k string, w string").select("k", parse_wkt("w").alias("geom"))


def test_zones_that_claim_the_same_ground(spark):
    from stockyard.operators.planar import measures
    from stockyard.plans import zones as Z

    rect = lambda w, s, e, n: f"POLYGON (({w} {s}, {e} {s}, {e} {n}, {w} {n}, {w} {s}))"
    rows = [("A", rect(2.0, 48.0, 2.1, 48.1)), ("A", rect(2.05, 48.0, 2.15, 48.1)), ("B", rect(2.05, 48.02, 2.08, 48.05)), ("C", rect(2.2, 48.0, 2.3, 48.1))]
    raw = spark.createDataFrame([(k, "n", "t", 1, w) for k, w in rows], "code_zone string, nom_zone string, type_zone string, population long, geom_wkt string")
    found = Z.zone_overlaps(Z.accepted_zones(raw)).collect()
    b = Z.regions_by_code(Z.accepted_zones(raw)).where("code_zone = 'B'").select(measures(F.col("metric"))["area"]).first()[0]
    assert [(r["code_a"], r["code_b"]) for r in found] == [("A", "B")]
    assert found[0]["overlap_m2"] == pytest.approx(b, rel=1e-6) and found[0]["overlap_share"] == pytest.approx(1.0, abs=1e-6)


def _ring(x0, y0, x1, y1):
    return [{"x": float(x), "y": float(y)} for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]
