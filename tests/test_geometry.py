import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockyard.functions import geometry as G
from stockyard.functions.projection import lambert93, to_lambert93, web_mercator
from stockyard.operators import topology as T
from stockyard.plans import zones as Z

RAW = "code_zone string, nom_zone string, type_zone string, population long, geom_wkt string"


def rect(w, s, e, n):
    return f"POLYGON (({w} {s}, {e} {s}, {e} {n}, {w} {n}, {w} {s}))"


def zones_of(spark, cases):
    return spark.createDataFrame([(k, "n", "t", 1, w) for k, w in cases], RAW)


def test_projection_known_points(spark):
    df = spark.createDataFrame([(3.0, 46.5), (2.3, 48.9), (2.35, 48.85)], "lon double, lat double")
    rows = df.select(lambert93(F.col("lon"), F.col("lat")).alias("l"), web_mercator(F.col("lon"), F.col("lat")).alias("m")).collect()
    assert rows[0]["l"]["x"] == pytest.approx(700000, abs=1e-4) and rows[0]["l"]["y"] == pytest.approx(6600000, abs=1e-4)
    assert round(rows[1]["l"]["x"], 4) == 648681.8343 and round(rows[1]["l"]["y"], 4) == 6866893.7156
    assert round(rows[2]["m"]["x"], 4) == 261600.8034 and round(rows[2]["m"]["y"], 4) == 6249447.7528


def test_web_mercator_undefined_points(spark):
    df = spark.createDataFrame([(1.0, 90.0), (1.0, -91.0), (181.0, 10.0), (None, 10.0), (1.0, None)], "lon double, lat double")
    assert all(r["m"]["x"] is None and r["m"]["y"] is None for r in df.select(web_mercator(F.col("lon"), F.col("lat")).alias("m")).collect())


def test_known_rectangles_measures(spark):
    z = Z.accepted_zones(zones_of(spark, [("ZN-001", rect(2.3, 48.9, 2.4, 49.0)), ("ZN-002", rect(2.5, 48.8, 2.6, 48.9)), ("ZN-003", rect(2.2, 48.7, 2.35, 48.8))]))
    m = {r["code_zone"]: r for r in Z.zone_measures(Z.repaired_zones(z)).collect()}
    assert (m["ZN-001"]["aire_m2"], m["ZN-001"]["perimetre_m"]) == (81448637.33, 36889.35)
    assert (m["ZN-002"]["aire_m2"], m["ZN-002"]["perimetre_m"]) == (81597780.46, 36915.48)
    assert (m["ZN-003"]["aire_m2"], m["ZN-003"]["perimetre_m"]) == (122620670.66, 44294.06)
    assert (m["ZN-001"]["centroide_lon"], m["ZN-001"]["centroide_lat"]) == (2.35, 48.94999557)
    assert (m["ZN-003"]["centroide_lon"], m["ZN-003"]["centroide_lat"]) == (2.275, 48.75000868)
    assert (m["ZN-001"]["bbox_minx"], m["ZN-001"]["bbox_miny"], m["ZN-001"]["bbox_maxx"], m["ZN-001"]["bbox_maxy"]) == (
        648681.8343, 6866833.3671, 656097.3465, 6878013.7322)
    assert m["ZN-001"]["aire_km2"] == 81.448637


VALIDITY = [
    ("bowtie", "POLYGON ((0 0, 1 1, 1 0, 0 1, 0 0))", False),
    ("rect", "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))", True),
    ("repeated", "POLYGON ((0 0, 1 0, 1 0, 1 1, 0 1, 0 0))", True),
    ("hole", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 2 4, 4 4, 4 2, 2 2))", True),
    ("hole_outside", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (12 2, 12 4, 14 4, 14 2, 12 2))", False),
    ("hole_crossing", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (8 2, 8 4, 14 4, 14 2, 8 2))", False),
    ("hole_touching_once", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (0 2, 2 4, 4 4, 4 2, 0 2))", True),
    ("spike", "POLYGON ((0 0, 10 0, 10 10, 10 12, 10 10, 0 10, 0 0))", False),
    ("parts_apart", "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((2 0, 3 0, 3 1, 2 1, 2 0)))", True),
    ("parts_touching", "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((1 1, 2 1, 2 2, 1 2, 1 1)))", True),
    ("part_inside_part", "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 4, 0 0)), ((1 1, 2 1, 2 2, 1 2, 1 1)))", False),
    ("parts_crossing", "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 4, 0 0)), ((3 1, 6 1, 6 2, 3 2, 3 1)))", False),
    ("self_touch", "POLYGON ((0 0, 4 0, 4 4, 2 0, 0 4, 0 0))", False),
    ("flat", "POLYGON ((0 0, 1 0, 2 0, 0 0))", False),
    ("near_collinear", "POLYGON ((0 0, 1 0.0000001, 2 0, 3 0, 3 3, 0 3, 0 0))", True),
    ("holes_cut_the_interior", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (0 5, 2 7, 5 5, 2 3, 0 5), (5 5, 8 7, 10 5, 8 3, 5 5))", False),
    ("holes_touch_in_a_row", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (0 5, 2 7, 5 5, 2 3, 0 5), (5 5, 8 7, 9 5, 8 3, 5 5))", True),
    ("three_rings_at_one_point", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (0 5, 2 9, 3 9, 0 5), (0 5, 3 2, 2 1, 0 5))", True),
    ("nested_holes", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (1 1, 1 9, 9 9, 9 1, 1 1), (2 2, 2 3, 3 3, 3 2, 2 2))", False),
]


def test_validity_rules(spark):
    df = spark.createDataFrame([(k, w) for k, w, _ in VALIDITY], "k string, w string").select("k", G.parse_wkt(F.col("w")).alias("g"))
    got = {r["k"]: r["is_valid"] for r in T.validity(df, "k", "g").collect()}
    assert got == {k: v for k, _, v in VALIDITY}


def test_reject_reasons(spark):
    # Made-up raw rows covering each reject reason.
    cases = [
        ("k1", "POLYGON ((0 0, 1 0, 1 1, 0 0))", None),
        ("k2", "polygon((0 0,1 0,1 1,0 0))", None),
        ("k3", "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((2 2, 3 2, 3 3, 2 2), (2.1 2.1, 2.2 2.1, 2.2 2.2, 2.1 2.1)))", None),
        ("  ", "POLYGON ((0 0, 1 0, 1 1, 0 0))", "missing key"),
        (None, "POLYGON ((0 0, 1 0, 1 1, 0 0))", "missing key"),
        ("k4", "\t", "missing geometry"),
        ("k5", "POLYGON ((0 0, 1 0, 1 1", "unreadable geometry"),
        ("k6", "POLYGON ((0 0, 1 0, 1 1, 0 1))", "unreadable geometry"),
        ("k7", "POLYGON ((0 0, 1 0, 0 0))", "unreadable geometry"),
        ("k8", "POLYGON ((0 0, 1 0, 1 x, 0 0))", "unreadable geometry"),
        ("k9", "POINT (1 2)", "unsupported type"),
        ("k10", "LINESTRING (1 2, 3 4)", "unsupported type"),
    ]
    df = spark.createDataFrame([(k, "n", "t", 1, w) for k, w, _ in cases], RAW)
    got = [r["reject_reason"] for r in Z.with_reject_reason(df).collect()]
    assert got == [c[2] for c in cases]


def test_bowtie_repair_keeps_both_lobes(spark):
    z = Z.accepted_zones(zones_of(spark, [("B", "POLYGON ((0 0, 1 1, 1 0, 0 1, 0 0))"), ("R", rect(0, 0, 1, 1))]))
    rows = {r["code_zone"]: r for r in Z.repaired_zones(z).collect()}
    assert rows["R"]["is_valid"] and rows["R"]["repaired_wkt"] is None
    b = rows["B"]
    assert not b["is_valid"] and b["repaired_wkt"].startswith("MULTIPOLYGON")
    polys = b["repaired"]
    assert len(polys) == 2
    areas = []
    for poly in polys:
        ring = np.array([[v["x"], v["y"]] for v in poly[0]])
        areas.append(abs(0.5 * np.sum(ring[:-1, 0] * ring[1:, 1] - ring[1:, 0] * ring[:-1, 1])))
        assert any(abs(v["x"] - 0.5) < 1e-12 and abs(v["y"] - 0.5) < 1e-12 for v in poly[0])
    assert sum(areas) == pytest.approx(0.5)


def _seg_hit(p, q, r, s):
    def o(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    def on(a, b, c):
        return min(a[0], b[0]) <= c[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= c[1] <= max(a[1], b[1])

    o1, o2, o3, o4 = o(p, q, r), o(p, q, s), o(r, s, p), o(r, s, q)
    if o1 * o2 < 0 and o3 * o4 < 0:
        return True
    return (o1 == 0 and on(p, q, r)) or (o2 == 0 and on(p, q, s)) or (o3 == 0 and on(r, s, p)) or (o4 == 0 and on(r, s, q))


def _inside(pt, geom):
    for poly in geom:
        c = 0
        for ring in poly:
            for a, b in zip(ring[:-1], ring[1:]):
                if (a["y"] > pt["y"]) != (b["y"] > pt["y"]) and pt["x"] < a["x"] + (pt["y"] - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"]):
                    c += 1
        if c % 2:
            return True
    return False


def _share(g1, g2):
    e1 = [(a, b) for poly in g1 for ring in poly for a, b in zip(ring[:-1], ring[1:])]
    e2 = [(a, b) for poly in g2 for ring in poly for a, b in zip(ring[:-1], ring[1:])]
    for a, b in e1:
        for c, d in e2:
            if _seg_hit((a["x"], a["y"]), (b["x"], b["y"]), (c["x"], c["y"]), (d["x"], d["y"])):
                return True
    return _inside(g1[0][0][0], g2) or _inside(g2[0][0][0], g1)


def test_region_assignment_is_metric(spark):
    # Region 11 is a rectangle; the zone is inside it in degrees only.
    regions = spark.createDataFrame([(1, "11", "IDF", rect(1.5, 48.0, 3.5, 49.5))], "priority int, code_region string, nom_region string, geom_wkt string")
    regions = regions.select("priority", "code_region", "nom_region", to_lambert93(G.parse_wkt(F.col("geom_wkt"))).alias("geom"))
    z = Z.repaired_zones(Z.accepted_zones(zones_of(spark, [("edge", rect(2.49, 48.001, 2.51, 48.002)), ("paris", rect(2.3, 48.9, 2.4, 49.0)), ("norway", rect(10, 60, 11, 61))])))
    got = {r["code_zone"]: r["code_region"] for r in Z.assign_region(z, regions).collect()}
    assert got == {"edge": None, "paris": "11", "norway": None}


def _dist_to_region(pts, geom):
    segs = np.array([[a["x"], a["y"], b["x"], b["y"]] for poly in geom for ring in poly for a, b in zip(ring[:-1], ring[1:])])
    a, b = segs[:, :2], segs[:, 2:]
    d = b - a
    out = []
    for p in pts:
        t = np.clip(((p - a) * d).sum(1) / (d * d).sum(1), 0, 1)
        out.append(np.min(np.hypot(*(a + t[:, None] * d - p).T)))
    return np.array(out)


@pytest.mark.parametrize("wkt", [
    rect(2.3, 48.9, 2.4, 49.0),
    "POLYGON ((2.0 48.0, 2.2 48.0, 2.2 48.1, 2.1 48.1, 2.1 48.2, 2.0 48.2, 2.0 48.0))",
    "POLYGON ((2.0 48.0, 2.2 48.0, 2.2 48.2, 2.0 48.2, 2.0 48.0), (2.05 48.05, 2.05 48.15, 2.15 48.15, 2.15 48.05, 2.05 48.05))",
    "MULTIPOLYGON (((2.0 48.0, 2.01 48.0, 2.01 48.01, 2.0 48.01, 2.0 48.0)), ((2.015 48.0, 2.025 48.0, 2.025 48.01, 2.015 48.01, 2.015 48.0)))",
])
def test_buffer_outline_within_bounds(spark, wkt):
    z = Z.repaired_zones(Z.accepted_zones(zones_of(spark, [("z", wkt)])))
    b = Z.zone_buffers(z).select(to_lambert93(F.col("repaired")).alias("r"), "buffer_wkt", "buffer_area_m2").first()
    outline = spark.createDataFrame([(b["buffer_wkt"],)], "w string").select(to_lambert93(G.parse_wkt(F.col("w"))).alias("g")).first()["g"]
    pts = np.array([[v["x"], v["y"]] for poly in outline for ring in poly for v in ring])
    d = _dist_to_region(pts, b["r"])
    assert d.min() >= 0.99 * 500 and d.max() <= 500.01


def test_buffer_area_of_known_rectangle(spark):
    z = Z.repaired_zones(Z.accepted_zones(zones_of(spark, [("ZN-001", rect(2.3, 48.9, 2.4, 49.0))])))
    area = Z.zone_buffers(z).first()["buffer_area_m2"]
    assert area == pytest.approx(100677448.50, rel=1e-4)


def test_narrow_hole_disappears_and_close_parts_merge(spark):
    cases = [
        ("hole", "POLYGON ((2.0 48.0, 2.2 48.0, 2.2 48.2, 2.0 48.2, 2.0 48.0), (2.1 48.1, 2.1 48.105, 2.105 48.105, 2.105 48.1, 2.1 48.1))"),
        ("parts", "MULTIPOLYGON (((2.0 48.0, 2.01 48.0, 2.01 48.01, 2.0 48.01, 2.0 48.0)), ((2.015 48.0, 2.025 48.0, 2.025 48.01, 2.015 48.01, 2.015 48.0)))"),
    ]
    z = Z.repaired_zones(Z.accepted_zones(zones_of(spark, cases)))
    for r in Z.zone_buffers(z).collect():
        assert r["buffer_wkt"].startswith("POLYGON ((") and "), (" not in r["buffer_wkt"]


def test_simplify_keeps_shape_and_drops_vertices(spark, sf001):
    z = Z.zone_simplified(Z.repaired_zones(Z._zones(spark, sf001)))
    rows = z.select("geom_wkt", "geom_simplifiee_wkt", G.vertex_count(F.col("repaired")).alias("n0"),
                    G.vertex_count(G.parse_wkt(F.col("geom_simplifiee_wkt"))).alias("n1")).collect()
    assert all(r["n1"] is not None and r["n1"] <= r["n0"] for r in rows)
    assert sum(r["n1"] < r["n0"] for r in rows) > 0
    simp = spark.createDataFrame([(i, r["geom_simplifiee_wkt"]) for i, r in enumerate(rows)], "k int, w string")
    flagged = T.validity(simp.select("k", G.parse_wkt(F.col("w")).alias("g")), "k", "g")
    assert flagged.where(~F.col("is_valid")).count() == 0


def test_wkt_export_keeps_valid_vertices(spark, sf001):
    z = Z.export_wkt(Z.repaired_zones(Z._zones(spark, sf001)))
    rows = z.where("is_valid").select("geom", "n_vertices").collect()
    assert all(r["n_vertices"] == sum(len(ring) for poly in r["geom"] for ring in poly) for r in rows)


def test_crossing_outline_is_measured_in_metres(spark):
    corners = [(2.0, 48.0), (2.1, 48.1), (2.1, 48.0), (2.0, 48.1)]
    text = ", ".join(f"{x} {y}" for x, y in [*corners, corners[0]])
    got = Z.zone_measures(Z.repaired_zones(Z.accepted_zones(zones_of(spark, [("bow", f"POLYGON (({text}))")])))).first()
    df = spark.createDataFrame(corners, "x double, y double").select(lambert93(F.col("x"), F.col("y")).alias("p"))
    a, b, c, d = (np.array([r["p"]["x"], r["p"]["y"]]) for r in df.collect())
    cross = lambda u, v: u[0] * v[1] - u[1] * v[0]
    m = a + (b - a) * cross(c - a, d - c) / cross(b - a, d - c)
    area = sum(abs(cross(q - p, r - p)) / 2 for p, q, r in ((a, m, d), (m, b, c)))
    around = sum(np.hypot(*(p - q)) for p, q in ((a, b), (b, c), (c, d), (d, a)))
    assert got["aire_m2"] == pytest.approx(area, abs=0.0101) and got["perimetre_m"] == pytest.approx(around, abs=0.0101)


def test_repair_of_a_cut_interior_is_valid(spark):
    wkt = next(w for k, w, _ in VALIDITY if k == "holes_cut_the_interior")
    z = Z.repaired_zones(Z.accepted_zones(zones_of(spark, [("cut", wkt)])))
    assert not z.first()["is_valid"] and len(z.first()["repaired"]) == 2
    assert T.validity(z.select("zid", F.col("repaired").alias("g")), "zid", "g").first()["is_valid"]


def _points(ring):
    return [{"x": float(x), "y": float(y)} for x, y in ring]


def test_only_outlines_to_compare_are_written(spark, monkeypatch):
    """Most zones are simple outlines, which the check of validity leaves where they are."""
    written = []

    def noted(df, name="stage"):
        written.append((name, df.count()))
        return df.localCheckpoint()

    monkeypatch.setattr("stockyard.session.cut_lineage", noted)
    wkts = {1: rect(0, 0, 1, 1), 2: rect(2, 2, 3, 3), 3: "POLYGON ((0 0, 1 1, 1 0, 0 1, 0 0))"}
    df = spark.createDataFrame(list(wkts.items()), "k int, w string").select("k", G.parse_wkt("w").alias("g"))
    assert {r["k"]: r["is_valid"] for r in T.validity(df, "k", "g").collect()} == {1: True, 2: True, 3: False}
    assert dict(written)["outlines"] == 1
