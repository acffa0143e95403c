"""Segment-level topology of polygon geometries as Spark joins.

Geometries are exploded to one row per edge.  Candidate edge pairs of a
geometry are found with an equi-join on (geometry id, grid cell): each edge is
listed in the cells its bounding box covers, on a per-geometry grid sized so a
cell holds a few dozen edges.  Long rings therefore cost about linear work
instead of all pairs, and a pair found in several cells is kept only in the
cell holding the lower-left corner of the two boxes' overlap, so no
de-duplication shuffle is needed.

On top of the pair join sit:

* ``validity``: simple-feature validity of each geometry;
* ``overlay``: splits edges at every intersection, classifies each piece by a
  membership rule evaluated just left and right of it, and keeps the pieces
  that separate inside from outside, oriented with the inside on their left.

Point membership uses crossing counts of a horizontal ray (half-open rule),
computed by a join of test points with the edges of the same geometry.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.geometry import bounds, vertex_count
from stockyard.operators.planar import drop_repeated_vertices, winds_once

MAX_GRID = 1024


def grid_size(n_edges) -> Column:
    """Cells per side of a geometry's grid: about sqrt(2n).

    Boundaries are curves, so a grid of sqrt(2n) cells per side leaves a few
    edges in each occupied cell whether the edges follow one long ring or
    fill the area with many small ones.
    """
    return F.least(F.lit(MAX_GRID), F.greatest(F.lit(1), F.ceil(F.sqrt(F.lit(2.0) * n_edges)))).cast("int")


def edge_table(df: DataFrame, id_col: str, geom_col: str) -> DataFrame:
    """One row per edge: id, part, ring, n (edges in ring), i, ax, ay, bx, by, and grid columns."""
    g = drop_repeated_vertices(F.col(geom_col))
    b = bounds(F.col(geom_col))
    base = df.select(
        F.col(id_col).alias("zid"),
        g.alias("g"),
        b.alias("bb"),
        vertex_count(F.col(geom_col)).alias("nv"),
    )
    grid = grid_size(F.col("nv"))
    base = base.select(
        "zid",
        "g",
        grid.alias("gn"),
        F.col("bb.minx").alias("gx"),
        F.col("bb.miny").alias("gy"),
        F.greatest((F.col("bb.maxx") - F.col("bb.minx")) / grid, F.lit(1e-12)).alias("gw"),
        F.greatest((F.col("bb.maxy") - F.col("bb.miny")) / grid, F.lit(1e-12)).alias("gh"),
    )
    parts = base.select("zid", "gn", "gx", "gy", "gw", "gh", F.posexplode("g").alias("part", "poly"))
    rings = parts.select("zid", "gn", "gx", "gy", "gw", "gh", "part", F.posexplode("poly").alias("ring", "r"))
    n = F.size("r") - 1
    edges = rings.select(
        "zid", "gn", "gx", "gy", "gw", "gh", "part", "ring", n.alias("n"),
        F.posexplode(F.arrays_zip(F.slice("r", 1, n).alias("a"), F.slice("r", 2, n).alias("b"))).alias("i", "e"),
    )
    return edges.select(
        "zid", "gn", "gx", "gy", "gw", "gh", "part", "ring", "n", "i",
        F.col("e.a.x").alias("ax"), F.col("e.a.y").alias("ay"), F.col("e.b.x").alias("bx"), F.col("e.b.y").alias("by"),
    )


def _cell(v: Column, origin: Column, size: Column, n: Column) -> Column:
    return F.least(n - 1, F.greatest(F.lit(0), F.floor((v - origin) / size).cast("int")))


def edge_pairs(edges: DataFrame) -> DataFrame:
    """Pairs of edges of the same geometry whose bounding boxes meet.

    Columns ``l_*`` and ``r_*`` for the two edges, with (part, ring, i) of the
    left edge ordered before the right one.
    """
    cells = edges.select(
        "*",
        F.explode(
            F.sequence(
                _cell(F.least("ax", "bx"), F.col("gx"), F.col("gw"), F.col("gn")),
                _cell(F.greatest("ax", "bx"), F.col("gx"), F.col("gw"), F.col("gn")),
            )
        ).alias("cx"),
    ).select(
        "*",
        F.explode(
            F.sequence(
                _cell(F.least("ay", "by"), F.col("gy"), F.col("gh"), F.col("gn")),
                _cell(F.greatest("ay", "by"), F.col("gy"), F.col("gh"), F.col("gn")),
            )
        ).alias("cy"),
    )
    cols = ["zid", "cx", "cy", "part", "ring", "n", "i", "ax", "ay", "bx", "by", "gx", "gy", "gw", "gh", "gn"]
    left = cells.select(*[F.col(c).alias(f"l_{c}") for c in cols])
    right = cells.select(*[F.col(c).alias(f"r_{c}") for c in cols if c not in ("gx", "gy", "gw", "gh", "gn")])
    j = left.join(
        right,
        (F.col("l_zid") == F.col("r_zid"))
        & (F.col("l_cx") == F.col("r_cx"))
        & (F.col("l_cy") == F.col("r_cy"))
        & (F.struct("l_part", "l_ring", "l_i") < F.struct("r_part", "r_ring", "r_i")),
    )
    lo_x = F.greatest(F.least("l_ax", "l_bx"), F.least("r_ax", "r_bx"))
    lo_y = F.greatest(F.least("l_ay", "l_by"), F.least("r_ay", "r_by"))
    hi_x = F.least(F.greatest("l_ax", "l_bx"), F.greatest("r_ax", "r_bx"))
    hi_y = F.least(F.greatest("l_ay", "l_by"), F.greatest("r_ay", "r_by"))
    owner = (_cell(lo_x, F.col("l_gx"), F.col("l_gw"), F.col("l_gn")) == F.col("l_cx")) & (
        _cell(lo_y, F.col("l_gy"), F.col("l_gh"), F.col("l_gn")) == F.col("l_cy")
    )
    return j.where((lo_x <= hi_x) & (lo_y <= hi_y) & owner)


def _orient(px, py, qx, qy, rx, ry) -> Column:
    return (qx - px) * (ry - py) - (qy - py) * (rx - px)


def _on_segment(px, py, ax, ay, bx, by) -> Column:
    return (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx)) & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by))


def classify_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``kind`` (cross, overlap, touch or NULL) and a touch point to each pair."""
    a1x, a1y, b1x, b1y = (F.col(f"l_{c}") for c in ("ax", "ay", "bx", "by"))
    a2x, a2y, b2x, b2y = (F.col(f"r_{c}") for c in ("ax", "ay", "bx", "by"))
    o1 = _orient(a1x, a1y, b1x, b1y, a2x, a2y)
    o2 = _orient(a1x, a1y, b1x, b1y, b2x, b2y)
    o3 = _orient(a2x, a2y, b2x, b2y, a1x, a1y)
    o4 = _orient(a2x, a2y, b2x, b2y, b1x, b1y)
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    collinear = (o1 == 0) & (o2 == 0)
    use_x = F.abs(b1x - a1x) >= F.abs(b1y - a1y)
    u1a = F.when(use_x, a1x).otherwise(a1y)
    u1b = F.when(use_x, b1x).otherwise(b1y)
    u2a = F.when(use_x, a2x).otherwise(a2y)
    u2b = F.when(use_x, b2x).otherwise(b2y)
    overlap_len = F.least(F.greatest(u1a, u1b), F.greatest(u2a, u2b)) - F.greatest(F.least(u1a, u1b), F.least(u2a, u2b))
    a2_on = (o1 == 0) & _on_segment(a2x, a2y, a1x, a1y, b1x, b1y)
    b2_on = (o2 == 0) & _on_segment(b2x, b2y, a1x, a1y, b1x, b1y)
    a1_on = (o3 == 0) & _on_segment(a1x, a1y, a2x, a2y, b2x, b2y)
    b1_on = (o4 == 0) & _on_segment(b1x, b1y, a2x, a2y, b2x, b2y)
    kind = (
        F.when(proper, F.lit("cross"))
        .when(collinear & (overlap_len > 0), F.lit("overlap"))
        .when(a2_on | b2_on | a1_on | b1_on, F.lit("touch"))
    )
    tx = F.when(a2_on, a2x).when(b2_on, b2x).when(a1_on, a1x).otherwise(b1x)
    ty = F.when(a2_on, a2y).when(b2_on, b2y).when(a1_on, a1y).otherwise(b1y)
    return pairs.select("*", kind.alias("kind"), tx.alias("tx"), ty.alias("ty")).where(F.col("kind").isNotNull())


def _adjacent() -> Column:
    same_ring = (F.col("l_part") == F.col("r_part")) & (F.col("l_ring") == F.col("r_ring"))
    nxt = (F.col("r_i") == F.col("l_i") + 1) | ((F.col("l_i") == 0) & (F.col("r_i") == F.col("l_n") - 1))
    return same_ring & nxt


def crossing_counts(points: DataFrame, edges: DataFrame, group_cols: list[str]) -> DataFrame:
    """Ray crossings of test points with edges of the same geometry, per (point, part, ring).

    ``points`` has zid, px, py and the columns named in ``group_cols``;
    ``edges`` comes from ``edge_table``.  A rightward ray only crosses edges
    whose y-range spans the point, so edges are listed in the rows (bands) of
    their geometry's grid they cover and each point meets the edges of its
    band only, not every edge of its geometry.  A zero count gives no row.
    """
    grid = edges.select("zid", "gy", "gh", "gn").dropDuplicates(["zid"])
    e = edges.select(
        "zid", "part", "ring", "ax", "ay", "bx", "by",
        F.explode(
            F.sequence(
                _cell(F.least("ay", "by"), F.col("gy"), F.col("gh"), F.col("gn")),
                _cell(F.greatest("ay", "by"), F.col("gy"), F.col("gh"), F.col("gn")),
            )
        ).alias("band"),
    )
    pts = points.join(grid, "zid").select(
        *points.columns, _cell(F.col("py"), F.col("gy"), F.col("gh"), F.col("gn")).alias("band")
    )
    j = pts.join(e, ["zid", "band"])
    crosses = ((F.col("ay") > F.col("py")) != (F.col("by") > F.col("py"))) & (
        F.col("px") < F.col("ax") + (F.col("py") - F.col("ay")) * (F.col("bx") - F.col("ax")) / (F.col("by") - F.col("ay"))
    )
    return j.where(crosses).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("crossings"))


def validity(df: DataFrame, id_col: str, geom_col: str) -> DataFrame:
    """``df`` with a boolean ``is_valid`` column (simple-feature rules).

    A geometry is invalid when a ring has fewer than three distinct vertices
    or zero area, when a ring crosses or touches itself (consecutive edges
    only share their common vertex), when two rings cross, overlap or touch
    at more than one point, when a hole is not inside its shell or lies
    inside another hole, when rings that touch in a closed chain cut the
    interior of a polygon, or when two polygons have overlapping interiors.

    A single ring that winds once around its middle is valid; only the edges
    of other geometries are compared.  ``id_col`` must identify rows uniquely.
    ``df`` is read more than once, but only the outlines to compare and the
    ids of invalid ones are written.
    """
    from stockyard.session import cut_lineage

    # Exploding one element keeps apart what made the geometries and the test of their rings.
    outlines = df.select(id_col, F.explode(F.array(geom_col)).alias(geom_col))
    one_ring = (F.size(geom_col) == 1) & (F.size(F.get(geom_col, F.lit(0))) == 1)
    only_ring = F.get(F.get(geom_col, F.lit(0)), F.lit(0))
    others = cut_lineage(outlines.where(~(F.coalesce(one_ring, F.lit(False)) & winds_once(only_ring))), "outlines")
    bad = cut_lineage(_invalid_ids(others, id_col, geom_col).select(F.col("zid").alias("__bad")), "invalid")
    return df.join(bad, df[id_col] == bad["__bad"], "left").select(*[df[c] for c in df.columns], F.col("__bad").isNull().alias("is_valid"))


def _invalid_ids(df: DataFrame, id_col: str, geom_col: str) -> DataFrame:
    """``zid`` of every invalid geometry, once, found by comparing edges."""
    from stockyard.operators.planar import ring_signed_areas

    from stockyard.session import cut_lineage

    edges = cut_lineage(edge_table(df, id_col, geom_col))
    pairs = cut_lineage(classify_pairs(edge_pairs(edges)))
    same_ring = (F.col("l_part") == F.col("r_part")) & (F.col("l_ring") == F.col("r_ring"))
    shared_vertex = _adjacent() & (F.col("kind") == "touch")
    bad_pair = (
        (F.col("kind").isin("cross", "overlap"))
        | (same_ring & (F.col("kind") == "touch") & ~shared_vertex)
    )
    bad_pairs = pairs.where(bad_pair).select(F.col("l_zid").alias("zid")).distinct()
    ring_touches = pairs.where(~same_ring & (F.col("l_part") == F.col("r_part")) & (F.col("kind") == "touch"))
    touches = (
        ring_touches
        .groupBy("l_zid", "l_part", "l_ring", "r_ring")
        .agg(F.count_distinct("tx", "ty").alias("n"))
        .where(F.col("n") > 1)
        .select(F.col("l_zid").alias("zid"))
        .distinct()
    )
    degenerate = df.select(
        F.col(id_col).alias("zid"),
        F.exists(ring_signed_areas(drop_repeated_vertices(F.col(geom_col))), lambda a: a == 0).alias("zero_area"),
        F.exists(
            F.flatten(drop_repeated_vertices(F.col(geom_col))), lambda r: F.size(r) < 4
        ).alias("too_few"),
    ).where(F.col("zero_area") | F.col("too_few")).select("zid")
    nesting = _nesting_violations(edges)
    return bad_pairs.unionByName(touches).unionByName(degenerate).unionByName(nesting).unionByName(_cut_interiors(ring_touches)).distinct()


def _closed_chain(touches: pd.DataFrame) -> pd.DataFrame:
    """The polygon's id if its rings and their touch points form a cycle, else no row."""
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    closed = False
    for ring, x, y in zip(touches["ring"], touches["tx"], touches["ty"]):
        a, b = find(ring), find((x, y))
        closed |= a == b
        parent[a] = b
    return touches[["zid"]].head(int(closed))


def _cut_interiors(ring_touches: DataFrame) -> DataFrame:
    """Geometries with a polygon whose rings touch in a closed chain, so that its interior falls apart.

    A chain needs three touch points, which few polygons have; the touches of
    one polygon are followed in one group.
    """
    polygon = ["l_zid", "l_part"]
    several = ring_touches.groupBy(*polygon).agg(F.count_distinct("tx", "ty").alias("n")).where("n >= 3").select(*polygon)
    meets = ring_touches.join(several, polygon).select(
        F.col("l_zid").alias("zid"), F.col("l_part").alias("part"), F.explode(F.array("l_ring", "r_ring")).alias("ring"), "tx", "ty"
    ).distinct()
    return meets.groupBy("zid", "part").applyInPandas(_closed_chain, f"zid {meets.schema['zid'].dataType.simpleString()}")


def _nesting_violations(edges: DataFrame) -> DataFrame:
    """Geometries whose holes or polygons are wrongly nested.

    Each ring gets a test point (the midpoint of its first edge) for rings of
    geometries with more than one ring.  A hole must be inside its shell and
    outside its sibling holes; a polygon's shell must be outside the region
    of every other polygon.
    """
    multi = edges.groupBy("zid").agg(F.count_distinct("part", "ring").alias("nr")).where(F.col("nr") > 1).select("zid")
    e = edges.join(multi, "zid", "left_semi")
    pts = e.where(F.col("i") == 0).select(
        "zid",
        F.col("part").alias("pp"),
        F.col("ring").alias("pr"),
        ((F.col("ax") + F.col("bx")) / 2).alias("px"),
        ((F.col("ay") + F.col("by")) / 2).alias("py"),
    )
    counts = crossing_counts(pts, e, ["zid", "pp", "pr", "part", "ring"])
    odd = counts.where(F.col("crossings") % 2 == 1)
    hole_outside_shell = (
        pts.where(F.col("pr") > 0)
        .join(
            odd.where((F.col("part") == F.col("pp")) & (F.col("ring") == 0)).select("zid", "pp", "pr"),
            ["zid", "pp", "pr"],
            "left_anti",
        )
        .select("zid")
    )
    hole_in_hole = odd.where((F.col("pr") > 0) & (F.col("part") == F.col("pp")) & (F.col("ring") > 0) & (F.col("ring") != F.col("pr"))).select("zid")
    part_parity = (
        odd.where((F.col("pr") == 0) & (F.col("part") != F.col("pp")))
        .groupBy("zid", "pp", "part")
        .agg(F.count(F.lit(1)).alias("k"))
        .where(F.col("k") % 2 == 1)
        .select("zid")
    )
    return hole_outside_shell.unionByName(hole_in_hole).unionByName(part_parity)


def _t_on(px, py, ax, ay, bx, by) -> Column:
    dx, dy = bx - ax, by - ay
    return ((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy)


def split_points(pairs: DataFrame) -> DataFrame:
    """Points where each edge must be split: (zid, part, ring, i, t, x, y), 0 < t < 1.

    A crossing gives one point computed once and used for both edges, so the
    pieces of the two edges meet exactly.  Touches and collinear overlaps
    split an edge at the other edge's endpoints lying on it.
    """
    a1x, a1y, b1x, b1y = (F.col(f"l_{c}") for c in ("ax", "ay", "bx", "by"))
    a2x, a2y, b2x, b2y = (F.col(f"r_{c}") for c in ("ax", "ay", "bx", "by"))
    d1x, d1y, d2x, d2y = b1x - a1x, b1y - a1y, b2x - a2x, b2y - a2y
    den = d1x * d2y - d1y * d2x
    t = ((a2x - a1x) * d2y - (a2y - a1y) * d2x) / den
    u = ((a2x - a1x) * d1y - (a2y - a1y) * d1x) / den
    px, py = a1x + t * d1x, a1y + t * d1y

    def pt(side, tt, x, y, cond):
        return F.when(
            cond,
            F.struct(F.col(f"{side}_part").alias("part"), F.col(f"{side}_ring").alias("ring"), F.col(f"{side}_i").alias("i"),
                     tt.alias("t"), x.alias("x"), y.alias("y")),
        )

    on = lambda px_, py_, ax, ay, bx, by: (_orient(ax, ay, bx, by, px_, py_) == 0) & _on_segment(px_, py_, ax, ay, bx, by)
    cross = F.col("kind") == "cross"
    candidates = F.array(
        pt("l", t, px, py, cross),
        pt("r", u, px, py, cross),
        pt("l", _t_on(a2x, a2y, a1x, a1y, b1x, b1y), a2x, a2y, ~cross & on(a2x, a2y, a1x, a1y, b1x, b1y)),
        pt("l", _t_on(b2x, b2y, a1x, a1y, b1x, b1y), b2x, b2y, ~cross & on(b2x, b2y, a1x, a1y, b1x, b1y)),
        pt("r", _t_on(a1x, a1y, a2x, a2y, b2x, b2y), a1x, a1y, ~cross & on(a1x, a1y, a2x, a2y, b2x, b2y)),
        pt("r", _t_on(b1x, b1y, a2x, a2y, b2x, b2y), b1x, b1y, ~cross & on(b1x, b1y, a2x, a2y, b2x, b2y)),
    )
    exploded = pairs.select(F.col("l_zid").alias("zid"), F.explode(candidates).alias("p")).where(F.col("p").isNotNull())
    return exploded.select("zid", "p.*").where((F.col("t") > 0) & (F.col("t") < 1))


def split_edges(edges: DataFrame, points: DataFrame) -> DataFrame:
    """Edges cut at their split points: (zid, part, ring, i, k, ax, ay, bx, by)."""
    grouped = points.groupBy("zid", "part", "ring", "i").agg(
        F.collect_list(F.struct("t", "x", "y")).alias("cuts")
    )
    e = edges.join(grouped, ["zid", "part", "ring", "i"], "left")
    start = F.struct(F.lit(0.0).alias("t"), F.col("ax").alias("x"), F.col("ay").alias("y"))
    end = F.struct(F.lit(1.0).alias("t"), F.col("bx").alias("x"), F.col("by").alias("y"))
    ordered = F.array_sort(F.concat(F.array(start), F.coalesce(F.col("cuts"), F.array().cast("array<struct<t:double,x:double,y:double>>")), F.array(end)))
    pts = F.array_distinct(F.transform(ordered, lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))))
    n = F.size(pts) - 1
    pieces = e.select(
        "zid", "part", "ring", "i",
        F.posexplode(F.arrays_zip(F.slice(pts, 1, n).alias("a"), F.slice(pts, 2, n).alias("b"))).alias("k", "s"),
    )
    return pieces.select(
        "zid", "part", "ring", "i", "k",
        F.col("s.a.x").alias("ax"), F.col("s.a.y").alias("ay"), F.col("s.b.x").alias("bx"), F.col("s.b.y").alias("by"),
    )


def side_points(pieces: DataFrame, rel_eps: float = 1e-6) -> DataFrame:
    """Two test points per piece, just left (side 1) and right (side 0) of its midpoint."""
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    length = F.hypot(dx, dy)
    eps = length * F.lit(rel_eps)
    mx, my = (F.col("ax") + F.col("bx")) / 2, (F.col("ay") + F.col("by")) / 2
    nx, ny = -dy / length, dx / length
    pid = F.struct("part", "ring", "i", "k")
    return pieces.select(
        "zid",
        F.explode(
            F.array(
                F.struct(pid.alias("pid"), F.lit(1).alias("side"), (mx + nx * eps).alias("px"), (my + ny * eps).alias("py")),
                F.struct(pid.alias("pid"), F.lit(0).alias("side"), (mx - nx * eps).alias("px"), (my - ny * eps).alias("py")),
            )
        ).alias("p"),
    ).select("zid", "p.*")


def even_odd_boundary(edges: DataFrame) -> DataFrame:
    """Boundary of the union over polygons of points inside an odd number of their rings.

    Returns pieces (zid, ax, ay, bx, by) oriented with the region on their
    left; pieces with the same membership on both sides are dropped, so
    coincident or collapsed edges vanish.
    """
    from stockyard.session import cut_lineage

    edges = cut_lineage(edges)
    pieces = cut_lineage(split_edges(edges, split_points(classify_pairs(edge_pairs(edges)))))
    tests = side_points(pieces)
    counts = crossing_counts(tests, edges, ["zid", "pid", "side", "part"])
    inside = (
        counts.where(F.col("crossings") % 2 == 1)
        .select("zid", "pid", "side")
        .distinct()
        .groupBy("zid", "pid")
        .agg(F.max(F.col("side") == 1).alias("left_in"), F.max(F.col("side") == 0).alias("right_in"))
    )
    p = pieces.select("zid", F.struct("part", "ring", "i", "k").alias("pid"), "ax", "ay", "bx", "by")
    j = p.join(inside, ["zid", "pid"], "left").fillna(False, ["left_in", "right_in"])
    b = j.where(F.col("left_in") != F.col("right_in"))
    keep = F.col("left_in")
    out = b.select(
        "zid",
        F.when(keep, F.col("ax")).otherwise(F.col("bx")).alias("ax"),
        F.when(keep, F.col("ay")).otherwise(F.col("by")).alias("ay"),
        F.when(keep, F.col("bx")).otherwise(F.col("ax")).alias("bx"),
        F.when(keep, F.col("by")).otherwise(F.col("ay")).alias("by"),
    )
    return out.dropDuplicates(["zid", "ax", "ay", "bx", "by"])
