"""Planar measures of polygon geometries, as higher-order array expressions.

Each ring is shifted to its first vertex before the shoelace sums: projected
northings near 6.8 million would otherwise cost most of a double's precision.
Shells count positively and holes negatively, whatever the ring orientation,
so the measures are those of the region of a valid geometry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from stockyard.functions.columns import col_of


def ring_moments(ring: Column) -> Column:
    """struct(a2, mx, my, length, x0, y0) of a closed ring.

    ``a2`` is twice the signed area, ``mx``/``my`` six times the signed first
    moments relative to the first vertex (``x0``, ``y0``), ``length`` the
    perimeter.  One ``aggregate`` pass over the edges.
    """
    n = F.size(ring)
    x0 = F.element_at(ring, 1)["x"]
    y0 = F.element_at(ring, 1)["y"]
    edges = F.arrays_zip(F.slice(ring, 1, n - 1).alias("a"), F.slice(ring, 2, n - 1).alias("b"))
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"), F.lit(0.0).alias("length"))

    def add(acc, e):
        ax, ay = e["a"]["x"] - x0, e["a"]["y"] - y0
        bx, by = e["b"]["x"] - x0, e["b"]["y"] - y0
        cross = ax * by - bx * ay
        return F.struct(
            (acc["a2"] + cross).alias("a2"),
            (acc["mx"] + (ax + bx) * cross).alias("mx"),
            (acc["my"] + (ay + by) * cross).alias("my"),
            (acc["length"] + F.hypot(bx - ax, by - ay)).alias("length"),
        )

    def finish(acc):
        return F.struct(
            acc["a2"].alias("a2"), acc["mx"].alias("mx"), acc["my"].alias("my"), acc["length"].alias("length"),
            x0.alias("x0"), y0.alias("y0"),
        )

    return F.aggregate(edges, zero, add, finish)


def orient_rings(geom) -> Column:
    """Shells counter-clockwise, holes clockwise, so the region is left of every edge."""

    def ring_fn(r, k):
        a2 = F.transform(F.array(ring_moments(r)), lambda m: m["a2"])[0]
        return F.when((k == 0) == (a2 > 0), r).otherwise(F.reverse(r))

    return F.transform(geom, lambda poly: F.transform(poly, ring_fn))


def measures(geom) -> Column:
    """struct(area, perimeter, cx, cy) of a valid polygonal geometry.

    Area and centroid are those of the region (holes subtract); the
    perimeter sums every ring.  Ring moments are computed once per ring into
    an array and combined in a second pass, so no sub-expression is
    evaluated twice.
    """
    moments = F.transform(col_of(geom), lambda poly: F.transform(poly, ring_moments))

    def ring_terms(m, idx):
        sign = F.when(idx == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        area = sign * F.abs(m["a2"]) / 2
        cx = F.when(m["a2"] != 0, m["mx"] / (3 * m["a2"])).otherwise(F.lit(0.0)) + m["x0"]
        cy = F.when(m["a2"] != 0, m["my"] / (3 * m["a2"])).otherwise(F.lit(0.0)) + m["y0"]
        return F.struct(area.alias("area"), (area * cx).alias("sx"), (area * cy).alias("sy"), m["length"].alias("length"))

    terms = F.flatten(F.transform(moments, lambda poly: F.transform(poly, ring_terms)))
    zero = F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"), F.lit(0.0).alias("length"))
    return F.aggregate(
        terms,
        zero,
        lambda acc, t: F.struct(
            (acc["area"] + t["area"]).alias("area"),
            (acc["sx"] + t["sx"]).alias("sx"),
            (acc["sy"] + t["sy"]).alias("sy"),
            (acc["length"] + t["length"]).alias("length"),
        ),
        lambda acc: F.struct(
            acc["area"].alias("area"),
            acc["length"].alias("perimeter"),
            F.try_divide(acc["sx"], acc["area"]).alias("cx"),
            F.try_divide(acc["sy"], acc["area"]).alias("cy"),
        ),
    )


def ring_signed_areas(geom) -> Column:
    """Signed area of every ring, in order (polygons flattened)."""
    return F.flatten(F.transform(col_of(geom), lambda poly: F.transform(poly, lambda r: F.transform(F.array(ring_moments(r)), lambda m: m["a2"] / 2)[0])))


def drop_repeated_vertices(geom) -> Column:
    """Remove consecutive repeated vertices from every ring (the ring stays closed)."""

    def ring_fn(ring):
        return F.filter(
            ring,
            lambda v, i: (i == 0)
            | (v["x"] != F.element_at(ring, i)["x"])
            | (v["y"] != F.element_at(ring, i)["y"]),
        )

    return F.transform(col_of(geom), lambda poly: F.transform(poly, ring_fn))


def rings_wind_once(rings: pa.Array) -> pa.Array:
    """``winds_once`` for a batch of rings, whose vertices are one flat array of numbers."""
    size = pc.fill_null(pc.list_value_length(rings), 0).to_numpy(zero_copy_only=False)
    found = np.zeros(len(rings), dtype=bool)
    wide = size >= 4
    if wide.any():
        kept = pc.list_flatten(rings.filter(pa.array(wide)))
        x, y = (kept.field(axis).to_numpy(zero_copy_only=False) for axis in "xy")
        n = size[wide]
        new = np.append(True, (x[1:] != x[:-1]) | (y[1:] != y[:-1]))
        new[np.cumsum(n) - n] = True
        n = np.add.reduceat(new.astype(np.int64), np.cumsum(n) - n)
        x, y, first = x[new], y[new], np.cumsum(n) - n
        ends = lambda v: (np.minimum.reduceat(v, first), np.maximum.reduceat(v, first))
        with np.errstate(all="ignore"):  # coordinates without a finite middle fail the test
            (x0, x1), (y0, y1) = ends(x), ends(y)
            mx, my, reach = (x0 + x1) / 2, (y0 + y1) / 2, x1 - x0 + y1 - y0
            # Far more than rounding can add to the products below.
            least = 1e-15 * reach * (reach + np.abs(mx) + np.abs(my))
            x, y = x - np.repeat(mx, n), y - np.repeat(my, n)
            # The last vertex of a ring has no edge; the first edge stands in for it.
            side, rising = np.zeros_like(x), np.zeros(len(x), dtype=np.int64)
            side[:-1] = x[:-1] * y[1:] - x[1:] * y[:-1]
            rising[:-1] = (y[:-1] <= 0) & (y[1:] > 0)
            last = first + n - 1
            side[last], rising[last] = side[first], 0
            low, high = ends(side)
            one_way = (np.maximum(low, -high) > least) & (np.maximum(high, -low) < np.inf)
            found[wide] = (n >= 4) & one_way & (np.add.reduceat(rising, first) == 1)
    return pa.array(found)


def winds_once(ring) -> Column:
    """Whether a closed ring goes once around the middle of its box, always to the same side.

    Such a ring cannot meet itself.  One pass over the vertices shows it, where
    comparing edges takes a join; a ring that is not of this kind may be simple too.
    Repeated vertices count once.  ``ring`` must be a column that no lambda function
    makes in the same selection, which Spark can't pass to Python.
    """
    return F.arrow_udf(rings_wind_once, BooleanType())(col_of(ring))
