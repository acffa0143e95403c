"""Polygon geometries of an Arrow batch as flat arrays of coordinates.

Python steps work on all vertices of a batch at once, so no vertex becomes a
Python object.  ``Flat`` holds the coordinates and, for each level, where its
lists begin and end in the level below.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from stockyard.functions.columns import col_of
from stockyard.functions.geometry import GEOMETRY
from stockyard.functions.projection import lambert93_degrees


class Flat(NamedTuple):
    """``shapes`` bounds the polygons of each geometry, ``polygons`` their rings, ``rings`` their vertices."""

    x: np.ndarray
    y: np.ndarray
    shapes: np.ndarray
    polygons: np.ndarray
    rings: np.ndarray


def bounds_of(counts: np.ndarray) -> np.ndarray:
    """Where lists of these lengths begin and end when they follow each other."""
    return np.append(0, np.cumsum(counts))


def places(counts: np.ndarray) -> np.ndarray:
    """The place of every element in its own list, for lists of these lengths."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def flatten(geoms: pa.Array) -> Flat:
    """The vertices of a batch of geometries; a null geometry has no polygon."""
    bounds = []
    for _ in range(3):
        bounds.append(bounds_of(pc.fill_null(pc.list_value_length(geoms), 0).to_numpy(zero_copy_only=False).astype(np.int64)))
        geoms = pc.list_flatten(geoms)
    return Flat(*(geoms.field(axis).to_numpy(zero_copy_only=False) for axis in "xy"), *bounds)


def nested(values: pa.Array, *bounds: np.ndarray) -> pa.Array:
    """``values`` in lists with these bounds, innermost first."""
    for ends in bounds:
        values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
    return values


def vertices(x: np.ndarray, y: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(x, pa.float64()), pa.array(y, pa.float64())], ["x", "y"])


def map_flat(geom, fn: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> Column:
    """Apply ``fn(x, y)`` to all vertices of a batch, keeping structure and order."""

    def moved(geoms: pa.Array) -> pa.Array:
        f = flatten(geoms)
        inner = nested(vertices(*fn(f.x, f.y)), f.rings, f.polygons)
        return pa.ListArray.from_arrays(pa.array(f.shapes, pa.int32()), inner, mask=geoms.is_null())

    return F.arrow_udf(moved, GEOMETRY)(col_of(geom))


def ring_areas(x: np.ndarray, y: np.ndarray, rings: np.ndarray) -> np.ndarray:
    """Signed area of each closed ring, summed relative to its first vertex."""
    counts = np.diff(rings)
    if not len(x):
        return np.zeros(len(counts))
    first = np.repeat(rings[:-1], counts)
    x, y = x - x[first], y - y[first]
    # The step from one ring to the next adds nothing, since each begins at zero.
    total = np.append(0.0, x[:-1] * y[1:] - x[1:] * y[:-1])
    filled = counts > 0
    areas = np.zeros(len(counts))
    areas[filled] = np.add.reduceat(total, rings[:-1][filled]) / 2
    return areas


def area_of(geom) -> Column:
    """Area of valid polygonal geometries: shells less their holes."""

    def area(geoms: pa.Array) -> pa.Array:
        f = flatten(geoms)
        sizes = np.abs(ring_areas(f.x, f.y, f.rings))
        sizes[places(np.diff(f.polygons)) > 0] *= -1
        first, last = f.polygons[f.shapes[:-1]], f.polygons[f.shapes[1:]]
        return pa.array([sizes[i:j].sum() for i, j in zip(first.tolist(), last.tolist())], pa.float64())

    return F.arrow_udf(area, DoubleType())(col_of(geom))


def _number_texts(values: np.ndarray, decimals: int) -> pa.Array:
    texts = pc.cast(pc.cast(pa.array(values), pa.decimal128(38, decimals)), pa.string())
    # Decimals close to zero are written with an exponent.
    small = np.abs(values) < 1e-5
    if small.any():
        plain = [f"{round(v, decimals) + 0.0:.{decimals}f}" for v in values[small].tolist()]
        texts = pc.replace_with_mask(texts, pa.array(small), pa.array(plain, pa.string()))
    return pc.utf8_rtrim(pc.utf8_rtrim(texts, "0"), ".")


def drawn_wkt(geom, decimals: int, degrees: bool = False) -> Column:
    """WKT of computed outlines, with at most ``decimals`` decimals; one polygon makes a POLYGON.

    With ``degrees``, vertices in Lambert-93 are taken back to longitude and latitude.
    """

    def text(geoms: pa.Array) -> pa.Array:
        f = flatten(geoms)
        x, y = lambert93_degrees(f.x, f.y) if degrees else (f.x, f.y)
        inner = pc.binary_join_element_wise(_number_texts(x, decimals), _number_texts(y, decimals), " ")
        for ends in (f.rings, f.polygons, f.shapes):
            inner = pc.binary_join_element_wise("(", pc.binary_join(nested(inner, ends), ", "), ")", "")
        parts = np.diff(f.shapes)
        one = pc.binary_join_element_wise("POLYGON ", pc.utf8_slice_codeunits(inner, 1, -1), "")
        many = pc.binary_join_element_wise("MULTIPOLYGON ", inner, "")
        found = pc.if_else(pa.array(parts > 1), many, pc.if_else(pa.array(parts == 1), one, "POLYGON EMPTY"))
        return pc.if_else(geoms.is_null(), pa.scalar(None, pa.string()), found)

    return F.arrow_udf(text, StringType())(col_of(geom))
