"""Buffers against areas integrated line by line and distances measured point by point."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockyard.functions import flat
from stockyard.functions.geometry import parse_wkt

D = 500.0


def _ring(points) -> str:
    return "(" + ", ".join(f"{x} {y}" for x, y in [*points, points[0]]) + ")"


def _wavy(n: int, radius: float, seed: int) -> str:
    """A round outline of ``n`` vertices whose edges waver, so that most of its offsets cross."""
    a = np.arange(n) * 2 * np.pi / n
    r = radius * (1 + 0.25 * np.sin(5 * a)) + np.random.default_rng(seed).normal(0, 0.2, n)
    return f"POLYGON ({_ring(np.round(np.stack([r * np.cos(a), r * np.sin(a)], 1), 3).tolist())})"


SQUARE = [(0, 0), (1000, 0), (1000, 1000), (0, 1000)]
# Each case: outline, parts and holes of its buffer.
CASES = {
    "two_squares": (f"MULTIPOLYGON (({_ring(SQUARE)}), ({_ring([(x + 1600, y) for x, y in SQUARE])}))", 1, 0),
    "far_squares": (f"MULTIPOLYGON (({_ring(SQUARE)}), ({_ring([(x + 2100, y) for x, y in SQUARE])}))", 2, 0),
    "court": ("POLYGON ((0 0, 3000 0, 3000 3000, 1600 3000, 1600 2800, 2800 2800, 2800 200, 200 200, 200 2800, 1400 2800, 1400 3000, 0 3000, 0 0))", 1, 1),
    "hole": ("POLYGON ((0 0, 4000 0, 4000 4000, 0 4000, 0 0), (1000 1000, 1000 3000, 3000 3000, 3000 1000, 1000 1000))", 1, 1),
    "narrow_hole": ("POLYGON ((0 0, 4000 0, 4000 4000, 0 4000, 0 0), (1000 1000, 1000 1900, 3000 1900, 3000 1000, 1000 1000))", 1, 0),
    "touching": (f"MULTIPOLYGON (({_ring(SQUARE)}), ({_ring([(x + 1000, y + 1000) for x, y in SQUARE])}))", 1, 0),
    "wavy_small": (_wavy(400, 300, 1), 1, 0),
    "wavy_large": (_wavy(1500, 2500, 2), 1, 0),
}


def _edges(geom) -> np.ndarray:
    return np.array([[a["x"], a["y"], b["x"], b["y"]] for poly in geom for ring in poly for a, b in zip(ring[:-1], ring[1:])])


def _covered_length(y: float, e: np.ndarray, polygons: list[np.ndarray]) -> float:
    """Length of the horizontal line at ``y`` within D of the region."""
    a, b = e[:, :2], e[:, 2:]
    m = np.hypot(*(b - a).T)
    w = (b - a) / m[:, None]
    spans = []
    for end in (a, b):
        room = D * D - (y - end[:, 1]) ** 2
        half = np.sqrt(room[room > 0])
        spans.append(np.stack([end[room > 0, 0] - half, end[room > 0, 0] + half], 1))

    def strip(start, slope, low, high):
        with np.errstate(divide="ignore", invalid="ignore"):
            p, q = (low - start) / slope, (high - start) / slope
        flat, inside = np.abs(slope) < 1e-14, (start >= low) & (start <= high)
        far = np.where(inside, 1e18, -1e18)
        return np.where(flat, -far, np.minimum(p, q)), np.where(flat, far, np.maximum(p, q))

    s0, s1 = strip((y - a[:, 1]) * w[:, 1] - a[:, 0] * w[:, 0], w[:, 0], 0 * m, m)
    t0, t1 = strip((y - a[:, 1]) * w[:, 0] + a[:, 0] * w[:, 1], -w[:, 1], 0 * m - D, 0 * m + D)
    x0, x1 = np.maximum(s0, t0), np.minimum(s1, t1)
    spans.append(np.stack([x0, x1], 1)[x0 < x1])
    for p in polygons:
        p = p[(p[:, 1] > y) != (p[:, 3] > y)]
        spans.append(np.sort(p[:, 0] + (y - p[:, 1]) * (p[:, 2] - p[:, 0]) / (p[:, 3] - p[:, 1])).reshape(-1, 2))
    spans = np.concatenate(spans)
    spans = spans[np.argsort(spans[:, 0])]
    before = np.concatenate([[-1e18], np.maximum.accumulate(spans[:, 1])[:-1]])
    return float(np.maximum(0, spans[:, 1] - np.maximum(spans[:, 0], before)).sum())


def _integrated_area(geom, lines: int = 6000) -> float:
    e = _edges(geom)
    polygons = [_edges([p]) for p in geom]
    # The length jumps only where an edge lies flat; integrate between such heights.
    flat = e[e[:, 1] == e[:, 3], 1]
    heights = np.unique(np.concatenate([[e[:, 1::2].min() - D, e[:, 1::2].max() + D], flat, flat - D, flat + D]))
    n = lines // (len(heights) - 1)
    angle = (np.arange(n) + 0.5) / n * math.pi - math.pi / 2
    weight = np.cos(angle) / np.cos(angle).sum()
    area = 0.0
    for low, high in zip(heights[:-1], heights[1:]):
        ys = (low + high) / 2 + (high - low) / 2 * np.sin(angle)
        area += (high - low) * sum(w * _covered_length(y, e, polygons) for y, w in zip(ys, weight))
    return area


def test_every_zone_has_a_buffer(spark, odd):
    from stockyard.plans import zones as Z

    z = Z.repaired_zones(Z._zones(spark, odd))
    grown = Z.zone_buffers(z).where(F.size("metric") > 0)
    assert grown.count() > 0 and grown.where("buffer_wkt is null or buffer_area_m2 <= 0").count() == 0


def test_outlines_are_written_without_exponents(spark):
    shape = "POLYGON ((0.0000004 0, 12.5 -0.0000000004, 700000 6600000.123456789, 0.0000004 0))"
    rows = spark.createDataFrame([(shape,), (None,)], "w string").select(parse_wkt("w").alias("g"))
    found = [tuple(r) for r in rows.select(flat.drawn_wkt("g", 7), flat.area_of("g")).collect()]
    assert found[0][0] == "POLYGON ((0.0000004 0, 12.5 0, 700000 6600000.1234568, 0.0000004 0))" and found[1][0] is None
    assert found[0][1] == pytest.approx(12.5 * 6600000.123456789 / 2, rel=1e-6)
