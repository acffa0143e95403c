"""Link oriented boundary pieces of one geometry into rings and polygons.

This is the only per-geometry Python step of the overlay: after Spark has
split, classified and oriented the boundary pieces (region on the left),
each geometry's pieces are grouped and walked into closed rings.  The work
per group is linear in the number of pieces of that one geometry.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

OUTPUT_SCHEMA = "zid string, wkt string"


def _ring_area(r: np.ndarray) -> float:
    x, y = r[:, 0] - r[0, 0], r[:, 1] - r[0, 1]
    return 0.5 * float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


def _inside(pt, ring: np.ndarray) -> bool:
    x, y = pt
    ax, ay, bx, by = ring[:-1, 0], ring[:-1, 1], ring[1:, 0], ring[1:, 1]
    straddle = (ay > y) != (by > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        xs = ax + (y - ay) * (bx - ax) / (by - ay)
    return bool(np.count_nonzero(straddle & (x < xs)) % 2)


def prune_dangling(pieces: list[tuple[float, float, float, float]]) -> list[tuple[float, float, float, float]]:
    """Drop pieces that cannot lie on a closed ring (a free start or end), repeatedly.

    Classification keeps a few sub-millimetre tails whose distance to the
    region is within floating-point tolerance of the limit; a closed outline
    has as many pieces leaving each point as arriving, so such tails are the
    pieces left with a free end.
    """
    alive = [p for p in pieces if (p[0], p[1]) != (p[2], p[3])]
    while True:
        starts, ends = {}, {}
        for ax, ay, bx, by in alive:
            starts[(ax, ay)] = starts.get((ax, ay), 0) + 1
            ends[(bx, by)] = ends.get((bx, by), 0) + 1
        keep = [p for p in alive if (p[2], p[3]) in starts and (p[0], p[1]) in ends]
        if len(keep) == len(alive):
            return keep
        alive = keep


def link_rings(pieces: list[tuple[float, float, float, float]]) -> list[np.ndarray]:
    """Closed rings from directed pieces; at a junction take the leftmost turn.

    Taking the leftmost turn keeps each face's boundary tight, so lobes that
    meet at a single point become separate rings, as valid polygons require.
    """
    pieces = prune_dangling(pieces)
    out_edges: dict = {}
    for idx, (ax, ay, bx, by) in enumerate(pieces):
        out_edges.setdefault((ax, ay), []).append(idx)
    used = [False] * len(pieces)
    rings = []
    for start in range(len(pieces)):
        if used[start]:
            continue
        ring = [pieces[start][:2]]
        cur = start
        while True:
            used[cur] = True
            ax, ay, bx, by = pieces[cur]
            ring.append((bx, by))
            if (bx, by) == ring[0]:
                break
            options = [j for j in out_edges.get((bx, by), []) if not used[j]]
            if not options:
                ring = None
                break
            heading = math.atan2(by - ay, bx - ax)

            def turn(j):
                cx, cy, dx, dy = pieces[j]
                a = math.atan2(dy - cy, dx - cx) - heading
                return (a + math.pi) % (2 * math.pi) - math.pi

            cur = max(options, key=turn)
        if ring is not None and len(ring) >= 4:
            rings.append(np.asarray(ring, dtype=float))
    return rings


def polygons_from_rings(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Counter-clockwise rings are shells, clockwise ones holes of the smallest shell holding them."""
    shells, holes = [], []
    for r in rings:
        a = _ring_area(r)
        if a > 0:
            shells.append((a, r))
        elif a < 0:
            holes.append(r)
    shells.sort(key=lambda s: s[0])
    polys = [[r] for _, r in shells]
    for h in holes:
        probe = ((h[0, 0] + h[1, 0]) / 2, (h[0, 1] + h[1, 1]) / 2)
        for k, (_, s) in enumerate(shells):
            if _inside(probe, s):
                polys[k].append(h)
                break
    return polys


def _coord(v: float) -> str:
    return repr(float(v))


def to_wkt(polys: list[list[np.ndarray]]) -> str:
    if not polys:
        return "POLYGON EMPTY"

    def ring_txt(r):
        return "(" + ", ".join(f"{_coord(x)} {_coord(y)}" for x, y in r) + ")"

    def poly_txt(p):
        return "(" + ", ".join(ring_txt(r) for r in p) + ")"

    if len(polys) == 1:
        return "POLYGON " + poly_txt(polys[0])
    return "MULTIPOLYGON (" + ", ".join(poly_txt(p) for p in polys) + ")"


def chain_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """applyInPandas step: boundary pieces of one geometry to its WKT."""
    pieces = list(zip(pdf["ax"].to_numpy(), pdf["ay"].to_numpy(), pdf["bx"].to_numpy(), pdf["by"].to_numpy()))
    wkt = to_wkt(polygons_from_rings(link_rings(pieces)))
    return pd.DataFrame({"zid": [pdf["zid"].iloc[0]], "wkt": [wkt]})
