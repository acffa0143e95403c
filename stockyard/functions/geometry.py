"""WKT polygons as nested Spark arrays.

A zone geometry is held as ``array<array<array<struct<x, y>>>>``: polygons,
each a list of rings (the first is the shell, the others holes), each a
closed list of vertices.  Parsing, checking and writing WKT are built-in
string and JSON expressions, so they run inside the JVM on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockyard.functions.columns import col_of

VERTEX = "struct<x:double,y:double>"
RING = f"array<{VERTEX}>"
POLYGON = f"array<{RING}>"
GEOMETRY = f"array<{POLYGON}>"

# Grammar of the accepted WKT, as Java regular expressions with possessive
# quantifiers so that long rings cannot make the matcher backtrack.
_NUM = r"[-+]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+"
_PT = rf"{_NUM}\s++{_NUM}"
_RING = rf"\(\s*+{_PT}(?:\s*+,\s*+{_PT})*+\s*+\)"
_POLY = rf"\(\s*+{_RING}(?:\s*+,\s*+{_RING})*+\s*+\)"
_MPOLY = rf"\(\s*+{_POLY}(?:\s*+,\s*+{_POLY})*+\s*+\)"
POLYGON_RE = rf"(?i)^\s*+POLYGON\s*+{_POLY}\s*+$"
MULTIPOLYGON_RE = rf"(?i)^\s*+MULTIPOLYGON\s*+{_MPOLY}\s*+$"
_PT_LIST = rf"\(\s*+{_PT}(?:\s*+,\s*+{_PT})*+\s*+\)"
_PT_PAREN_LIST = rf"\(\s*+\(\s*+{_PT}\s*+\)(?:\s*+,\s*+\(\s*+{_PT}\s*+\))*+\s*+\)"
# Other well-formed WKT kinds, which are read but not supported as zones.
OTHER_KIND_RE = (
    rf"(?i)^\s*+(?:POINT\s*+\(\s*+{_PT}\s*+\)|LINESTRING\s*+{_PT_LIST}|"
    rf"MULTIPOINT\s*+(?:{_PT_LIST}|{_PT_PAREN_LIST})|MULTILINESTRING\s*+{_POLY}|"
    rf"(?:POINT|LINESTRING|POLYGON|MULTIPOINT|MULTILINESTRING|MULTIPOLYGON|GEOMETRYCOLLECTION)\s++EMPTY|"
    rf"GEOMETRYCOLLECTION\s*+\(.*\))\s*+$"
)
_BLANK = "^[ \\t\\n\\r\\f\\u000B\\u00A0]*$"


def wkt_kind(wkt) -> Column:
    """Upper-case WKT keyword: POLYGON, MULTIPOLYGON, POINT..."""
    return F.upper(F.regexp_extract(col_of(wkt), r"^\s*([A-Za-z]+)", 1))


def _json_body(wkt: Column, quoted: bool) -> Column:
    """WKT coordinates rewritten as JSON: every position becomes {"x":..,"y":..}."""
    q = '"' if quoted else ""
    body = F.regexp_replace(wkt, r"(?i)^\s*(MULTIPOLYGON|POLYGON)\s*", "")
    body = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})", f'{{"x":{q}$1{q},"y":{q}$2{q}}}')
    body = F.regexp_replace(body, r"\(", "[")
    return F.regexp_replace(body, r"\)", "]")


def parse_wkt(wkt) -> Column:
    """Geometry of a well-formed POLYGON or MULTIPOLYGON text (NULL otherwise).

    Coordinates are read as JSON numbers; a text using a spelling JSON lacks
    (``1.``, ``.5``, ``+2``) is read again with every number quoted and cast,
    so every spelling the grammar allows is accepted.
    """
    wkt = col_of(wkt)
    is_polygon = wkt_kind(wkt) == "POLYGON"

    def wrap(body):
        return F.when(is_polygon, F.concat(F.lit("["), body, F.lit("]"))).otherwise(body)

    fast = F.from_json(wrap(_json_body(wkt, False)), GEOMETRY)
    slow = F.from_json(wrap(_json_body(wkt, True)), "array<array<array<struct<x:string,y:string>>>>").cast(GEOMETRY)
    return F.when(wkt.rlike(POLYGON_RE) | wkt.rlike(MULTIPOLYGON_RE), F.coalesce(fast, slow))


def rings_closed(geom) -> Column:
    """True when every ring has at least 4 positions and ends where it starts."""
    return F.forall(
        col_of(geom),
        lambda poly: F.forall(
            poly,
            lambda ring: (F.size(ring) >= 4)
            & (F.element_at(ring, 1)["x"] == F.element_at(ring, -1)["x"])
            & (F.element_at(ring, 1)["y"] == F.element_at(ring, -1)["y"]),
        ),
    )


def reject_reason(key, wkt, geom=None) -> Column:
    """Why a raw zone is rejected, the first reason that applies; NULL when accepted.

    ``geom`` may pass an already parsed geometry column of ``wkt``.
    """
    key, wkt = col_of(key), col_of(wkt)
    geom = parse_wkt(wkt) if geom is None else col_of(geom)
    return (
        F.when(key.isNull() | key.rlike(_BLANK), F.lit("missing key"))
        .when(wkt.isNull() | wkt.rlike(_BLANK), F.lit("missing geometry"))
        .when(wkt.rlike(POLYGON_RE) | wkt.rlike(MULTIPOLYGON_RE),
              F.when(geom.isNull() | ~rings_closed(geom), F.lit("unreadable geometry")))
        .when(wkt.rlike(OTHER_KIND_RE), F.lit("unsupported type"))
        .otherwise(F.lit("unreadable geometry"))
    )


def map_vertices(geom, fn) -> Column:
    """Apply ``fn(vertex) -> struct(x, y)`` to every vertex, keeping structure and order."""
    return F.transform(col_of(geom), lambda poly: F.transform(poly, lambda ring: F.transform(ring, fn)))


def all_vertices(geom) -> Column:
    """Flat array of every vertex."""
    return F.flatten(F.flatten(col_of(geom)))


def vertex_count(geom) -> Column:
    return F.size(all_vertices(geom))


def _fmt(v: Column, decimals: int, trim: bool) -> Column:
    """Plain decimal text rounded to ``decimals`` places (halves away from zero).

    A decimal cast prints without exponent and turns -0 into 0, and is
    cheaper than a format string per coordinate.
    """
    s = v.cast(f"decimal(38,{decimals})").cast("string")
    return F.rtrim(F.rtrim(s, F.lit("0")), F.lit(".")) if trim and decimals else s


def to_wkt(geom, multi, decimals: int = 6, trim: bool = True) -> Column:
    """WKT text of a geometry: ``POLYGON ((x y, ...), (...))`` or ``MULTIPOLYGON (((...)))``.

    ``multi`` (a boolean column or literal) chooses the keyword; a POLYGON
    holds the first polygon only.  Coordinates are printed with ``decimals``
    decimals, rounded to nearest, trailing zeros dropped when ``trim``.
    """
    geom = col_of(geom)
    multi = multi if isinstance(multi, Column) else F.lit(bool(multi))

    def ring_text(ring):
        pts = F.transform(ring, lambda v: F.concat(_fmt(v["x"], decimals, trim), F.lit(" "), _fmt(v["y"], decimals, trim)))
        return F.concat(F.lit("("), F.array_join(pts, ", "), F.lit(")"))

    def poly_text(poly):
        return F.concat(F.lit("("), F.array_join(F.transform(poly, ring_text), ", "), F.lit(")"))

    polys = F.transform(geom, poly_text)
    return F.when(
        multi, F.concat(F.lit("MULTIPOLYGON ("), F.array_join(polys, ", "), F.lit(")"))
    ).otherwise(F.concat(F.lit("POLYGON "), F.element_at(polys, 1)))


def bounds(geom) -> Column:
    """struct(minx, miny, maxx, maxy) over all vertices."""
    v = all_vertices(geom)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("minx"),
        F.array_min(ys).alias("miny"),
        F.array_max(xs).alias("maxx"),
        F.array_max(ys).alias("maxy"),
    )
