"""Reference SQL for the zone, point and streaming queries with exact answers, run by the tests in DuckDB.

The WKT grammar is the same as the library's, written for a linear-time
regular-expression engine (no possessive quantifiers needed there).
"""

from stockyard.plans import shop_sql, star_sql, transactions_sql

_NUM = r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"
_PT = rf"{_NUM}\s+{_NUM}"
_RING = rf"\(\s*{_PT}(\s*,\s*{_PT})*\s*\)"
_POLY = rf"\(\s*{_RING}(\s*,\s*{_RING})*\s*\)"
_MPOLY = rf"\(\s*{_POLY}(\s*,\s*{_POLY})*\s*\)"
_PT_LIST = rf"\(\s*{_PT}(\s*,\s*{_PT})*\s*\)"
_PT_PAREN_LIST = rf"\(\s*\(\s*{_PT}\s*\)(\s*,\s*\(\s*{_PT}\s*\))*\s*\)"
_POLYGON_RE = rf"(?i)^\s*POLYGON\s*{_POLY}\s*$"
_MULTIPOLYGON_RE = rf"(?i)^\s*MULTIPOLYGON\s*{_MPOLY}\s*$"
_OTHER_RE = (
    rf"(?is)^\s*(POINT\s*\(\s*{_PT}\s*\)|LINESTRING\s*{_PT_LIST}|MULTIPOINT\s*({_PT_LIST}|{_PT_PAREN_LIST})|"
    rf"MULTILINESTRING\s*{_POLY}|(POINT|LINESTRING|POLYGON|MULTIPOINT|MULTILINESTRING|MULTIPOLYGON|GEOMETRYCOLLECTION)\s+EMPTY|"
    rf"GEOMETRYCOLLECTION\s*\(.*\))\s*$"
)
_BLANK = "^[ \\t\\n\\r\\f\\x0B\\xA0]*$"
_BLANK_BASIC = "^[ \\t\\n\\r]*$"


def _rings_closed(w: str) -> str:
    """Every ring has at least 4 positions and ends where it starts (text comparison of numbers)."""
    ring_list = f"regexp_extract_all({w}, '\\(([^()]*)\\)', 1)"
    return (
        f"list_bool_and(list_transform({ring_list}, lambda r: "
        f"len(string_split(r, ',')) >= 4 AND "
        f"CAST(string_split(regexp_replace(trim(string_split(r, ',')[1]), '\\s+', ' ', 'g'), ' ')[1] AS DOUBLE) = "
        f"CAST(string_split(regexp_replace(trim(string_split(r, ',')[-1]), '\\s+', ' ', 'g'), ' ')[1] AS DOUBLE) AND "
        f"CAST(string_split(regexp_replace(trim(string_split(r, ',')[1]), '\\s+', ' ', 'g'), ' ')[2] AS DOUBLE) = "
        f"CAST(string_split(regexp_replace(trim(string_split(r, ',')[-1]), '\\s+', ' ', 'g'), ' ')[2] AS DOUBLE)))"
    )


ZONE_WKT_PARSE_SQL = f"""
SELECT code_zone, nom_zone, type_zone, population, geom_wkt,
  CASE WHEN code_zone IS NULL OR regexp_matches(code_zone, '{_BLANK}') THEN 'missing key'
       WHEN geom_wkt IS NULL OR regexp_matches(geom_wkt, '{_BLANK}') THEN 'missing geometry'
       WHEN regexp_matches(geom_wkt, '{_POLYGON_RE}') OR regexp_matches(geom_wkt, '{_MULTIPOLYGON_RE}')
         THEN CASE WHEN {_rings_closed('geom_wkt')} THEN NULL ELSE 'unreadable geometry' END
       WHEN regexp_matches(geom_wkt, '{_OTHER_RE}') THEN 'unsupported type'
       ELSE 'unreadable geometry' END AS reject_reason
FROM zone_source
"""

ZONE_SOURCE_READ_SQL = f"""
SELECT code_zone, nom_zone, type_zone, population, geom_wkt FROM zone_source
WHERE geom_wkt IS NOT NULL AND NOT regexp_matches(geom_wkt, '{_BLANK_BASIC}')
"""

DQ_ZONE_SOURCE_SQL = f"""
WITH z AS ({ZONE_SOURCE_READ_SQL}),
a AS (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE code_zone IS NULL OR regexp_matches(code_zone, '{_BLANK}')) AS blank_keys,
             COUNT(*) - (COUNT(DISTINCT code_zone) + MAX(CASE WHEN code_zone IS NULL THEN 1 ELSE 0 END)) AS dup_keys,
             COUNT(*) FILTER (WHERE regexp_matches(geom_wkt, '{_BLANK_BASIC}')) AS blank_wkt
      FROM z)
SELECT 'source_not_empty' AS check_name, n > 0 AS passed, n AS value, CAST(NULL AS BIGINT) AS expected FROM a
UNION ALL SELECT 'code_zone_not_blank', blank_keys = 0, blank_keys, 0 FROM a
UNION ALL SELECT 'code_zone_unique', dup_keys = 0, dup_keys, 0 FROM a
UNION ALL SELECT 'geom_wkt_not_blank', blank_wkt = 0, blank_wkt, 0 FROM a
"""

_BAD = "({c} IS NULL OR isnan({c}) OR {cond})"

DQ_ZONE_ENRICHED_SQL = f"""
WITH s AS (SELECT COUNT(*) AS n FROM ({ZONE_SOURCE_READ_SQL})),
a AS (SELECT COUNT(*) AS records,
  COUNT(*) FILTER (WHERE {_BAD.format(c='aire_m2', cond='aire_m2 <= 0')}) AS area_positive,
  COUNT(*) FILTER (WHERE {_BAD.format(c='perimetre_m', cond='perimetre_m <= 0')}) AS perimeter_positive,
  COUNT(*) FILTER (WHERE aire_km2 IS NULL OR aire_m2 IS NULL OR isnan(aire_km2) OR isnan(aire_m2)
                   OR abs(aire_km2 - aire_m2 / 1e6) > 0.001) AS km2_matches_m2,
  COUNT(*) FILTER (WHERE {_BAD.format(c='centroide_lon', cond='centroide_lon < -5.5 OR centroide_lon > 10.0')}
                   OR {_BAD.format(c='centroide_lat', cond='centroide_lat < 41.0 OR centroide_lat > 52.0')}) AS centroid_in_box,
  COUNT(*) FILTER (WHERE geom_wkt IS NULL OR geom_wkt = '' OR buffer_wkt IS NULL OR buffer_wkt = ''
                   OR geom_simplifiee_wkt IS NULL OR geom_simplifiee_wkt = '') AS wkt_present,
  COUNT(*) FILTER (WHERE bbox_minx IS NULL OR bbox_maxx IS NULL OR bbox_miny IS NULL OR bbox_maxy IS NULL
                   OR isnan(bbox_minx) OR isnan(bbox_maxx) OR isnan(bbox_miny) OR isnan(bbox_maxy)
                   OR bbox_minx >= bbox_maxx OR bbox_miny >= bbox_maxy) AS bbox_ordered
  FROM zone_dest)
SELECT 'volume_kept' AS check_name, records = n AS passed, records AS value, n AS expected FROM a, s
UNION ALL SELECT 'area_positive', area_positive = 0, area_positive, 0 FROM a
UNION ALL SELECT 'perimeter_positive', perimeter_positive = 0, perimeter_positive, 0 FROM a
UNION ALL SELECT 'km2_matches_m2', km2_matches_m2 = 0, km2_matches_m2, 0 FROM a
UNION ALL SELECT 'centroid_in_box', centroid_in_box = 0, centroid_in_box, 0 FROM a
UNION ALL SELECT 'wkt_present', wkt_present = 0, wkt_present, 0 FROM a
UNION ALL SELECT 'bbox_ordered', bbox_ordered = 0, bbox_ordered, 0 FROM a
"""

ZONES_IN_VALID_BOX_SQL = """
SELECT code_zone, centroide_lon, centroide_lat FROM zone_dest
WHERE centroide_lon BETWEEN -5.5 AND 10.0 AND centroide_lat BETWEEN 41.0 AND 52.0
  AND NOT isnan(centroide_lon) AND NOT isnan(centroide_lat)
"""

ZONE_STAGING_RELOAD_SQL = """
SELECT code_zone, nom_zone, type_zone, CAST(population AS BIGINT) AS population, geom_wkt,
  CAST(NULL AS VARCHAR) AS geom_simplifiee_wkt, CAST(NULL AS VARCHAR) AS buffer_wkt,
  CAST(NULL AS DOUBLE) AS centroide_lon, CAST(NULL AS DOUBLE) AS centroide_lat, CAST(NULL AS DOUBLE) AS aire_m2,
  CAST(NULL AS DOUBLE) AS perimetre_m, CAST(NULL AS DOUBLE) AS aire_km2, CAST(NULL AS DOUBLE) AS bbox_minx,
  CAST(NULL AS DOUBLE) AS bbox_miny, CAST(NULL AS DOUBLE) AS bbox_maxx, CAST(NULL AS DOUBLE) AS bbox_maxy,
  CAST(NULL AS VARCHAR) AS nom_region, CAST(NULL AS VARCHAR) AS code_region,
  CAST(NULL AS VARCHAR) AS crs_calcul, CAST(NULL AS VARCHAR) AS crs_stockage
FROM zone_source
"""

_MERCATOR = """
  CASE WHEN ok THEN 6378137 * radians(longitude) END AS val_geo_x,
  CASE WHEN ok THEN 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) END AS val_geo_y
FROM (SELECT *, longitude IS NOT NULL AND latitude IS NOT NULL AND abs(latitude) < 90
                AND longitude BETWEEN -180 AND 180 AS ok FROM geo_points)
"""

POINT_PROJECTION_JOB_SQL = "SELECT val1," + _MERCATOR
POINTS_STREAM_PROJECTION_SQL = "SELECT id, val1," + _MERCATOR

REVENUE_BY_COUNTRY_STREAM_SQL = shop_sql.REVENUE_BY_COUNTRY_SQL.replace("LIMIT 10", "")
TRANSACTIONS_STREAM_MONTHLY_SQL = transactions_sql.MONTHLY_TRANSACTIONS_SQL
DEST2_MERGE_STREAM_SQL = f"""
SELECT dest2_cle_primaire_auto_incremente, source21, source22, source23 FROM ({star_sql.DEST2_MERGE_SQL})
"""

SHOP_LOAD_AND_REPORT_SQL = """
SELECT order_id, customer_id, product_id, quantity, unit_price, total_amount, status, order_date, year, month
FROM purchases
"""

TABLE_PREVIEW_SQL = """
SELECT COUNT(*) AS n_rows, 10 AS n_columns, COUNT(DISTINCT (year, month)) AS n_partitions,
       LEAST(COUNT(*), 5) AS sample_rows
FROM purchases
"""
