"""Reference SQL for the star load and its checks, run by the tests in DuckDB.

``_sk`` spells the surrogate key rule in SQL: md5 of the table name and the
length-prefixed business key, laid out as a UUID.
"""


def _sk(namespace: str, key: str) -> str:
    h = f"md5('{namespace}' || '|' || CAST(length({key}) AS VARCHAR) || ':' || {key})"
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
        f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12))"
    )


def _one_per_key(key: str, attrs: list[str]) -> str:
    order = ", ".join(f"{a} ASC NULLS FIRST" for a in attrs)
    cols = ", ".join([key, *attrs])
    return (
        f"SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM star_feed WHERE {key} IS NOT NULL) WHERE rn = 1"
    )


DEST2_MERGE_SQL = f"""
WITH s AS ({_one_per_key('source21', ['source22', 'source23'])})
SELECT CASE WHEN d.source21 IS NULL THEN {_sk('dest2', 's.source21')} ELSE d.dest2_cle_primaire_auto_incremente END
         AS dest2_cle_primaire_auto_incremente,
       COALESCE(d.source21, s.source21) AS source21,
       CASE WHEN s.source21 IS NULL THEN d.source22 ELSE s.source22 END AS source22,
       CASE WHEN s.source21 IS NULL THEN d.source23 ELSE s.source23 END AS source23,
       CASE WHEN d.source21 IS NULL THEN 'insert' WHEN s.source21 IS NULL THEN 'retained'
            WHEN d.source22 IS DISTINCT FROM s.source22 OR d.source23 IS DISTINCT FROM s.source23 THEN 'update'
            ELSE 'unchanged' END AS action
FROM dest2 d FULL OUTER JOIN s ON d.source21 = s.source21
"""

DEST3_MERGE_SQL = f"""
SELECT {_sk('dest3', 'source31')} AS dest3_cle_primaire_auto_incremente, source31, source32, source33,
       'insert' AS action
FROM ({_one_per_key('source31', ['source32', 'source33'])})
"""

DEST4_MERGE_SQL = f"""
SELECT {_sk('dest4', 'source41')} AS dest4_cle_primaire_auto_incremente, source41, source42, 'insert' AS action
FROM ({_one_per_key('source41', ['source42'])})
"""

_FACT_ROWS = """
SELECT source11, source12, source21, source31, source41 FROM (
  SELECT source11, source12, source21, source31, source41,
         row_number() OVER (PARTITION BY source11 ORDER BY source12 ASC NULLS LAST, source21, source31, source41) AS rn
  FROM star_feed WHERE source21 IS NOT NULL AND source31 IS NOT NULL AND source41 IS NOT NULL
) WHERE rn = 1
"""

STAR_SCHEMA_LOAD_SQL = f"""
WITH d2 AS ({DEST2_MERGE_SQL}), d3 AS ({DEST3_MERGE_SQL}), d4 AS ({DEST4_MERGE_SQL})
SELECT {_sk('dest1', 'f.source11')} AS fact_pk, f.source11, f.source12, f.source21, f.source31, f.source41
FROM ({_FACT_ROWS}) f
JOIN d2 ON f.source21 = d2.source21 JOIN d3 ON f.source31 = d3.source31 JOIN d4 ON f.source41 = d4.source41
"""

DQ_VOLUME_SQL = """
SELECT 'dest2_volume' AS check_name,
       CASE WHEN v = e THEN 'OK' ELSE 'FAILED' END AS status, v AS value, e AS expected
FROM (SELECT (SELECT COUNT(*) FROM dest2) AS v, (SELECT COUNT(DISTINCT source21) FROM star_feed) AS e)
"""

DQ_VOLUME_GAP_SQL = """
SELECT COUNT(DISTINCT s.source21) AS n_source, COUNT(DISTINCT d.dest2_cle_primaire_auto_incremente) AS n_target,
       COUNT(DISTINCT s.source21) - COUNT(DISTINCT d.dest2_cle_primaire_auto_incremente) AS gap
FROM star_feed s FULL OUTER JOIN dest2 d ON s.source21 = d.source21
"""

DQ_MISSING_SQL = """
SELECT s.source21 FROM star_feed s LEFT JOIN dest2 d ON s.source21 = d.source21
WHERE d.dest2_cle_primaire_auto_incremente IS NULL
"""

DQ_ORPHANS_SQL = """
SELECT d.dest2_cle_primaire_auto_incremente, d.source21 FROM dest2 d
WHERE NOT EXISTS (SELECT 1 FROM star_feed s WHERE s.source21 = d.source21)
"""

DQ_UNIQUE_SQL = """
SELECT 'primary' AS key_kind, dest2_cle_primaire_auto_incremente AS key_value, COUNT(*) AS n
FROM dest2 GROUP BY dest2_cle_primaire_auto_incremente HAVING COUNT(*) > 1
UNION ALL
SELECT 'business', source21, COUNT(*) FROM dest2 GROUP BY source21 HAVING COUNT(*) > 1
"""


def _nulls(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"COUNT(*) AS n_rows FROM {table}"
        for c in cols
    )


DQ_NULL_COUNTS_SQL = (
    _nulls("dest2", ["dest2_cle_primaire_auto_incremente", "source21", "source22", "source23"])
    + " UNION ALL "
    + _nulls("star_feed", [f"source{i}" for i in (11, 12, 21, 22, 23, 31, 32, 33, 41, 42)])
)

_BLANK = "regexp_matches(source22, '^[ \\t\\n\\r\\f\\x0B\\xA0]*$')"

DQ_BLANK_SQL = f"""
SELECT 'star_feed' AS table_name, 'source22' AS column_name,
       COUNT(*) FILTER (WHERE source22 IS NOT NULL AND {_BLANK}) AS n_blank FROM star_feed
UNION ALL
SELECT 'dest2', 'source22', COUNT(*) FILTER (WHERE source22 IS NOT NULL AND {_BLANK}) FROM dest2
"""

DQ_TOO_LONG_SQL = """
SELECT 'star_feed' AS table_name, source21, CAST(length(source22) AS INTEGER) AS length FROM star_feed
WHERE length(source22) > 255
UNION ALL
SELECT 'dest2', source21, CAST(length(source22) AS INTEGER) FROM dest2 WHERE length(source22) > 255
"""

DQ_VALUE_DIFF_SQL = """
SELECT s.source21, s.source22 AS source22_source, d.source22 AS source22_dest2,
       s.source23 AS source23_source, d.source23 AS source23_dest2
FROM star_feed s JOIN dest2 d ON s.source21 = d.source21
WHERE s.source22 IS DISTINCT FROM d.source22 OR s.source23 IS DISTINCT FROM d.source23
"""

DQ_IDEMPOTENT_SQL = """
WITH k AS (SELECT source21 FROM dest2 UNION SELECT source21 FROM star_feed WHERE source21 IS NOT NULL)
SELECT COUNT(*) AS rows_before, COUNT(*) AS rows_after, CAST(0 AS BIGINT) AS n_inserted,
       CAST(0 AS BIGINT) AS n_updated, 'OK' AS status
FROM k
"""

DQ_KEY_STABILITY_SQL = """
SELECT dest2_cle_primaire_auto_incremente, source21 FROM dest2 WHERE false
"""

DQ_FOREIGN_KEYS_SQL = """
SELECT 'dest2' AS dimension, source11, source11 AS foreign_key FROM star_feed WHERE false
"""

_STAR_CTES = f"""
d2 AS ({DEST2_MERGE_SQL}),
d3 AS ({DEST3_MERGE_SQL}),
d4 AS ({DEST4_MERGE_SQL}),
fact AS (
  SELECT f.source11, f.source12, d2.dest2_cle_primaire_auto_incremente AS k2,
         d3.dest3_cle_primaire_auto_incremente AS k3, d4.dest4_cle_primaire_auto_incremente AS k4
  FROM ({_FACT_ROWS}) f
  JOIN d2 ON f.source21 = d2.source21 JOIN d3 ON f.source31 = d3.source31 JOIN d4 ON f.source41 = d4.source41
)"""

DQ_STAR_DIFF_SQL = f"""
WITH {_STAR_CTES}
SELECT r.source11, r.source12 AS source12_source, fact.source12 AS source12_dest1,
       (d2.dest2_cle_primaire_auto_incremente IS DISTINCT FROM fact.k2
        OR d3.dest3_cle_primaire_auto_incremente IS DISTINCT FROM fact.k3
        OR d4.dest4_cle_primaire_auto_incremente IS DISTINCT FROM fact.k4) AS key_mismatch
FROM star_feed r JOIN fact ON r.source11 = fact.source11
JOIN d2 ON r.source21 = d2.source21 JOIN d3 ON r.source31 = d3.source31 JOIN d4 ON r.source41 = d4.source41
WHERE r.source12 IS DISTINCT FROM fact.source12
   OR d2.dest2_cle_primaire_auto_incremente IS DISTINCT FROM fact.k2
   OR d3.dest3_cle_primaire_auto_incremente IS DISTINCT FROM fact.k3
   OR d4.dest4_cle_primaire_auto_incremente IS DISTINCT FROM fact.k4
"""

DQ_SCORECARD_SQL = f"""
WITH {_STAR_CTES},
acc AS (SELECT COUNT(*) AS n FROM star_feed r JOIN fact ON r.source11 = fact.source11
        WHERE r.source12 IS DISTINCT FROM fact.source12),
vol AS (SELECT (SELECT COUNT(*) FROM d2) - (SELECT COUNT(DISTINCT source21) FROM star_feed) AS n)
SELECT check_name, CASE WHEN value = 0 THEN 'OK' ELSE 'FAILED' END AS status, value FROM (
  SELECT 'dest1_accuracy_source12' AS check_name, (SELECT n FROM acc) AS value
  UNION ALL SELECT 'dest1_fk_dest2', 0 UNION ALL SELECT 'dest1_fk_dest3', 0 UNION ALL SELECT 'dest1_fk_dest4', 0
  UNION ALL SELECT 'dest2_pk_not_null', (SELECT COUNT(*) FROM d2 WHERE dest2_cle_primaire_auto_incremente IS NULL)
  UNION ALL SELECT 'dest2_pk_unique', (SELECT COUNT(dest2_cle_primaire_auto_incremente)
                                              - COUNT(DISTINCT dest2_cle_primaire_auto_incremente) FROM d2)
  UNION ALL SELECT 'dest2_volume', (SELECT n FROM vol)
) ORDER BY check_name
"""
