"""Zone enrichment: raw zones to measured, simplified, buffered, region-assigned records.

Raw zones carry a WKT outline in WGS84 degrees.  Every step is a
DataFrame-to-DataFrame transformation keyed by a zone id (md5 of the code and
the WKT, so repeated rows collapse and distinct outlines stay apart):

* parse and reject (``zone_rejects``), keeping accepted zones as geometries;
* validity flags and even-odd repair of invalid outlines;
* Lambert-93 projection, area, perimeter, centroid and bounds;
* region assignment with a grid-bucketed spatial join;
* simplification and buffering;
* the twenty-column enriched record, gates, staging and merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions import geometry as G
from stockyard.functions.columns import BLANK_PATTERN_BASIC, round_half_even
from stockyard.functions.flat import area_of, drawn_wkt
from stockyard.functions.projection import lambert93_inverse, to_lambert93
from stockyard.operators.planar import measures
from stockyard.operators.repair import repair
from stockyard.session import cut_lineage, new_run_dir
from stockyard.sources.tables import read_table

RAW_COLUMNS = ["code_zone", "nom_zone", "type_zone", "population", "geom_wkt"]
# Valid longitude/latitude box of the zones: lon_min, lat_min, lon_max, lat_max.
VALID_BOX = (-5.5, 41.0, 10.0, 52.0)
CRS_METRIC = "EPSG:2154"
CRS_STORAGE = "EPSG:4326"


def read_zones(spark: SparkSession, root: str, key: str = "code_zone", geometry: str = "geom_wkt") -> DataFrame:
    """The five raw zone columns under configurable source names, skipping blank geometry."""
    src = read_table(spark, root, "zone_source")
    return select_zones(src, key, geometry)


def select_zones(src: DataFrame, key: str = "code_zone", geometry: str = "geom_wkt") -> DataFrame:
    g = F.col(geometry)
    return src.where(g.isNotNull() & ~g.rlike(BLANK_PATTERN_BASIC)).select(
        F.col(key).alias("code_zone"), "nom_zone", "type_zone", "population", g.alias("geom_wkt")
    )


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Every raw row with ``reject_reason`` (NULL when accepted)."""
    return raw.select(*RAW_COLUMNS, G.reject_reason(F.col("code_zone"), F.col("geom_wkt")).alias("reject_reason"))


def zone_id() -> Column:
    """Names a distinct (code_zone, geom_wkt)."""
    return F.md5(F.concat_ws("\u0001", "code_zone", "geom_wkt"))


def accepted_zones(raw: DataFrame) -> DataFrame:
    """Accepted zones, one per distinct (code_zone, geom_wkt), with ``zid``, ``geom`` and ``multi``.

    For repeated (code_zone, geom_wkt) rows the other attributes of the first
    row in (nom_zone, type_zone, population) order are kept.
    """
    from stockyard.operators.dedup import keep_first

    # Exploding one element keeps the filter below from parsing every text again.
    parsed = raw.select(*RAW_COLUMNS, F.explode(F.array(G.parse_wkt(F.col("geom_wkt")))).alias("geom"))
    ok = parsed.where(G.reject_reason(F.col("code_zone"), F.col("geom_wkt"), F.col("geom")).isNull())
    ok = keep_first(
        ok, ["code_zone", "geom_wkt"], [F.asc_nulls_first("nom_zone"), F.asc_nulls_first("type_zone"), F.asc_nulls_first("population")]
    )
    return ok.select(
        zone_id().alias("zid"),
        *RAW_COLUMNS,
        "geom",
        (G.wkt_kind(F.col("geom_wkt")) == "MULTIPOLYGON").alias("multi"),
    )


def repaired_zones(zones: DataFrame) -> DataFrame:
    """Accepted zones plus ``is_valid``, ``repaired``, ``repaired_wkt`` and ``metric`` (materialised).

    ``metric`` is the zone's region in Lambert-93, with edges straight in
    metres; measures, buffers and region assignment all start from it.
    """
    return cut_lineage(repair(zones, "zid", "geom", to_lambert93))


def zone_measures(zones: DataFrame, geom_col: str = "metric") -> DataFrame:
    """Measures in Lambert-93: area, km², perimeter, centroid (degrees) and bounds.

    Intermediate results are separate columns so each nested array
    expression is evaluated once per row.
    """
    staged = zones.withColumn("__m", measures(F.col(geom_col))).withColumn("__b", G.bounds(F.col(geom_col)))
    staged = staged.withColumn("__c", lambert93_inverse(F.col("__m.cx"), F.col("__m.cy")))
    m, b, c = F.col("__m"), F.col("__b"), F.col("__c")
    area = round_half_even(m["area"], 2)
    return staged.select(
        *zones.columns,
        area.alias("aire_m2"),
        round_half_even(area / 1e6, 6).alias("aire_km2"),
        round_half_even(m["perimeter"], 2).alias("perimetre_m"),
        round_half_even(c["x"], 8).alias("centroide_lon"),
        round_half_even(c["y"], 8).alias("centroide_lat"),
        round_half_even(b["minx"], 4).alias("bbox_minx"),
        round_half_even(b["miny"], 4).alias("bbox_miny"),
        round_half_even(b["maxx"], 4).alias("bbox_maxx"),
        round_half_even(b["maxy"], 4).alias("bbox_maxy"),
    )


def export_wkt(zones: DataFrame, geom_col: str = "repaired") -> DataFrame:
    """Storage WKT of the repaired geometry: WGS84, at most 6 decimals."""
    multi = F.when(F.col("is_valid"), F.col("multi")).otherwise(F.size(geom_col) > 1)
    return zones.select(
        "*",
        F.when(F.size(geom_col) == 0, F.lit("POLYGON EMPTY"))
        .otherwise(G.to_wkt(F.col(geom_col), multi, 6, True))
        .alias("geom_wkt_out"),
        G.vertex_count(F.col(geom_col)).cast("int").alias("n_vertices"),
    )


# Entry points over a folder of tables.


def _zones(spark: SparkSession, root: str) -> DataFrame:
    """Accepted zones of ``root``, materialised once in the shared checkpoint folder."""
    return cut_lineage(accepted_zones(read_table(spark, root, "zone_source").select(*RAW_COLUMNS)))


def zone_source_read_query(spark: SparkSession, root: str) -> DataFrame:
    return read_zones(spark, root)


def zone_wkt_parse_query(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with its reject reason; rejects are written out and no accepted row fails the job."""
    parsed = with_reject_reason(read_table(spark, root, "zone_source").select(*RAW_COLUMNS))
    out = new_run_dir(spark, "zone_parse")
    parsed.write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    parsed.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/rejects")
    if parsed.where(F.col("reject_reason").isNull()).limit(1).count() == 0:
        raise ValueError("no readable zone geometry: nothing to enrich")
    return parsed


def zone_validity_flags_query(spark: SparkSession, root: str) -> DataFrame:
    from stockyard.operators.topology import validity

    return validity(_zones(spark, root), "zid", "geom").select("code_zone", "geom_wkt", "is_valid")


def zone_repair_query(spark: SparkSession, root: str) -> DataFrame:
    z = repaired_zones(_zones(spark, root))
    area = measures(F.col("repaired"))["area"]
    return z.select(
        "code_zone",
        "geom_wkt",
        F.coalesce(F.col("repaired_wkt"), F.col("geom_wkt")).alias("repaired_wkt"),
        (~F.col("is_valid")).alias("was_invalid"),
        area.alias("area_deg2"),
    )


def zone_reproject_query(spark: SparkSession, root: str) -> DataFrame:
    z = _zones(spark, root)
    return z.select(
        "code_zone", "geom_wkt", G.to_wkt(to_lambert93(F.col("geom")), F.col("multi"), 4, False).alias("geom_l93_wkt")
    )


def zone_measures_query(spark: SparkSession, root: str) -> DataFrame:
    z = zone_measures(repaired_zones(_zones(spark, root)))
    return z.select(
        "code_zone", "geom_wkt", "aire_m2", "aire_km2", "perimetre_m", "centroide_lon", "centroide_lat",
        "bbox_minx", "bbox_miny", "bbox_maxx", "bbox_maxy",
    )


def zone_wkt_export_query(spark: SparkSession, root: str) -> DataFrame:
    z = export_wkt(repaired_zones(_zones(spark, root)))
    return z.select("code_zone", "geom_wkt", "geom_wkt_out", "n_vertices")


def read_regions(spark: SparkSession, root: str) -> DataFrame:
    """The region table with its geometry in Lambert-93."""
    r = read_table(spark, root, "zone_regions")
    return r.select(
        "priority", "code_region", "nom_region", to_lambert93(G.parse_wkt(F.col("geom_wkt"))).alias("geom")
    )


def region_pairs(zones: DataFrame, regions: DataFrame, geom_col: str = "metric") -> DataFrame:
    """(zid, priority, code_region, nom_region) for every region sharing a point with a zone, in Lambert-93."""
    from stockyard.operators.spatial import intersecting_pairs

    z = zones.select("zid", F.col(geom_col).alias("geom"))
    pairs = intersecting_pairs(z, "zid", regions, "priority")
    return pairs.select(F.col("lid").alias("zid"), F.col("rid").alias("priority")).join(
        regions.select("priority", "code_region", "nom_region"), "priority"
    )


def best_regions(zones: DataFrame, regions: DataFrame | None, geom_col: str = "metric") -> DataFrame:
    """(zid, priority, code_region, nom_region): the matching region with the lowest priority number.

    Zones without a match have no row; without a region table there are none.
    """
    if regions is None:
        return zones.sparkSession.createDataFrame([], "zid string, priority int, code_region string, nom_region string")
    region = F.struct("priority", "code_region", "nom_region")
    return region_pairs(zones, regions, geom_col).groupBy("zid").agg(F.min_by(region, F.col("priority")).alias("r")).select("zid", "r.*")


def assign_region(zones: DataFrame, regions: DataFrame | None, geom_col: str = "metric") -> DataFrame:
    """Zones with their region's columns (NULLs when none matches, or no region table)."""
    return zones.join(best_regions(zones, regions, geom_col), "zid", "left").select(*zones.columns, "priority", "code_region", "nom_region")


def zone_region_assign_query(spark: SparkSession, root: str) -> DataFrame:
    z = repaired_zones(_zones(spark, root))
    return assign_region(z, read_regions(spark, root)).select("code_zone", "geom_wkt", "priority", "code_region", "nom_region")


def zone_region_spatial_join_query(spark: SparkSession, root: str) -> DataFrame:
    z = repaired_zones(_zones(spark, root))
    pairs = region_pairs(z, read_regions(spark, root))
    return z.select("zid", "code_zone", "geom_wkt").join(pairs, "zid", "left").select(
        "code_zone", "geom_wkt", "priority", "code_region"
    )


BUFFER_METRES = 500.0


def buffer_outlines(zones: DataFrame, distance: float = BUFFER_METRES, geom_col: str = "metric") -> DataFrame:
    """(zid, buffer_wkt, buffer_area_m2): the grown outline in WGS84 and its area in Lambert-93."""
    from stockyard.operators.buffer import buffer_geometries

    buf = cut_lineage(buffer_geometries(zones.select("zid", geom_col), "zid", geom_col, distance))
    return buf.select("zid", drawn_wkt("buffer", 10, degrees=True).alias("buffer_wkt"), area_of("buffer").alias("buffer_area_m2"))


def zone_buffers(zones: DataFrame, distance: float = BUFFER_METRES, geom_col: str = "metric") -> DataFrame:
    """Zones with the columns of ``buffer_outlines``."""
    return zones.join(buffer_outlines(zones, distance, geom_col), "zid", "left")


def zone_buffer_query(spark: SparkSession, root: str) -> DataFrame:
    z = zone_buffers(repaired_zones(_zones(spark, root)))
    return z.select("code_zone", "geom_wkt", "buffer_wkt", "buffer_area_m2")


def outline_buffers(outlines: DataFrame, distance: float = BUFFER_METRES, sag: float = 0.02) -> DataFrame:
    """Outlines in metres (``outline_id``, ``outline_wkt``) grown by ``distance``, with exact areas.

    Narrow necks, near-closed courts and parts close to each other make parts
    merge and leave holes; ``n_parts`` and ``n_holes`` count what comes out.
    ``buffer_area_m2`` takes round corners as true arcs.  In ``buffer_wkt`` they
    are chords at most ``sag`` metres inside the arc.
    """
    from stockyard.operators.buffer import buffer_geometries

    shapes = repair(cut_lineage(outlines.select("outline_id", G.parse_wkt("outline_wkt").alias("geom"))), "outline_id", "geom")
    grown = cut_lineage(buffer_geometries(shapes, "outline_id", "repaired", distance, sag))
    return grown.select(
        "outline_id", drawn_wkt("buffer", 6).alias("buffer_wkt"), F.col("buffer_area").alias("buffer_area_m2"), "n_parts", "n_holes"
    )


def zone_buffer_concave_query(spark: SparkSession, root: str) -> DataFrame:
    return outline_buffers(read_table(spark, root, "zone_outlines"))


def regions_by_code(zones: DataFrame) -> DataFrame:
    """(code_zone, metric): the ground of each code in Lambert-93, all its outlines united."""
    parts = zones.select("code_zone", to_lambert93(F.col("geom")).alias("part")).groupBy("code_zone").agg(F.flatten(F.collect_list("part")).alias("drawn"))
    return cut_lineage(repair(cut_lineage(parts), "code_zone", "drawn").select("code_zone", F.col("repaired").alias("metric")))


def zone_overlaps(zones: DataFrame, least_m2: float = 1.0) -> DataFrame:
    """Pairs of zone codes that claim at least ``least_m2`` of the same ground, and its share of the smaller zone."""
    from stockyard.operators.overlay import overlaps

    ground = regions_by_code(zones)
    pairs = overlaps(ground, "code_zone", ground, "code_zone", "metric", wanted=F.col("lid") < F.col("rid")).where(F.col("shared_m2") >= least_m2)
    share = F.least(F.lit(1.0), F.col("shared_m2") / F.least("left_m2", "right_m2"))
    return pairs.select(F.col("lid").alias("code_a"), F.col("rid").alias("code_b"), F.col("shared_m2").alias("overlap_m2"), share.alias("overlap_share"))


def zone_overlaps_query(spark: SparkSession, root: str) -> DataFrame:
    return zone_overlaps(_zones(spark, root))


SIMPLIFY_TOLERANCE = 0.0001  # degrees

ENRICHED_COLUMNS = [
    "code_zone", "nom_zone", "type_zone", "population", "geom_wkt", "geom_simplifiee_wkt", "buffer_wkt",
    "centroide_lon", "centroide_lat", "aire_m2", "perimetre_m", "aire_km2",
    "bbox_minx", "bbox_miny", "bbox_maxx", "bbox_maxy", "nom_region", "code_region", "crs_calcul", "crs_stockage",
]
ENRICHED_TYPES = {
    "population": "bigint",
    **{c: "double" for c in ["centroide_lon", "centroide_lat", "aire_m2", "perimetre_m", "aire_km2",
                              "bbox_minx", "bbox_miny", "bbox_maxx", "bbox_maxy"]},
}


def simplified_outlines(zones: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE, geom_col: str = "repaired") -> DataFrame:
    """(zid, geom_simplifiee_wkt): the simplified repaired outline in WGS84."""
    from stockyard.operators.simplify import simplify

    simp = cut_lineage(simplify(zones.select("zid", geom_col), "zid", geom_col, tolerance))
    return simp.select(
        "zid",
        F.when(F.size("simplified") == 0, F.lit("POLYGON EMPTY"))
        .otherwise(G.to_wkt(F.col("simplified"), F.size("simplified") > 1, 6, True))
        .alias("geom_simplifiee_wkt"),
    )


def zone_simplified(zones: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE, geom_col: str = "repaired") -> DataFrame:
    """Zones with ``geom_simplifiee_wkt``."""
    return zones.join(simplified_outlines(zones, tolerance, geom_col), "zid", "left")


def enrich(zones: DataFrame, regions: DataFrame | None, crs_metric: str = CRS_METRIC, crs_storage: str = CRS_STORAGE) -> DataFrame:
    """The twenty-column enriched record of each accepted zone (plus ``zid``)."""
    return enrich_repaired(repaired_zones(zones), regions, crs_metric, crs_storage)


def enrich_repaired(zones: DataFrame, regions: DataFrame | None, crs_metric: str = CRS_METRIC, crs_storage: str = CRS_STORAGE) -> DataFrame:
    """``enrich`` for zones that ``repaired_zones`` has prepared.

    Simplification, buffers and regions each read only the geometry they need
    from the repaired table, and meet the measured records in one place.
    """
    z = export_wkt(zone_measures(zones)).drop("geom", "repaired", "repaired_wkt", "metric")
    for part in (simplified_outlines(zones), buffer_outlines(zones), best_regions(zones, regions)):
        z = z.join(part, "zid", "left")
    return z.select(
        "zid",
        "code_zone", "nom_zone", "type_zone", "population",
        F.col("geom_wkt_out").alias("geom_wkt"),
        "geom_simplifiee_wkt", "buffer_wkt",
        "centroide_lon", "centroide_lat", "aire_m2", "perimetre_m", "aire_km2",
        "bbox_minx", "bbox_miny", "bbox_maxx", "bbox_maxy", "nom_region", "code_region",
        F.lit(crs_metric).alias("crs_calcul"), F.lit(crs_storage).alias("crs_stockage"),
    )


def zone_simplify_query(spark: SparkSession, root: str) -> DataFrame:
    z = zone_simplified(repaired_zones(_zones(spark, root)))
    return z.select("code_zone", "geom_wkt", "geom_simplifiee_wkt")


def zone_enrich_query(spark: SparkSession, root: str) -> DataFrame:
    return enrich(_zones(spark, root), read_regions(spark, root)).select(*ENRICHED_COLUMNS)
