import os

import pytest

from stockyard.operators.merge import merge_dimension
from stockyard.plans import star
from stockyard.plans import star_sql as sql
from stockyard.sources.versions import BucketedTable

from conftest import assert_rows_equal, duck

CASES = [
    ("dest2_merge", star.dest2_merge_query, sql.DEST2_MERGE_SQL),
    ("dest3_merge", star.dest3_merge_query, sql.DEST3_MERGE_SQL),
    ("dest4_merge", star.dest4_merge_query, sql.DEST4_MERGE_SQL),
    ("star_schema_load", star.star_schema_load_query, sql.STAR_SCHEMA_LOAD_SQL),
    ("dq_volume", star.dq_volume_query, sql.DQ_VOLUME_SQL),
    ("dq_volume_gap", star.dq_volume_gap_query, sql.DQ_VOLUME_GAP_SQL),
    ("dq_missing", star.dq_missing_query, sql.DQ_MISSING_SQL),
    ("dq_orphans", star.dq_orphans_query, sql.DQ_ORPHANS_SQL),
    ("dq_unique", star.dq_unique_query, sql.DQ_UNIQUE_SQL),
    ("dq_null_counts", star.dq_null_counts_query, sql.DQ_NULL_COUNTS_SQL),
    ("dq_blank", star.dq_blank_query, sql.DQ_BLANK_SQL),
    ("dq_too_long", star.dq_too_long_query, sql.DQ_TOO_LONG_SQL),
    ("dq_value_diff", star.dq_value_diff_query, sql.DQ_VALUE_DIFF_SQL),
    ("dq_idempotent", star.dq_idempotent_query, sql.DQ_IDEMPOTENT_SQL),
    ("dq_key_stability", star.dq_key_stability_query, sql.DQ_KEY_STABILITY_SQL),
    ("dq_foreign_keys", star.dq_foreign_keys_query, sql.DQ_FOREIGN_KEYS_SQL),
    ("dq_star_diff", star.dq_star_diff_query, sql.DQ_STAR_DIFF_SQL),
    ("dq_scorecard", star.dq_scorecard_query, sql.DQ_SCORECARD_SQL),
]


@pytest.mark.parametrize("name,query,ref", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, name, query, ref):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_rows_equal(query(spark, root).collect(), duck(root, ref), ordered=name == "dq_scorecard")


def test_expectation_rejects_unknown_comparator(spark):
    from stockyard.operators.quality import expectation_rows

    with pytest.raises(ValueError):
        expectation_rows(spark.range(1).selectExpr("1 AS x"), [("x", "almost", 1)])


def test_expectations_report(spark, sf001):
    rows = {(r["check_name"], r["comparator"]): r for r in star.dq_expectation_query(spark, sf001).collect()}
    assert rows[("dest2_null_pk", "zero")]["passed"]
    assert rows[("dest2_rows", "gte")]["passed"]
    assert not rows[("feed_customers_missing", "zero")]["passed"]


def test_planted_defects_are_caught(spark, tmp_path):
    """Each check catches the defect planted for it (rows made up for the test)."""
    feed = spark.createDataFrame(
        [("F1", "a", "C1", "Ann", "S1", "A1", "x", "y", "P1", "p"),
         ("F2", "b", "C2", "   ", "S2", "A1", "x", "y", "P1", "p"),
         ("F3", "c", None, "Bob", "S3", "A2", "x", "y", "P2", "q"),
         ("F4", "d", "C4", "N" * 256, None, "A2", "x", "y", "P2", "q")],
        "source11 string, source12 string, source21 string, source22 string, source23 string, "
        "source31 string, source32 string, source33 string, source41 string, source42 string",
    )
    dest2 = spark.createDataFrame(
        [("k1", "C1", "Ann", "S1"), ("k2", "C2", "Bea", "S2"), ("k2", "C9", "Old", None)],
        "dest2_cle_primaire_auto_incremente string, source21 string, source22 string, source23 string",
    )
    missing = {r["source21"] for r in star.dq_missing(feed, dest2).collect()}
    assert missing == {r["source21"] for r in feed.collect()} - {"C1", "C2", "C9"}
    assert {r["source21"] for r in star.dq_orphans(feed, dest2).collect()} == {"C9"}
    assert {(r["key_kind"], r["key_value"]) for r in star.dq_unique(dest2).collect()} == {("primary", "k2")}
    assert {r["table_name"]: r["n_blank"] for r in star.dq_blank(feed, dest2).collect()} == {"star_feed": 1, "dest2": 0}
    assert [(r["source21"], r["length"]) for r in star.dq_too_long(feed, dest2).collect()] == [("C4", 256)]
    assert [r["source21"] for r in star.dq_value_diff(feed, dest2).collect()] == ["C2"]
    assert star.dq_volume(feed, dest2).first()["status"] == "OK"
    merged = star.merge_dim(feed, dest2, star.CUSTOMERS)
    actions = {r["source21"]: r["action"] for r in merged.collect()}
    assert actions == {"C1": "unchanged", "C2": "update", "C9": "retained", "C4": "insert"}


def test_second_load_builds_on_the_first(spark, tmp_path):
    names = [f"source{i}" for i in (11, 12, 21, 22, 23, 31, 32, 33, 41, 42)]
    feed = lambda *rows: spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    row = lambda fact, customer: (fact, "OPEN", customer, "n", "s", "A", "a", "b", "P", "p")
    dest2 = spark.createDataFrame([], star.CUSTOMERS.schema())
    first = star.load_star(spark, feed(row("F1", "C1")), dest2, str(tmp_path))
    before = {r["source11"]: r["fact_pk"] for r in star.fact_with_business_keys(first).collect()}
    for _ in range(2):  # the repeat changes nothing
        second = star.load_star(spark, feed(row("F2", "C2")), dest2, str(tmp_path))
        after = {r["source11"]: (r["fact_pk"], r["source21"]) for r in star.fact_with_business_keys(second).collect()}
        assert {k: v[1] for k, v in after.items()} == {"F1": "C1", "F2": "C2"} and after["F1"][0] == before["F1"]
        assert second.dims["dest2"].count() == 2
    assert {r["source11"]: r["action"] for r in second.actions.collect()} == {"F1": "retained", "F2": "unchanged"}


def test_small_delivery_leaves_other_buckets_alone(spark, tmp_path):
    columns = "pk string, k string, v string"
    table = BucketedTable(spark, str(tmp_path / "fact"), "k", spark.createDataFrame([], columns).schema, 8)

    def deliver(rows):
        source = spark.createDataFrame(rows, "k string, v string")
        return table.merge(source, lambda current: merge_dimension(current, source, "k", "pk", "fact", ["v"]))

    deliver([(f"K{i}", "old") for i in range(100)])
    first = set(table.read().inputFiles())
    merged = deliver([("K7", "new")])
    second = set(table.read().inputFiles())
    assert len(first - second) == 1 and len(second - first) == 1
    assert {r["k"] for r in merged.where("action = 'update'").collect()} == {"K7"}
    now = {r["k"]: r["v"] for r in table.read().collect()}
    assert now == {f"K{i}": "new" if i == 7 else "old" for i in range(100)}
    assert {r["v"] for r in table.read(0).collect()} == {"old"}
    deliver([])
    assert set(table.read().inputFiles()) == second
    assert [(r["load_id"], r["files_added"], r["files_deleted"], r["records_added"]) for r in table.history(2).collect()] == [(2, 0, 0, 0), (1, 1, 1, 0)]
