"""Publishing: superseding, empty versions, other scopes untouched, and restarts at every stop point."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from segmint.plans import publishing
from segmint.plans.reports import ReportRun
from segmint.sources.tables import load_tables
from segmint.sources.versioned import PublishStore, StopRequested
from tests.conftest import scale_dir

HISTORY_SCHEMA = ("project_id string, widget_id string, sno bigint, customer_id string, micro_segment string, "
                  "trait_segment string, loyalty_tier string, active string, created_at timestamp")
T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _history(spark):
    # made-up published rows for the test: three scopes of two projects
    rows = [("p1", "SEGLIST", 0, "CU1", "Failed", "Core", None, "Y", T0),
            ("p1", "SEGLIST", 1, "CU2", "Failed", "Core", "Low Loyalty", None, T0),
            ("p2", "SEGLIST", 0, "CU1", "Best Customer", "Core", None, "Y", T0),
            ("p1", "OTHER", 0, "CU3", "Failed", "Core", None, "Y", T0)]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _store(spark):
    return PublishStore(spark, tempfile.mkdtemp(prefix="store-"))


def _key(df):
    return sorted(tuple(r) for r in df.drop("created_at", "loyalty_tier").collect())


def _publish(store, rows, scope, submission):
    entries = store.write_version(publishing.SEGMENT_LIST, rows.withColumn("active", F.lit("Y")), publishing.LIST_SCOPE, scope)
    store.commit(entries, submission)


def test_a_new_version_flags_only_its_scope_and_copies_nothing(spark):
    store = _store(spark)
    publishing.import_history(store, _history(spark))
    before = store.published(publishing.SEGMENT_LIST)
    assert _key(before) == _key(_history(spark))  # a null flag stays null
    new = _history(spark).where("customer_id = 'CU3'").withColumn("widget_id", F.lit("SEGLIST"))
    entries = store.write_version(publishing.SEGMENT_LIST, new, publishing.LIST_SCOPE, ("p1", "SEGLIST"))
    # written but not committed: readers still see the old version
    assert _key(store.published(publishing.SEGMENT_LIST)) == _key(before)
    store.commit(entries, "s1")
    after = store.published(publishing.SEGMENT_LIST)
    others = "project_id = 'p2' OR widget_id = 'OTHER'"
    assert _key(after.where(others)) == _key(_history(spark).where(others))
    scope = after.where("project_id = 'p1' AND widget_id = 'SEGLIST'").collect()
    assert sorted(r.active for r in scope) == ["N", "N", "Y"]
    (table, key, version), = entries
    assert spark.read.parquet(store.version_path(table, key, version)).count() == 1


def test_empty_version_is_valid(spark):
    store = _store(spark)
    publishing.import_history(store, _history(spark))
    _publish(store, _history(spark).limit(0), ("p2", "SEGLIST"), "empty")
    rows = store.published(publishing.SEGMENT_LIST).where("project_id = 'p2'").collect()
    assert [r.active for r in rows] == ["N"]
    assert store.is_active(publishing.SEGMENT_LIST, "empty")


def test_nights_share_only_the_stored_profile_table(spark):
    """The second night runs in a session of its own and finds what the first one stored."""
    root, tables = tempfile.mkdtemp(prefix="nights-"), load_tables(spark, scale_dir("sf0.001"))
    early = tables.replaced(order_header=tables.order_header.where("loaded_at < '2017-01-01'"))
    publishing.run_night(spark, early, root, "p", "w", "n", "first")
    other = spark.newSession()
    stored = PublishStore(other, root).current(publishing.PROFILE_TABLE)
    labels = stored.select("customer_id", "trait_segment", "micro_segment")
    want = ReportRun(early, labels).period_report.select("grain", "sno", "customers", "revenue").collect()
    rows = publishing.published_period_rows(PublishStore(other, root), "p", "w", "n").select("grain", "sno", "customers", "revenue")
    assert sorted(rows.collect()) == sorted(want)
    publishing.run_night(other, scale_dir("sf0.001"), root, "p", "w", "n", "second")
    nights = {n: publishing.night_summary(PublishStore(other, root), n).collect() for n in ("first", "second")}
    for night, active in (("first", "N"), ("second", "Y")):
        assert [r.table_name for r in nights[night]] == ["list", "year", "quarter", "month", "week"]
        assert {r.active for r in nights[night]} == {active}
        assert len({r.revenue for r in nights[night][1:]}) == 1
    assert nights["first"][0].row_count == stored.count() < nights["second"][0].row_count
    assert PublishStore(other, root).submissions().count() == 4


def test_a_night_without_orders_publishes_empty_versions(spark):
    root, tables = tempfile.mkdtemp(prefix="nights-"), load_tables(spark, scale_dir("sf0.001"))
    publishing.run_night(spark, tables.replaced(order_header=tables.order_header.limit(0)), root, "p", "w", "n", "empty")
    found = publishing.night_summary(PublishStore(spark, root), "empty").collect()
    assert [(r.active, r.row_count, r.revenue) for r in found] == [("Y", 0, 0)] * 5


@pytest.fixture(scope="module")
def clean_run(spark):
    store = _store(spark)
    publishing.import_history(store, _history(spark))
    publishing.run_segmentation(spark, scale_dir("sf0.001"), store, "p1", submission_id="s")
    return _key(store.published(publishing.SEGMENT_LIST))


@pytest.mark.parametrize("stop_at", publishing.STOP_POINTS)
def test_restart_equals_one_clean_run(spark, clean_run, stop_at):
    store = _store(spark)
    publishing.import_history(store, _history(spark))
    before = _key(store.published(publishing.SEGMENT_LIST))
    with pytest.raises(StopRequested):
        publishing.run_segmentation(spark, scale_dir("sf0.001"), store, "p1", submission_id="s", stop_at=stop_at)
    if stop_at != "after_commit":
        assert _key(store.published(publishing.SEGMENT_LIST)) == before
        assert store.submissions().count() == 0
    publishing.run_segmentation(spark, scale_dir("sf0.001"), store, "p1", submission_id="s")
    assert _key(store.published(publishing.SEGMENT_LIST)) == clean_run
    assert store.submissions().where("submission_id = 's'").count() >= 1
    active = store.published(publishing.SEGMENT_LIST).where("project_id = 'p1' AND widget_id = 'SEGLIST' AND active = 'Y'")
    assert active.select("created_at").distinct().count() == 1


def test_period_tables_switch_together(spark):
    store = _store(spark)
    with pytest.raises(StopRequested):
        publishing.run_period_report(spark, scale_dir("sf0.001"), store, "p", "w", "n", submission_id="r",
                                     stop_at="after_list")
    assert publishing.published_period_rows(store, "p", "w", "n") is None or \
        publishing.published_period_rows(store, "p", "w", "n").count() == 0
    publishing.run_period_report(spark, scale_dir("sf0.001"), store, "p", "w", "n", submission_id="r")
    rows = publishing.published_period_rows(store, "p", "w", "n")
    grains = {r.grain: r.n for r in rows.groupBy("grain").agg(F.count("*").alias("n")).collect()}
    assert set(grains) == {"year", "quarter", "month", "week"}
    publishing.run_period_report(spark, scale_dir("sf0.001"), store, "p", "w", "n", submission_id="r2")
    again = publishing.published_period_rows(store, "p", "w", "n")
    assert again.count() == rows.count()
    assert store.published("period_year").where("active = 'N'").count() == grains["year"]
