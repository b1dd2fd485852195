"""Saving and publishing results: the stored profile table, customer lists and period tables.

The whole jobs live here too. ``segmentation_job`` validates the inputs,
quarantines bad order and line rows, replaces the stored profile table and
publishes the customer list as the scope's new active version;
``period_report_job`` publishes the four period tables. Every write goes to a
new version folder of a :class:`~segmint.sources.versioned.PublishStore` and
becomes visible with one commit record, after which the submission is
recorded as complete. A rerun of the same submission after a stop at any
point never publishes twice. Publishing writes only the new rows: earlier versions
of a scope turn inactive when the commit is read. The two jobs meet in the stored
profile table alone, so they can run in separate processes (``run_night``).
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG
from segmint.functions import rules
from segmint.operators.numbering import with_global_position
from segmint.operators.rollups import GRAINS, REPORT_COLUMNS
from segmint.plans.profiles import PROFILE_COLUMNS, ProfileRun
from segmint.plans.reports import ReportRun
from segmint.session import scratch_path, store_folder
from segmint.sources.tables import Tables, load_tables
from segmint.sources.versioned import PublishStore, StopRequested

SEGMENT_LIST = "segment_list"
CUSTOMER_LIST = "customer_list"
PROFILE_TABLE = "customer_profiles"
LIST_SCOPE = ["project_id", "widget_id"]
REPORT_SCOPE = ["project_id", "widget_id", "widget_name"]

SEGMENT_LIST_COLUMNS = ["project_id", "widget_id", "sno", "customer_id", "micro_segment", "trait_segment",
                        "loyalty_tier", "active", "created_at"]
CUSTOMER_LIST_COLUMNS = ["project_id", "sno", "widget_id", "customer_id", "recency", "frequency", "monetary",
                         "product_range", "spend_band", "frequency_band", "range_band", "recency_band",
                         "calendar_affinity", "growth_band", "loyalty_tier", "trait_segment", "age_band",
                         "income_band", "segment_order", "micro_segment"]
PERIOD_TABLE_COLUMNS = ["project_id", "widget_id", "widget_name", "grain", *REPORT_COLUMNS[1:], "active"]

# Registered examples publish into this scope.
EXAMPLE_PROJECT = "prj-7f3a91c2"
EXAMPLE_WIDGET_NAME = "segment-periods"

# Points at which a run may be stopped, in execution order.
STOP_POINTS = ("after_quarantine", "after_profiles", "after_list", "after_commit")


def period_table(grain: str) -> str:
    return f"period_{grain}"


def _stop(stop_at, point):
    if stop_at == point:
        raise StopRequested(point)


def _run_time():
    return datetime.now(timezone.utc)


def import_history(store: PublishStore, history: DataFrame, submission_id: str = "import") -> None:
    """Seed the published customer list with earlier published rows, one version per scope."""
    if store.committed_submission(submission_id):
        return
    entries = store.write_version(SEGMENT_LIST, history.select(*SEGMENT_LIST_COLUMNS), LIST_SCOPE)
    store.commit(entries, submission_id)


def numbered_by_customer(df: DataFrame) -> DataFrame:
    """Zero-based ``sno`` in binary customer_id order, numbered without a single-task window."""
    return with_global_position(df, ["customer_id"], "sno")


def customer_list_rows(profile_rows: DataFrame, project_id: str, widget_id: str) -> DataFrame:
    """The 20-column published customer list of one scope."""
    numbered = numbered_by_customer(profile_rows)
    return numbered.select(
        F.lit(project_id).alias("project_id"), "sno", F.lit(widget_id).alias("widget_id"),
        "customer_id", "recency", "frequency", "monetary", "product_range", "spend_band", "frequency_band",
        "range_band", "recency_band", "calendar_affinity", "growth_band", "loyalty_tier", "trait_segment",
        "age_band", "income_band", rules.segment_order("trait_segment").alias("segment_order"), "micro_segment",
        F.lit("Y").alias("active"))


def segment_list_rows(list_rows: DataFrame, created_at) -> DataFrame:
    """The history-shaped rows (labels, tier, numbering) of a customer list version."""
    return list_rows.select("project_id", "widget_id", "sno", "customer_id", "micro_segment", "trait_segment",
                            "loyalty_tier", "active", F.lit(created_at).cast("timestamp").alias("created_at"))


def _profile_rows(run: ProfileRun) -> DataFrame:
    """Profiles plus the income band, as published."""
    return run.labelled_with_tier


def _store(spark: SparkSession, store_root: str | None) -> PublishStore:
    return PublishStore(spark, store_root or scratch_path(spark, "publish"))


def _tables(spark: SparkSession, source: str | Tables) -> Tables:
    return source if isinstance(source, Tables) else load_tables(spark, source)


def run_segmentation(spark: SparkSession, source: str | Tables, store: PublishStore, project_id: str,
                     widget_id: str = DEFAULT_CONFIG.default_widget_id, submission_id: str | None = None,
                     stop_at: str | None = None) -> None:
    """The profile job for one scope.

    Every call publishes a new version; give the ``submission_id`` of a stopped run to resume that one.
    """
    submission_id = submission_id or uuid.uuid4().hex
    if store.committed_submission(submission_id):
        store.record_submission(submission_id)
        return
    run = ProfileRun(_tables(spark, source))
    entries = []
    entries += store.write_version("quarantine_orders", run.merged_orders.where(F.col("defect").isNotNull()), [], ())
    entries += store.write_version("quarantine_lines", run.lines.where(F.col("defect").isNotNull()), [], ())
    _stop(stop_at, "after_quarantine")
    profiles = _profile_rows(run)
    entries += store.write_version(PROFILE_TABLE, profiles.select(*PROFILE_COLUMNS), [], ())
    _stop(stop_at, "after_profiles")
    created_at = _run_time()
    list_rows = customer_list_rows(profiles, project_id, widget_id)
    entries += store.write_version(CUSTOMER_LIST, list_rows, LIST_SCOPE, (project_id, widget_id))
    entries += store.write_version(SEGMENT_LIST, segment_list_rows(list_rows, created_at).select(*SEGMENT_LIST_COLUMNS),
                                   LIST_SCOPE, (project_id, widget_id))
    _stop(stop_at, "after_list")
    store.commit(entries, submission_id)
    _stop(stop_at, "after_commit")
    store.record_submission(submission_id)


def run_period_report(spark: SparkSession, source: str | Tables, store: PublishStore, project_id: str, widget_id: str,
                      widget_name: str, submission_id: str | None = None, stop_at: str | None = None,
                      segments: DataFrame | None = None) -> None:
    """The report job: publish the four period tables of one scope together.

    Every call publishes a new version; give the ``submission_id`` of a stopped run to resume that one.
    """
    submission_id = submission_id or uuid.uuid4().hex
    if store.committed_submission(submission_id):
        store.record_submission(submission_id)
        return
    report = ReportRun(_tables(spark, source), segments).period_report
    scoped = report.select(F.lit(project_id).alias("project_id"), F.lit(widget_id).alias("widget_id"),
                           F.lit(widget_name).alias("widget_name"), *REPORT_COLUMNS, F.lit("Y").alias("active"))
    entries = []
    for i, grain in enumerate(GRAINS):
        rows = scoped.where(F.col("grain") == grain)
        entries += store.write_version(period_table(grain), rows.select(*PERIOD_TABLE_COLUMNS), REPORT_SCOPE,
                                       (project_id, widget_id, widget_name))
        if i == 1:
            _stop(stop_at, "after_list")
    store.commit(entries, submission_id)
    _stop(stop_at, "after_commit")
    store.record_submission(submission_id)


def run_night(spark: SparkSession, source: str | Tables, store_root: str, project_id: str, widget_id: str,
              widget_name: str, submission_id: str) -> None:
    """Profile job, then report job on the labels of the stored profile table, in one lasting store.

    The jobs are recorded as ``<submission_id>/list`` and ``<submission_id>/periods``, each after its
    publish; a rerun after a stop goes on where the first run ended.
    """
    run_segmentation(spark, source, PublishStore(spark, store_root), project_id, widget_id, f"{submission_id}/list")
    store = PublishStore(spark, store_root)  # the report knows only what the folder holds
    segments = store.current(PROFILE_TABLE).select("customer_id", "trait_segment", "micro_segment")
    run_period_report(spark, source, store, project_id, widget_id, widget_name, f"{submission_id}/periods", segments=segments)


def night_summary(store: PublishStore, submission_id: str) -> DataFrame:
    """``table_name, active, row_count, revenue`` of the five tables that one night published; 0 for an empty version."""
    def of(name: str, table: str, job: str, money: str) -> DataFrame:
        active = "Y" if store.is_active(table, f"{submission_id}/{job}") else "N"
        return store.published(table, f"{submission_id}/{job}").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(money), F.lit(0)).cast("decimal(28,2)").alias("revenue")).select(
            F.lit(name).alias("table_name"), F.lit(active).alias("active"), "row_count", "revenue")

    out = of("list", CUSTOMER_LIST, "list", "monetary")
    for grain in GRAINS:
        out = out.unionByName(of(grain, period_table(grain), "periods", "revenue"))
    return out


def published_period_rows(store: PublishStore, project_id: str, widget_id: str, widget_name: str) -> DataFrame:
    """The active rows of the four period tables of one scope, with their grain."""
    out = None
    for grain in GRAINS:
        cur = store.published(period_table(grain))
        if cur is None:
            continue
        rows = cur.where((F.col("project_id") == project_id) & (F.col("widget_id") == widget_id)
                         & (F.col("widget_name") == widget_name) & (F.col("active") == "Y"))
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------------------------------
# Query results over a source folder (each publishes into a fresh store of its own)
# ---------------------------------------------------------------------------------------

def replace_profile_table(spark: SparkSession, source: str, store_root: str | None = None) -> DataFrame:
    """Store the customer profiles as the lasting profile table, replacing it whole; read it back."""
    store = PublishStore(spark, store_root or store_folder(spark))
    run = ProfileRun(load_tables(spark, source))
    entries = store.write_version(PROFILE_TABLE, run.profiles, [], ())
    store.commit(entries, "replace-profiles")
    back = store.current(PROFILE_TABLE)
    return back.select("customer_id", "recency", "frequency", "monetary", "micro_segment", "trait_segment",
                       "loyalty_tier")


def publish_supersede(spark: SparkSession, source: str, store_root: str | None = None) -> DataFrame:
    """Publish the stored segment snapshot as a new version of one scope over the list history."""
    t = load_tables(spark, source)
    store = _store(spark, store_root)
    import_history(store, t.segment_list_history)
    widget_id = DEFAULT_CONFIG.default_widget_id
    snapshot = t.segment_traits.select("customer_id", F.col("micro_segments").alias("micro_segment"),
                                       F.col("traits_segment").alias("trait_segment"))
    numbered = numbered_by_customer(snapshot)
    rows = numbered.select(F.lit(EXAMPLE_PROJECT).alias("project_id"), F.lit(widget_id).alias("widget_id"),
                           "sno", "customer_id", "micro_segment", "trait_segment",
                           F.lit(None).cast("string").alias("loyalty_tier"), F.lit("Y").alias("active"),
                           F.lit(_run_time()).cast("timestamp").alias("created_at"))
    entries = store.write_version(SEGMENT_LIST, rows.select(*SEGMENT_LIST_COLUMNS), LIST_SCOPE, (EXAMPLE_PROJECT, widget_id))
    store.commit(entries, "publish-snapshot")
    return store.published(SEGMENT_LIST).select(*SEGMENT_LIST_COLUMNS)


def publish_customer_list(spark: SparkSession, source: str, store_root: str | None = None) -> DataFrame:
    """Publish the 20-column customer list of one scope; return the new active rows."""
    store = _store(spark, store_root)
    widget_id = DEFAULT_CONFIG.default_widget_id
    run_segmentation(spark, source, store, EXAMPLE_PROJECT, widget_id)
    cur = store.published(CUSTOMER_LIST)
    return cur.where((F.col("project_id") == EXAMPLE_PROJECT) & (F.col("widget_id") == widget_id)
                     & (F.col("active") == "Y")).select(*CUSTOMER_LIST_COLUMNS, "active")


def segmentation_job(spark: SparkSession, source: str, store_root: str | None = None) -> DataFrame:
    """The whole profile job over the list history; returns the published list afterwards."""
    store = _store(spark, store_root)
    import_history(store, load_tables(spark, source).segment_list_history)
    run_segmentation(spark, source, store, EXAMPLE_PROJECT)
    return store.published(SEGMENT_LIST).select(*SEGMENT_LIST_COLUMNS)


def segmentation_job_restart(spark: SparkSession, source: str, store_root: str | None = None,
                             stop_at: str = "after_list") -> DataFrame:
    """The profile job stopped once at ``stop_at``, then rerun; equals one clean run."""
    store = _store(spark, store_root)
    import_history(store, load_tables(spark, source).segment_list_history)
    submission_id = uuid.uuid4().hex
    try:
        run_segmentation(spark, source, store, EXAMPLE_PROJECT, submission_id=submission_id, stop_at=stop_at)
    except StopRequested:
        pass
    run_segmentation(spark, source, store, EXAMPLE_PROJECT, submission_id=submission_id)
    return store.published(SEGMENT_LIST).select(*SEGMENT_LIST_COLUMNS)


def _period_job(spark, source, store_root, stop_at=None) -> DataFrame:
    store = _store(spark, store_root)
    widget_id = DEFAULT_CONFIG.default_widget_id
    submission_id = uuid.uuid4().hex
    if stop_at:
        try:
            run_period_report(spark, source, store, EXAMPLE_PROJECT, widget_id, EXAMPLE_WIDGET_NAME,
                              submission_id=submission_id, stop_at=stop_at)
        except StopRequested:
            pass
    run_period_report(spark, source, store, EXAMPLE_PROJECT, widget_id, EXAMPLE_WIDGET_NAME,
                      submission_id=submission_id)
    return published_period_rows(store, EXAMPLE_PROJECT, widget_id, EXAMPLE_WIDGET_NAME)


def publish_period_tables(spark: SparkSession, source: str, store_root: str | None = None) -> DataFrame:
    """Publish the four period tables of one scope; return their new rows with grain."""
    return _period_job(spark, source, store_root).select(*PERIOD_TABLE_COLUMNS)


def period_report_job(spark: SparkSession, source: str, store_root: str | None = None) -> DataFrame:
    """The whole report job; returns the new active rows of the four period tables."""
    rows = _period_job(spark, source, store_root)
    return rows.select("project_id", "widget_id", "widget_name", "active", *REPORT_COLUMNS)


def period_report_job_restart(spark: SparkSession, source: str, store_root: str | None = None,
                              stop_at: str = "after_list") -> DataFrame:
    """The report job stopped between two of the four tables, then rerun."""
    rows = _period_job(spark, source, store_root, stop_at=stop_at)
    return rows.select("project_id", "widget_id", "widget_name", "active", *REPORT_COLUMNS)


#: The first of two nights in :func:`nightly_segmentation_runs` sees the orders loaded before this time.
SECOND_NIGHT = "2020-01-01 00:00:00+00:00"


def nightly_segmentation_runs(spark: SparkSession, source: str, store_root: str | None = None) -> DataFrame:
    """Both jobs on two successive nights of growing data; what each night published, as read back after the second.

    One row per night and table. The nights share nothing but the lasting store.
    """
    root = store_root or store_folder(spark)
    tables, run = load_tables(spark, source), uuid.uuid4().hex
    early = tables.replaced(order_header=tables.order_header.where(F.col("loaded_at") < F.lit(SECOND_NIGHT).cast("timestamp")))
    for night, received in ((1, early), (2, tables)):
        run_night(spark, received, root, EXAMPLE_PROJECT, DEFAULT_CONFIG.default_widget_id, EXAMPLE_WIDGET_NAME, f"{run}/{night}")
    first, second = (night_summary(PublishStore(spark, root), f"{run}/{night}").select(
        F.lit(night).alias("night"), "table_name", "active", "row_count", "revenue")
        for night in (1, 2))
    return first.unionByName(second)
