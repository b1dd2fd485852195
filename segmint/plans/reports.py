"""The report job: orders and stored segments -> four period rollups by segment and region.

Report lines are clean orders after the first report year with their
positive lines (a line without a product still counts), tagged with each
customer's stored trait and micro segment and the region of the customer's
state. Only the two segment columns are needed, so the report can run on
the stored snapshot or on freshly built profiles without the loyalty fit.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, SegmentationConfig
from segmint.functions import rules
from segmint.functions.scalars import calendar_columns, normalize_state
from segmint.operators import cleaning, lookups, rollups, totals
from segmint.operators.numbering import number_within_groups
from segmint.plans.profiles import ProfileRun
from segmint.sources.tables import Tables, load_tables

REPORT_LINE_COLUMNS = ["item_id", "order_id", "customer_id", "amount", "order_ts", "year", "quarter",
                       "month_num", "month", "week", "trait_segment", "micro_segment", "region"]


def stored_segments(segment_traits: DataFrame) -> DataFrame:
    """The stored snapshot as (customer, trait, micro) with both labels present."""
    return (segment_traits
            .where(F.col("traits_segment").isNotNull() & F.col("micro_segments").isNotNull())
            .select("customer_id", F.col("traits_segment").alias("trait_segment"),
                    F.col("micro_segments").alias("micro_segment")))


def state_key(state_col="state"):
    s = F.col(state_col)
    return F.when(s.isNull(), F.lit("others")).otherwise(normalize_state(s))


class ReportRun:
    """Report lines and rollups over one source folder and one segment assignment."""

    def __init__(self, tables: Tables, segments: DataFrame | None = None,
                 config: SegmentationConfig = DEFAULT_CONFIG, profile: ProfileRun | None = None):
        self.tables = tables
        self.spark = tables.spark
        self.config = config
        self.profile = profile or ProfileRun(tables, config)
        self._segments = segments

    @cached_property
    def segments(self) -> DataFrame:
        if self._segments is not None:
            return self._segments
        return stored_segments(self.tables.segment_traits)

    @cached_property
    def regions(self) -> DataFrame:
        return lookups.region_table(self.tables.state_region)

    @cached_property
    def report_orders(self) -> DataFrame:
        """Clean orders after the first report year, with segments and region attached."""
        first_day = f"{self.config.report_after_year + 1}-01-01 00:00:00"
        orders = self.profile.clean_orders.where(F.col("order_ts") >= F.lit(first_day).cast("timestamp_ntz"))
        tagged = orders.join(self.segments, "customer_id", "inner")
        tagged = (tagged.withColumn("state_key", state_key())
                  .join(self.regions, "state_key", "left")
                  .withColumn("region", F.coalesce("region", F.lit("others"))))
        parts = calendar_columns("order_ts")
        return tagged.select("order_id", "customer_id", "order_ts", *[c.alias(n) for n, c in parts.items()],
                             "trait_segment", "micro_segment", "region")

    @cached_property
    def report_lines(self) -> DataFrame:
        lines = self.profile.lines.where(F.col("defect").isNull() | (F.col("defect") == "no_product"))
        return (lines.select("item_id", "order_id", "amount")
                .join(self.report_orders, "order_id", "inner")
                .select(*REPORT_LINE_COLUMNS))

    @cached_property
    def customer_periods(self) -> DataFrame:
        """Revenue and orders per segment, region, customer and calendar week, folded before customers are joined."""
        return self.tagged(totals.period_sums(self.profile.headers, self.tables.order_detail, self.config))

    def tagged(self, sums: DataFrame) -> DataFrame:
        """Period sums of known customers with segments, without staff, and their region."""
        t = self.tables
        return (sums.join(cleaning.staff_ids(t.employee_detail), "customer_id", "left_anti")
                .join(t.customer_detail.select("customer_id", state_key().alias("state_key")), "customer_id")
                .join(self.segments, "customer_id")
                .join(self.regions, "state_key", "left")
                .select(*rollups.SEGMENT_KEYS[:2], F.coalesce("region", F.lit("others")).alias("region"),
                        *totals.PERIOD_KEYS, *totals.PERIOD_SUMS))

    def rollup(self, grain: str) -> DataFrame:
        return rollups.single_grain(self.customer_periods, grain)

    @cached_property
    def period_report(self) -> DataFrame:
        """All four grains, numbered within each grain and given the segment display rank."""
        return numbered_report(rollups.grains_from_customer_periods(self.customer_periods))


def numbered_report(rows: DataFrame) -> DataFrame:
    """Number rollup rows within each grain in display order and add the segment display rank."""
    order = ["trait_segment", "micro_segment", "region", "year", "quarter", "month", "month_num", "week"]
    numbered, _ = number_within_groups(rows, "grain", order, name="sno")
    return numbered.withColumn("segment_order", rules.segment_order("trait_segment")) \
        .select(*rollups.REPORT_COLUMNS)


def run(spark: SparkSession, source: str, segments: DataFrame | None = None) -> ReportRun:
    return ReportRun(load_tables(spark, source), segments)


def fresh_profile_segments(profile: ProfileRun) -> DataFrame:
    """Trait and micro segment of freshly built profiles (no loyalty fit needed)."""
    return profile.segments.select("customer_id", "trait_segment", "micro_segment")


# ---------------------------------------------------------------------------------------
# Query results over a source folder
# ---------------------------------------------------------------------------------------

def region_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Normalised state key and region of every customer."""
    t = load_tables(spark, source)
    return lookups.region_lookup(t.customer_detail, t.state_region)


def lookup_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Normalised state keys shared by several codes, flagged when they name different regions."""
    return lookups.lookup_conflicts(load_tables(spark, source).state_region)


def calendar_parts(spark: SparkSession, source: str) -> DataFrame:
    """Calendar year, quarter, month and ISO week of every order with a valid date."""
    headers = ProfileRun(load_tables(spark, source)).headers.where(F.col("order_ts").isNotNull())
    parts = calendar_columns("order_ts")
    return headers.select("order_id", *[parts[c].alias(c) for c in ("year", "quarter", "month_num", "month", "week")])


def report_lines(spark: SparkSession, source: str) -> DataFrame:
    """Report lines tagged with stored segments and region."""
    return run(spark, source).report_lines


def rollup_year(spark: SparkSession, source: str) -> DataFrame:
    """Customers, revenue and orders per segment, region and year."""
    return run(spark, source).rollup("year")


def rollup_quarter(spark: SparkSession, source: str) -> DataFrame:
    """Customers, revenue and orders per segment, region, year and quarter."""
    return run(spark, source).rollup("quarter")


def rollup_month(spark: SparkSession, source: str) -> DataFrame:
    """Customers, revenue and orders per segment, region, year and month."""
    return run(spark, source).rollup("month")


def rollup_week(spark: SparkSession, source: str) -> DataFrame:
    """Customers, revenue and orders per segment, region, calendar year and ISO week."""
    return run(spark, source).rollup("week")


def segment_period_report(spark: SparkSession, source: str) -> DataFrame:
    """All four rollups in one numbered table."""
    return run(spark, source).period_report


def profile_then_report(spark: SparkSession, source: str) -> DataFrame:
    """The period report on freshly built profile segments instead of the stored snapshot."""
    tables = load_tables(spark, source)
    profile = ProfileRun(tables)
    return ReportRun(tables, fresh_profile_segments(profile), profile=profile).period_report


def audit_counts(spark: SparkSession, source: str) -> DataFrame:
    """Distinct customers in report lines and customer ids among raw orders."""
    r = run(spark, source)
    report = r.report_lines.agg(F.count_distinct("customer_id").cast("long").alias("report_customers"))
    raw = r.profile.raw_orders.agg(F.count("customer_id").cast("long").alias("raw_order_customer_ids"))
    return report.select("report_customers", raw.scalar().alias("raw_order_customer_ids"))
