"""Reports built on the profile and report populations: data quality, mixes, shares and cohorts.

Each public function takes ``(spark, source)`` and returns one result
DataFrame. Distinct counts that could be dominated by one hot key (the
walk-in account, the carrier bag product) are computed after a fold to
(group, key) pairs, so map-side partial aggregation collapses the hot key
before any shuffle by group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.operators import cleaning, lookups, quantiles
from segmint.operators.rollups import SEGMENT_KEYS
from segmint.plans import reports
from segmint.plans.profiles import RFM, ProfileRun
from segmint.plans.reports import ReportRun
from segmint.functions import rules
from segmint.sources.tables import load_tables

# Rows kept per micro segment by the top-customers report.
TOP_CUSTOMERS = 10
# Salt buckets used to split a large segment before ranking it.
TOP_SALT_BUCKETS = 64


def _profile(spark, source) -> ProfileRun:
    return ProfileRun(load_tables(spark, source))


def order_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Order header rows by defect and fate; all eleven checks, zero when none.

    Header rows are folded to one row per order and then to counts per customer id, so that
    the customer and staff tables meet one row per customer.
    """
    t = load_tables(spark, source)
    header = t.order_header
    merged = cleaning.merge_order_versions(header)
    delivered = header.agg(F.count(F.lit(1)).alias("delivered"))
    folded = merged.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for n, c in (
        ("distinct", F.col("versions")), ("current", (F.col("top_rows") == 1).cast("long")))])
    raw = F.col("defect").isNull() | F.col("defect").isin("no_date", "bad_date", "bad_total")
    per_customer = cleaning.validate_headers(header).groupBy("customer_id").agg(
        *[F.count_if(F.col("defect") == d).alias(d) for d in cleaning.HEADER_DEFECTS],
        F.count_if(F.col("defect").isNull()).alias("good"), F.count_if(raw).alias("raw"))
    known = t.customer_detail.select("customer_id", F.lit(True).alias("known"))
    staff = cleaning.staff_ids(t.employee_detail).withColumn("is_staff", F.lit(True))
    # Ids that are null match neither table; a null id only comes with a defect.
    fates = per_customer.join(known, "customer_id", "left").join(staff, "customer_id", "left")
    known, staff = F.col("known").isNotNull(), F.col("is_staff").isNotNull()
    counts = fates.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for n, c in (
        *[(d, F.col(d)) for d in cleaning.HEADER_DEFECTS],
        ("unknown_customer", F.when(~known, F.col("good"))),
        ("staff", F.when(known & staff, F.col("raw"))),
        ("clean", F.when(known & ~staff, F.col("good"))))])
    total = lambda frame, name: frame.select(name).scalar()
    report = counts.select(
        total(delivered, "delivered").alias("delivered"),
        (total(delivered, "delivered") - total(folded, "distinct")).alias("repeat"),
        (total(folded, "distinct") - total(folded, "current")).alias("superseded"), *counts.columns)
    checks = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("row_count")) for c in report.columns])
    return report.select(F.explode(checks).alias("c")).select("c.*")


def orphan_lines(spark: SparkSession, source: str) -> DataFrame:
    """Distinct lines whose order never arrived, with the money they carry."""
    lines = _profile(spark, source).lines
    return lines.where(F.col("defect") == "no_order").select("item_id", "order_id", "product_id", "amount")


def staff_purchase_audit(spark: SparkSession, source: str) -> DataFrame:
    """Orders and header spend of staff purchases excluded from profiles and reports."""
    r = _profile(spark, source)
    staff = cleaning.staff_orders(r.raw_orders, r.tables.employee_detail)
    valid = (F.col("total") > 0) & F.col("order_ts").isNotNull()
    return (staff.groupBy(F.col("customer_id").alias("employee_id"))
            .agg(F.count(F.lit(1)).cast("long").alias("orders"),
                 F.count_if(valid).cast("long").alias("valid_orders"),
                 F.coalesce(F.sum(F.when(valid, F.col("total"))), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                 F.max(F.when(valid, F.col("order_ts"))).alias("last_order_ts")))


def _customer_regions(r: ProfileRun) -> DataFrame:
    return lookups.region_lookup(r.tables.customer_detail, r.tables.state_region).select("customer_id", "region")


def region_segment_mix(spark: SparkSession, source: str) -> DataFrame:
    """Profiled customers per region and segment, with the share of the region's customers."""
    r = _profile(spark, source)
    seg = r.segments.select("customer_id", "trait_segment", "micro_segment")
    counts = (seg.join(_customer_regions(r), "customer_id", "left")
              .withColumn("region", F.coalesce("region", F.lit("others")))
              .groupBy("region", "trait_segment", "micro_segment")
              .agg(F.count(F.lit(1)).cast("long").alias("customers")))
    region_total = F.sum("customers").over(Window.partitionBy("region"))
    return counts.withColumn("share", F.col("customers").cast("double") / region_total.cast("double"))


def demographic_segment_mix(spark: SparkSession, source: str) -> DataFrame:
    """Profiled customers per income band, age band and trait segment, with mean monetary value."""
    prof = _profile(spark, source).labelled
    return (prof.groupBy("income_band", "age_band", "trait_segment")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.avg(F.col("monetary").cast("double")).alias("avg_monetary")))


def _fold_orders(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Report lines -> one row per (keys, customer, order) with its revenue."""
    return lines.groupBy(*keys, "customer_id", "order_id").agg(F.sum("amount").alias("revenue"))


def segment_revenue_share(spark: SparkSession, source: str) -> DataFrame:
    """Revenue, orders and customers per year and micro segment, with the share of the year's revenue."""
    lines = reports.run(spark, source).report_lines
    keys = ["year", "micro_segment"]
    per_customer = (_fold_orders(lines, keys).groupBy(*keys, "customer_id")
                    .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    out = (per_customer.groupBy(*keys)
           .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                F.sum("orders").cast("long").alias("orders"),
                F.count(F.lit(1)).cast("long").alias("customers")))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return out.withColumn("share", F.col("revenue").cast("double") / year_total.cast("double"))


def top_customers_per_segment(spark: SparkSession, source: str) -> DataFrame:
    """The highest-spending profiled customers of each micro segment (ties by customer id).

    A segment may hold a third of all customers, so it is never ranked in one
    task: customers are first ranked inside salted sub-groups, and only each
    sub-group's leaders are ranked again per segment.
    """
    prof = _profile(spark, source).segments.select("micro_segment", "customer_id", "monetary", "frequency", "recency")
    order = [F.col("monetary").desc(), F.col("customer_id").asc()]
    salted = prof.withColumn("_salt", F.pmod(F.xxhash64("customer_id"), F.lit(TOP_SALT_BUCKETS)))
    local = (salted.withColumn("_r", F.row_number().over(Window.partitionBy("micro_segment", "_salt").orderBy(*order)))
             .where(F.col("_r") <= TOP_CUSTOMERS))
    ranked = local.withColumn("seg_rank", F.row_number().over(Window.partitionBy("micro_segment").orderBy(*order)))
    return (ranked.where(F.col("seg_rank") <= TOP_CUSTOMERS)
            .select("micro_segment", F.col("seg_rank").cast("int"), "customer_id", "monetary", "frequency", "recency"))


def channel_mix_by_region_year(spark: SparkSession, source: str) -> DataFrame:
    """Clean orders and header revenue per region, year and channel as delivered."""
    r = _profile(spark, source)
    run = ReportRun(r.tables, profile=r)
    orders = (r.clean_orders.withColumn("state_key", reports.state_key())
              .join(run.regions, "state_key", "left")
              .withColumn("region", F.coalesce("region", F.lit("others"))))
    return (orders.groupBy("region", "year", F.coalesce("channel", F.lit("unknown")).alias("channel"))
            .agg(F.count(F.lit(1)).cast("long").alias("orders"),
                 F.sum("total").cast("decimal(28,2)").alias("revenue")))


def first_purchase_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Customers by year of first clean order, with activity and spend in each later year."""
    clean = _profile(spark, source).clean_orders
    per_year = clean.groupBy("customer_id", "year").agg(F.count(F.lit(1)).alias("orders"),
                                                        F.sum("total").alias("revenue"))
    first = per_year.groupBy("customer_id").agg(F.min("year").alias("first_year"))
    tagged = per_year.join(first, "customer_id")
    sizes = first.groupBy("first_year").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    activity = (tagged.groupBy("first_year", "year")
                .agg(F.count(F.lit(1)).cast("long").alias("active_customers"),
                     F.sum("orders").cast("long").alias("orders"),
                     F.sum("revenue").cast("decimal(28,2)").alias("revenue")))
    return (activity.join(sizes, "first_year")
            .select(F.col("first_year").cast("int"), F.col("year").cast("int"), "cohort_size",
                    "active_customers", "orders", "revenue"))


def _product_fold(spark, source) -> DataFrame:
    lines = _profile(spark, source).profile_lines
    return lines.groupBy("product_id", "customer_id").agg(F.count(F.lit(1)).alias("lines"),
                                                          F.sum("amount").alias("revenue"))


def product_customer_reach(spark: SparkSession, source: str) -> DataFrame:
    """Per product: distinct customers, profile lines and revenue."""
    return (_product_fold(spark, source).groupBy("product_id")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.sum("lines").cast("long").alias("lines"),
                 F.sum("revenue").cast("decimal(28,2)").alias("revenue")))


def approx_product_reach(spark: SparkSession, source: str) -> DataFrame:
    """Per product: approximate distinct customers (a HyperLogLog sketch), exact lines and revenue."""
    lines = _profile(spark, source).profile_lines
    return (lines.groupBy("product_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", 14)).cast("double").alias("customers_est"),
                 F.count(F.lit(1)).cast("long").alias("lines"),
                 F.sum("amount").cast("decimal(28,2)").alias("revenue")))


def segment_value_summary(spark: SparkSession, source: str) -> DataFrame:
    """Size and value of each micro segment of the fresh profiles."""
    r = _profile(spark, source)
    df = r.segments.select("customer_id", "micro_segment", "recency", "frequency", "monetary") \
        .join(r.value_metrics.select("customer_id", "lifetime_value"), "customer_id")
    return (df.groupBy("micro_segment")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.avg(F.col("recency").cast("double")).alias("avg_recency"),
                 F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
                 F.sum("monetary").cast("decimal(28,2)").alias("monetary"),
                 F.avg("lifetime_value").alias("avg_lifetime_value")))


def segment_migration(spark: SparkSession, source: str) -> DataFrame:
    """Customers moving between the stored micro segment snapshot and the fresh one."""
    r = _profile(spark, source)
    old = r.tables.segment_traits.select("customer_id", F.col("micro_segments").alias("old"), F.lit(True).alias("_o"))
    new = r.segments.select("customer_id", F.col("micro_segment").alias("new"), F.lit(True).alias("_n"))
    both = old.join(new, "customer_id", "full")
    old_seg = F.when(F.col("_o").isNull(), "absent").otherwise(F.coalesce("old", F.lit("unknown")))
    new_seg = F.when(F.col("_n").isNull(), "absent").otherwise(F.col("new"))
    return (both.groupBy(old_seg.alias("old_segment"), new_seg.alias("new_segment"))
            .agg(F.count(F.lit(1)).cast("long").alias("customers")))


def approx_rfm_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate quartiles of recency, frequency and monetary from mergeable sketches."""
    return quantiles.approx_quantiles(_profile(spark, source).customer_frame, RFM)


def approx_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """RFM scores and micro segments cut at approximate quartiles."""
    r = _profile(spark, source)
    q = {row["metric"]: (row["q25"], row["q50"], row["q75"])
         for row in quantiles.approx_quantiles(r.customer_frame, RFM).collect()}
    b = r.customer_frame
    scored = b.select("customer_id",
                      rules.quartile_score("recency", *q["recency"], best_high=False).alias("r_score"),
                      rules.quartile_score("frequency", *q["frequency"], best_high=True).alias("f_score"),
                      rules.quartile_score("monetary", *q["monetary"], best_high=True).alias("m_score"))
    return scored.select("*",
                         F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]).alias("rfm_code"),
                         rules.micro_segment().alias("micro_segment"))


def approx_segment_customers(spark: SparkSession, source: str) -> DataFrame:
    """Monthly rollup with approximate distinct customers and exact revenue and orders."""
    lines = reports.run(spark, source).report_lines
    keys = [*SEGMENT_KEYS, "year", "month_num"]
    per_order = _fold_orders(lines, keys)
    return (per_order.groupBy(*keys)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", 14)).cast("double").alias("customers_est"),
                 F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                 F.count(F.lit(1)).cast("long").alias("orders")))


def segment_list_changes(spark: SparkSession, source: str) -> DataFrame:
    """Customers whose published micro segment differs between a scope's two latest list versions.

    A version is one publication time of a (project, widget) scope. For each
    scope the latest and the previous version are compared customer by
    customer: ``moved`` (both present, different segment), ``entered`` (only
    in the latest) or ``left`` (only in the previous).
    """
    hist = load_tables(spark, source).segment_list_history
    scope = ["project_id", "widget_id"]
    versions = hist.select(*scope, "created_at").distinct()
    ranked = versions.withColumn("_v", F.dense_rank().over(Window.partitionBy(*scope).orderBy(F.col("created_at").desc())))
    tagged = (hist.join(ranked.where(F.col("_v") <= 2), [*scope, "created_at"], "inner")
              .groupBy(*scope, "_v", "customer_id").agg(F.min("micro_segment").alias("seg")))
    cur = tagged.where(F.col("_v") == 1).select(*scope, "customer_id", F.col("seg").alias("current_segment"),
                                               F.lit(True).alias("_c"))
    prev = tagged.where(F.col("_v") == 2).select(*scope, "customer_id", F.col("seg").alias("previous_segment"),
                                                F.lit(True).alias("_p"))
    has_prev = ranked.where(F.col("_v") == 2).select(*scope)
    both = cur.join(prev, [*scope, "customer_id"], "full").join(has_prev, scope, "left_semi")
    kind = (F.when(F.col("_p").isNull(), "entered").when(F.col("_c").isNull(), "left")
            .when(~F.col("previous_segment").eqNullSafe(F.col("current_segment")), "moved"))
    return (both.withColumn("change", kind).where(F.col("change").isNotNull())
            .select(*scope, "customer_id", "previous_segment", "current_segment", "change"))
