"""The profile job: order and line extracts -> one scored profile per customer.

:class:`ProfileRun` builds the populations lazily and materialises exactly
one customer-grain frame (checkpointed), which feeds the quartiles, the
population totals, the scaling statistics and the k-means fit. Dataset-wide
scalars (latest order time, year span, customer count, order rate,
quartiles) are single-row aggregates read once and applied as literals, so
the labelling stays one native projection.

Every public function taking ``(spark, source)`` returns one query result
over the tables in the ``source`` folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, SegmentationConfig
from segmint.functions import rules
from segmint.operators import cleaning, customers, lookups, loyalty, quantiles, totals
from segmint.session import cut_lineage, scratch_path, store_folder
from segmint.sources.tables import Tables, load_tables
from segmint.sources.versioned import PublishStore

RFM = ["recency", "frequency", "monetary"]

PROFILE_COLUMNS = [
    "customer_id", "recency", "frequency", "monetary", "product_range", "r_score", "f_score",
    "m_score", "rfm_code", "rfm_total", "micro_segment", "growth_pct", "spend_band",
    "frequency_band", "range_band", "recency_band", "channel_band", "calendar_affinity",
    "growth_band", "discount_offline", "discount_online", "trait_segment", "income", "age_band",
    "loyalty_tier",
]


def _ntz_literal(value):
    return F.lit(None).cast("timestamp_ntz") if value is None else F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _discount_ratio():
    spend, discount = F.col("monetary").cast("double"), F.col("discount").cast("double")
    return F.when(F.col("discount") == 0, F.lit(float("inf"))).otherwise(F.lit(100.0) * spend / discount)


class ProfileRun:
    """All intermediate populations and results of one profile computation."""

    def __init__(self, tables: Tables, config: SegmentationConfig = DEFAULT_CONFIG,
                 order_filter=None, customer_state: DataFrame | None = None):
        self.tables = tables
        self.spark = tables.spark
        self.config = config
        self.order_filter = order_filter
        self.customer_state = customer_state

    # -- populations -------------------------------------------------------------
    @cached_property
    def headers(self) -> DataFrame:
        return cleaning.validate_headers(self.tables.order_header)

    @cached_property
    def merged_orders(self) -> DataFrame:
        """:attr:`headers`, merged once and kept by order id for the steps that read them several times."""
        return cut_lineage(self.headers)

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.validate_lines(self.tables.order_detail, self.tables.order_header)

    @cached_property
    def raw_orders(self) -> DataFrame:
        return cleaning.customer_orders(self.headers, self.tables.customer_detail)

    @cached_property
    def non_staff_orders(self) -> DataFrame:
        return cleaning.exclude_employees(self.raw_orders, self.tables.employee_detail)

    @cached_property
    def clean_orders(self) -> DataFrame:
        clean = cleaning.clean_orders(self.non_staff_orders)
        return clean.where(self.order_filter) if self.order_filter is not None else clean

    @cached_property
    def profile_lines(self) -> DataFrame:
        return cleaning.profile_lines(self.lines, self.clean_orders)

    # -- dataset scalars -----------------------------------------------------------
    @cached_property
    def bounds_frame(self) -> DataFrame:
        return customers.dataset_bounds(self.profile_lines)

    @cached_property
    def bounds(self):
        """Latest order time and year span, read from the checkpointed customer frame."""
        row = self.customer_base.agg(F.max("last_ts").alias("latest_ts"),
                                     F.min("first_ts").alias("first_ts")).first()
        first_year = row["first_ts"].year if row["first_ts"] else None
        last_year = row["latest_ts"].year if row["latest_ts"] else None
        span = last_year - first_year if first_year is not None else None
        return {"latest_ts": row["latest_ts"], "first_year": first_year, "last_year": last_year, "span": span}

    @property
    def span(self):
        return self.bounds["span"]

    # -- customer grain ------------------------------------------------------------
    @cached_property
    def customer_base(self) -> DataFrame:
        """Checkpointed customer frame: RFM inputs, range, discount, month mix, first-year sales, channels.

        Recency needs the dataset's latest order time, which is read from
        this frame afterwards, so the populations are computed only once.
        """
        if self.customer_state is not None:
            return cut_lineage(self.customer_state)
        return cut_lineage(self.build_customer_base())

    def build_customer_base(self) -> DataFrame:
        """The customer-grain frame of :attr:`customer_base`, before it is materialised.

        Orders are folded per customer first; the customer tables are joined at that grain.
        """
        sums = totals.profile_sums(self.merged_orders, self.tables.order_detail, self.config, self.order_filter)
        return self.profiled_customers(totals.customer_frame(sums))

    def known_customers(self, rows: DataFrame) -> DataFrame:
        """Rows whose ``customer_id`` is a known customer."""
        return rows.join(self.tables.customer_detail.select("customer_id"), "customer_id", "left_semi")

    def profiled_customers(self, rows: DataFrame) -> DataFrame:
        """Rows of known customers who are not staff."""
        return self.known_customers(rows).join(cleaning.staff_ids(self.tables.employee_detail), "customer_id", "left_anti")

    @cached_property
    def customer_frame(self) -> DataFrame:
        """The customer frame with recency in whole days to the latest order."""
        latest = _ntz_literal(self.bounds["latest_ts"])
        return self.customer_base.withColumn(
            "recency", customers.whole_days_between(F.col("last_ts"), latest))

    @cached_property
    def population(self):
        return self.customer_base.agg(F.count(F.lit(1)).alias("customers"),
                                      F.sum("frequency").cast("long").alias("total_orders")).first()

    @cached_property
    def quartiles(self) -> dict:
        return quantiles.exact_quantiles(self.customer_frame, RFM, "customer_id", self.config.quantile_probs)

    # -- metrics -------------------------------------------------------------------
    def _metric_columns(self) -> dict:
        n = self.population["customers"] or 0
        total_orders = self.population["total_orders"] or 0
        rate = (total_orders / n) if n else None
        span = self.span
        m = F.col("monetary").cast("double")
        vpv = m / F.col("frequency").cast("double")
        apv = vpv / F.lit(float(n)) if n else F.lit(None).cast("double")
        acv = apv * F.lit(rate) if rate is not None else F.lit(None).cast("double")
        ltv = acv * F.lit(float(span) / 2.0) if span is not None else F.lit(None).cast("double")
        return {"value_per_visit": vpv, "discount_ratio": _discount_ratio(), "purchase_value": apv,
                "customer_value": acv, "lifetime_value": ltv}

    @cached_property
    def value_metrics(self) -> DataFrame:
        cols = self._metric_columns()
        return self.customer_base.select("customer_id", *[c.alias(k) for k, c in cols.items()])

    def _score_columns(self) -> dict:
        q = self.quartiles
        return {"r_score": rules.quartile_score("recency", *q["recency"], best_high=False),
                "f_score": rules.quartile_score("frequency", *q["frequency"], best_high=True),
                "m_score": rules.quartile_score("monetary", *q["monetary"], best_high=True)}

    @staticmethod
    def _code_columns() -> list:
        return [F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                         F.col("m_score").cast("string")).alias("rfm_code"),
                (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_total")]

    @cached_property
    def scores(self) -> DataFrame:
        scored = self.customer_frame.select("customer_id", *[c.alias(k) for k, c in self._score_columns().items()])
        return scored.select("*", *self._code_columns())

    def growth_pct(self):
        span = self.span
        if not span:
            return F.lit(None).cast("long")
        ratio = F.col("monetary").cast("double") / F.col("first_year_sales").cast("double")
        return F.bround(F.lit(100.0) * (F.pow(ratio, F.lit(1.0 / span)) - F.lit(1.0)), 0).cast("long")

    @cached_property
    def demographics(self) -> DataFrame:
        return lookups.customer_demographics(self.tables.cohort_profile)

    @cached_property
    def behaviour(self) -> DataFrame:
        """Every label that follows from a customer's own figures; neither quartiles nor demographics are read."""
        df = self.customer_frame.select(
            "*", _discount_ratio().alias("discount_ratio"),
            self.growth_pct().alias("growth_pct"),
            rules.spend_band().alias("spend_band"),
            rules.frequency_band().alias("frequency_band"),
            rules.range_band().alias("range_band"),
            rules.recency_band().alias("recency_band"),
            customers.online_share().alias("online_share"),
            rules.calendar_affinity(customers.MONTH_COLUMNS).alias("calendar_affinity"))
        df = df.select(
            "*",
            rules.channel_band("online_share").alias("channel_band"),
            rules.growth_band("growth_pct").alias("growth_band"))
        return df.select(
            "*",
            rules.discount_offline().alias("discount_offline"),
            rules.discount_online().alias("discount_online"),
            rules.trait_segment().alias("trait_segment"))

    @cached_property
    def segments(self) -> DataFrame:
        """:attr:`behaviour` with the quartile scores and the micro segment."""
        scored = self.behaviour.select("*", *[c.alias(k) for k, c in self._score_columns().items()])
        return scored.select("*", *self._code_columns(), rules.micro_segment().alias("micro_segment"))

    @cached_property
    def labelled(self) -> DataFrame:
        """Every profile column except the loyalty tier, one row per customer."""
        demo = self.demographics.select("customer_id", "income", "age_band")
        return self.segments.join(demo, "customer_id", "left").withColumn("income_band", rules.income_band("income"))

    # -- loyalty -------------------------------------------------------------------
    @cached_property
    def loyalty_model(self) -> loyalty.LoyaltyModel:
        return loyalty.fit_loyalty_model(self.value_metrics, k=self.config.clusters,
                                         seed=self.config.seed, max_iter=self.config.max_iter)

    def tier_column(self):
        cols = self._metric_columns()
        return loyalty.tier_expression(self.loyalty_model, {f: cols[f] for f, _ in loyalty.FEATURES})

    @cached_property
    def tiers(self) -> DataFrame:
        return self.customer_base.select("customer_id", self.tier_column().alias("loyalty_tier"))

    @cached_property
    def labelled_with_tier(self) -> DataFrame:
        """Every profile column and the published income band, one row per customer."""
        return self.labelled.withColumn("loyalty_tier", self.tier_column())

    @cached_property
    def profiles(self) -> DataFrame:
        return self.labelled_with_tier.select(*PROFILE_COLUMNS)


def run(spark: SparkSession, source: str, config: SegmentationConfig = DEFAULT_CONFIG) -> ProfileRun:
    return ProfileRun(load_tables(spark, source), config)


# ---------------------------------------------------------------------------------------
# Query results over a source folder
# ---------------------------------------------------------------------------------------

def _split_by_fate(spark: SparkSession, store_root: str | None, table: str, rows: DataFrame, good) -> tuple[DataFrame, DataFrame]:
    """Write good rows and quarantined ones side by side in one pass; both as read back."""
    store = PublishStore(spark, store_root or scratch_path(spark, "loads"))
    entries = store.write_version(table, rows.withColumn("fate", F.when(good, "valid").otherwise("quarantine")), ["fate"])
    store.commit(entries, f"load-{table}")
    back = store.written(entries)
    back = spark.createDataFrame([], rows.schema).withColumn("fate", F.lit("")) if back is None else back
    return tuple(back.where(F.col("fate") == fate).select(*rows.columns) for fate in ("valid", "quarantine"))


def upsert_orders(spark: SparkSession, source: str, store_root: str | None = None) -> DataFrame:
    """One current row per order: latest delivered version, version conflicts left out.

    Writes the merged orders with the version conflicts in quarantine, then
    returns the merged table as read back.
    """
    merged = cleaning.merge_order_versions(load_tables(spark, source).order_header)
    valid, _ = _split_by_fate(spark, store_root, "merged_orders", merged, F.col("top_rows") == 1)
    return valid.select("order_id", *cleaning.HEADER_VALUE_COLUMNS, "loaded_at", "versions")


def load_order_headers(spark: SparkSession, source: str, store_root: str | None = None) -> DataFrame:
    """Validated headers: parsed order time and the first defect of each order.

    Good rows are stored as valid orders and the others in quarantine with
    their defect; both are returned as read back.
    """
    valid, quarantine = _split_by_fate(spark, store_root, "orders", run(spark, source).headers, F.col("defect").isNull())
    return valid.unionByName(quarantine)


def load_order_lines(spark: SparkSession, source: str, store_root: str | None = None) -> DataFrame:
    """Validated distinct lines with the defect that keeps them out of profiles or reports.

    Valid lines and quarantined ones are stored apart and returned as read back.
    """
    valid, quarantine = _split_by_fate(spark, store_root, "lines", run(spark, source).lines, F.col("defect").isNull())
    return valid.unionByName(quarantine)


def customer_orders(spark: SparkSession, source: str) -> DataFrame:
    """Raw orders of known customers with the customer's state."""
    return run(spark, source).raw_orders


def exclude_employees(spark: SparkSession, source: str) -> DataFrame:
    """Raw orders without staff purchases."""
    return run(spark, source).non_staff_orders


def clean_orders(spark: SparkSession, source: str) -> DataFrame:
    """Non-staff orders of known customers with a positive total and a valid date."""
    return run(spark, source).clean_orders


def profile_lines(spark: SparkSession, source: str) -> DataFrame:
    """Valid lines with a product and a positive amount, attached to clean orders."""
    return run(spark, source).profile_lines


def dataset_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Latest order time, first and last year and the span of the profile lines."""
    return run(spark, source).bounds_frame


def customer_rfm(spark: SparkSession, source: str) -> DataFrame:
    """Recency, frequency and monetary value per customer.

    Only the line summary is needed; the dataset's latest order time is a
    scalar subquery over the same summary, evaluated once inside the plan.
    """
    r = run(spark, source)
    summary = customers.customer_lines_summary(r.profile_lines)
    latest = summary.agg(F.max("last_ts")).scalar()
    return customers.customer_rfm(summary, latest)


def customer_range_discount(spark: SparkSession, source: str) -> DataFrame:
    """Distinct products and total discount per customer."""
    return run(spark, source).build_customer_base().select("customer_id", "product_range", "discount")


def population_totals(spark: SparkSession, source: str) -> DataFrame:
    """Customers, total orders and orders per customer."""
    base = run(spark, source).build_customer_base()
    return (base.agg(F.count(F.lit(1)).alias("customers"), F.sum("frequency").cast("long").alias("total_orders"))
            .withColumn("rate", F.try_divide(F.col("total_orders").cast("double"), F.col("customers").cast("double"))))


def first_year_sales(spark: SparkSession, source: str) -> DataFrame:
    """Header totals in each customer's first year of clean orders."""
    r = run(spark, source)
    return r.profiled_customers(customers.first_year_sales(cleaning.clean_orders(cleaning.raw_order_headers(r.headers))))


def month_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Profile lines per customer and month of year, with the customer's line total."""
    return run(spark, source).build_customer_base().select("customer_id", *customers.MONTH_COLUMNS, "lines")


def channel_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Raw orders per customer in the exact Retail and Website channels."""
    r = run(spark, source)
    return r.known_customers(customers.channel_counts(cleaning.raw_order_headers(r.headers)))


def rfm_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Exact interpolated quartiles of recency, frequency and monetary."""
    r = run(spark, source)
    return quantiles.quantile_frame(spark, r.quartiles, RFM)


def rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Quartile scores, the RFM code and the total score per customer."""
    return run(spark, source).scores


def customer_value_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Value per visit, discount ratio, purchase, customer and lifetime value per customer."""
    return run(spark, source).value_metrics


def online_share(spark: SparkSession, source: str) -> DataFrame:
    """Website share of a customer's Retail and Website raw orders."""
    return run(spark, source).build_customer_base().select("customer_id", customers.online_share().alias("online_share"))


def spend_growth(spark: SparkSession, source: str) -> DataFrame:
    """Annualised growth of line spend over first-year header sales, in whole percent."""
    r = run(spark, source)
    return r.customer_base.select("customer_id", r.growth_pct().alias("growth_pct"))


def _behaviour(spark, source, *cols) -> DataFrame:
    return run(spark, source).behaviour.select("customer_id", *cols)


def micro_segment(spark: SparkSession, source: str) -> DataFrame:
    """Micro segment of each customer's RFM cell."""
    return run(spark, source).segments.select("customer_id", "rfm_code", "micro_segment")


def spend_band(spark: SparkSession, source: str) -> DataFrame:
    """Spend band of each customer's value per visit."""
    per_visit = F.col("monetary").cast("double") / F.col("frequency").cast("double")
    return _behaviour(spark, source, per_visit.alias("value_per_visit"), "spend_band")


def frequency_band(spark: SparkSession, source: str) -> DataFrame:
    """One-off, occasional or regular buyers."""
    return _behaviour(spark, source, "frequency", "frequency_band")


def range_band(spark: SparkSession, source: str) -> DataFrame:
    """Band of the number of distinct products bought."""
    return _behaviour(spark, source, "product_range", "range_band")


def recency_band(spark: SparkSession, source: str) -> DataFrame:
    """Active, dormant or lost."""
    return _behaviour(spark, source, "recency", "recency_band")


def channel_band(spark: SparkSession, source: str) -> DataFrame:
    """Offline or online habit from the online share."""
    return _behaviour(spark, source, "online_share", "channel_band")


def calendar_affinity(spark: SparkSession, source: str) -> DataFrame:
    """The month holding most of a customer's lines, if any holds more than half."""
    return _behaviour(spark, source, "calendar_affinity")


def growth_band(spark: SparkSession, source: str) -> DataFrame:
    """Stagnant, growing, declining or single-transaction growth."""
    return _behaviour(spark, source, "growth_pct", "growth_band")


def discount_habits(spark: SparkSession, source: str) -> DataFrame:
    """Discount habit of mainly offline and mainly online customers."""
    return _behaviour(spark, source, "discount_offline", "discount_online")


def trait_segment(spark: SparkSession, source: str) -> DataFrame:
    """Behavioural trait segment from the frequency, spend and range bands."""
    return _behaviour(spark, source, "trait_segment")


def _with_demographics(spark, source, *cols) -> DataFrame:
    r = run(spark, source)
    return r.customer_base.join(r.demographics, "customer_id", "left").select("customer_id", *cols)


def customer_demographics(spark: SparkSession, source: str) -> DataFrame:
    """One demographic row per customer with income, income band and age band."""
    return lookups.customer_demographics(load_tables(spark, source).cohort_profile)


def income_band(spark: SparkSession, source: str) -> DataFrame:
    """Income and income band of every profiled customer."""
    return _with_demographics(spark, source, "income", rules.income_band("income").alias("income_band"))


def age_band(spark: SparkSession, source: str) -> DataFrame:
    """Recoded age band of every profiled customer."""
    return _with_demographics(spark, source, "age_band")


def segment_order(spark: SparkSession, source: str) -> DataFrame:
    """Display rank of each stored trait segment label."""
    traits = load_tables(spark, source).segment_traits.select("traits_segment").distinct()
    return traits.select("traits_segment", rules.segment_order("traits_segment").alias("segment_order"))


def standardize_features(spark: SparkSession, source: str) -> DataFrame:
    """Z-scores of lifetime, purchase and customer value."""
    r = run(spark, source)
    return loyalty.standardize(r.value_metrics, loyalty.fit_scaling(r.value_metrics))


def kmeans_loyalty_clusters(spark: SparkSession, source: str) -> DataFrame:
    """k-means cluster of each customer and the coordinates of its centre."""
    r = run(spark, source)
    model = r.loyalty_model
    z = loyalty.standardize(r.value_metrics, model.scaling)
    centres = [c for _, c, _ in model.centres]
    return loyalty.clusters_frame(r.value_metrics, z, centres)


def loyalty_tier(spark: SparkSession, source: str) -> DataFrame:
    """Low, Medium or High Loyalty per customer."""
    return run(spark, source).tiers


def customer_profiles(spark: SparkSession, source: str, store_root: str | None = None) -> DataFrame:
    """The 25-column customer profile, saved as the stored profile table and read back.

    The new table becomes visible with one commit, replacing the previous
    version whole; readers never see a mix of the two.
    """
    store = PublishStore(spark, store_root or store_folder(spark))
    entries = store.write_version("customer_profiles", run(spark, source).profiles, [], ())
    store.commit(entries, f"profiles-{entries[0][2]}")
    return store.written(entries).select(*PROFILE_COLUMNS)
