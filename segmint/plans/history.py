"""The stored history of customer segments: every customer's state as it stood at each year end.

Profile lines are folded once to one row per customer and year; a customer's state at a later
year end is the running total over these rows, so it is carried from year to year and nothing
is computed again from the lines. Scores at a year end use the latest order time and the
exact quartiles of that year end alone, which are all found in one pass over all dates.

The history is stored by date: rebuilding one date replaces only its rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.functions import rules
from segmint.functions.scalars import whole_days_between
from segmint.operators import customers, quantiles
from segmint.plans.profiles import RFM, ProfileRun
from segmint.session import cut_lineage, scratch_path
from segmint.sources.tables import load_tables
from segmint.sources.versioned import NO_VERSION, PublishStore

HISTORY_TABLE = "segment_history"
HISTORY_COLUMNS = ["as_of", "customer_id", *RFM, "rfm_code", "micro_segment", "trait_segment"]


def customer_years(lines: DataFrame) -> DataFrame:
    """Per customer and calendar year: last order time, orders, spend, and products first bought in that year."""
    orders = customers.order_level(lines).withColumn("year", F.year("order_ts"))
    sums = orders.groupBy("customer_id", "year").agg(
        F.max("order_ts").alias("last_ts"), F.count(F.lit(1)).alias("frequency"), F.sum("amount").alias("monetary"))
    first_bought = lines.groupBy("customer_id", "product_id").agg(F.min(F.year("order_ts")).alias("year"))
    products = first_bought.groupBy("customer_id", "year").agg(F.count(F.lit(1)).alias("product_range"))
    return sums.join(products, ["customer_id", "year"], "left")


def states_by_year(per_year: DataFrame) -> DataFrame:
    """One row per customer and year end from the customer's first year on, with totals up to that date.

    A state holds until the year before the customer's next active one, or the last year of all.
    ``per_year`` is read twice; it should be materialised.
    """
    order = Window.partitionBy("customer_id").orderBy("year")
    totals = per_year.select(
        "customer_id", "year", F.lead("year").over(order).alias("next_year"),
        F.max("last_ts").over(order).alias("last_ts"),
        F.sum("frequency").over(order).cast("long").alias("frequency"),
        F.sum("monetary").over(order).cast("decimal(28,2)").alias("monetary"),
        F.coalesce(F.sum("product_range").over(order), F.lit(0)).cast("long").alias("product_range"))
    last_year = per_year.agg(F.max("year")).scalar()
    held = F.sequence("year", F.coalesce(F.col("next_year") - 1, last_year))
    years = F.broadcast(per_year.select(F.col("year").alias("end_year")).distinct())  # one row per calendar year
    return totals.select("*", F.explode(held).alias("end_year")).join(years, "end_year").select(
        F.make_date("end_year", F.lit(12), F.lit(31)).alias("as_of"), "customer_id", "last_ts", "frequency", "monetary",
        "product_range")


def scored_states(states: DataFrame) -> DataFrame:
    """Recency, scores and segments of every state, measured within its own date."""
    latest = F.broadcast(states.groupBy("as_of").agg(F.max("last_ts").alias("latest_ts")))  # one row per date
    states = cut_lineage(states.join(latest, "as_of").withColumn(
        "recency", whole_days_between("last_ts", "latest_ts")).drop("last_ts", "latest_ts"))
    cuts = quantiles.exact_quantiles_by(states, "as_of", RFM, "customer_id")
    if not cuts:
        return states.select("as_of", "customer_id", *RFM, *[F.lit("").alias(c) for c in HISTORY_COLUMNS[-3:]])
    fields = ", ".join(f"{m}_{q} double" for m in RFM for q in ("q25", "q50", "q75"))
    table = states.sparkSession.createDataFrame(
        [(as_of, *[v for m in RFM for v in found[m]]) for as_of, found in cuts.items()], f"as_of date, {fields}")
    points = {m: [F.col(f"{m}_{q}") for q in ("q25", "q50", "q75")] for m in RFM}
    scored = states.join(F.broadcast(table), "as_of").select(
        "*", *[rules.quartile_score(m, *points[m], best_high=m != "recency").alias(f"{m[0]}_score") for m in RFM],
        rules.frequency_band().alias("frequency_band"), rules.spend_band().alias("spend_band"),
        rules.range_band().alias("range_band"))
    code = F.concat(*[F.col(f"{m[0]}_score").cast("string") for m in RFM])
    return scored.select("as_of", "customer_id", *RFM, code.alias("rfm_code"), rules.micro_segment().alias("micro_segment"),
                         rules.trait_segment().alias("trait_segment"))


def build_history(run: ProfileRun, as_of: date | None = None) -> DataFrame:
    """The states at all year ends, or at one of them."""
    lines = run.profile_lines
    if as_of is not None:
        lines = lines.where(F.year("order_ts") <= as_of.year)
    states = states_by_year(cut_lineage(customer_years(lines)))
    return scored_states(states if as_of is None else states.where(F.col("as_of") == F.lit(as_of)))


def store_history(store: PublishStore, rows: DataFrame, submission_id: str, as_of: date | None = None) -> None:
    """Make ``rows`` the stored history, or only that of ``as_of``; other dates then stay untouched.

    Dates that a whole history no longer has are emptied in the same commit.
    """
    if as_of is not None:
        store.commit(store.write_version(HISTORY_TABLE, rows, ["as_of"], (as_of,)), submission_id)
        return
    entries = store.write_version(HISTORY_TABLE, rows, ["as_of"])
    kept = {key for _, key, _ in entries}
    gone = store.versions(HISTORY_TABLE).where("latest").select("scope_key").distinct().collect()
    entries += [(HISTORY_TABLE, r.scope_key, NO_VERSION) for r in gone if r.scope_key not in kept]
    if entries:
        store.commit(entries, submission_id)


def segment_history_backfill(spark: SparkSession, source: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the history of all year ends, store it by date and return it as stored."""
    store = PublishStore(spark, store_root or scratch_path(spark, "history"))
    rows = build_history(ProfileRun(load_tables(spark, source)))
    store_history(store, rows, "backfill")
    stored = store.current(HISTORY_TABLE)
    return (rows.limit(0) if stored is None else stored).select(*HISTORY_COLUMNS)
