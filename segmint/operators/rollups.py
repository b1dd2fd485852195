"""Period rollups of report lines: customers, revenue and orders by segment, region and period.

The four grains (year, quarter, month, week) come from one plan. It starts
from one row per (segment, region, calendar parts, customer), so orders become
a plain sum and distinct customers a plain count per grain. These rows are
fanned out to the four grains once, and the hot walk-in customer has collapsed
long before any shuffle by group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_KEYS = ["trait_segment", "micro_segment", "region"]
PERIODS = ["year", "quarter", "month", "month_num", "week"]

# Period columns of each grain, in numbering order after the segment keys.
GRAINS = {
    "year": ["year"],
    "quarter": ["year", "quarter"],
    "month": ["year", "month", "month_num"],
    "week": ["year", "week"],
}

REPORT_COLUMNS = ["grain", "sno", "trait_segment", "micro_segment", "region", "year", "quarter",
                  "month", "month_num", "week", "customers", "revenue", "orders", "segment_order"]


def grains_from_customer_periods(folded: DataFrame, grains=tuple(GRAINS)) -> DataFrame:
    """The rollups of every grain from the (segment, period parts, customer) fold."""
    variants = []
    for g in grains:
        keep = GRAINS[g]
        variants.append(F.struct(F.lit(g).alias("grain"),
                                 *[(F.col(p) if p in keep else F.lit(None).cast(folded.schema[p].dataType)).alias(p)
                                   for p in PERIODS]))
    fanned = folded.select(*SEGMENT_KEYS, "customer_id", "revenue", "orders",
                           F.explode(F.array(*variants)).alias("g"))
    fanned = fanned.select(*SEGMENT_KEYS, "customer_id", "revenue", "orders",
                           F.col("g.grain").alias("grain"), *[F.col(f"g.{p}").alias(p) for p in PERIODS])
    per_customer = (fanned.groupBy("grain", *SEGMENT_KEYS, *PERIODS, "customer_id")
                    .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders")))
    return (per_customer.groupBy("grain", *SEGMENT_KEYS, *PERIODS)
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                 F.sum("orders").cast("long").alias("orders")))


def single_grain(folded: DataFrame, grain: str) -> DataFrame:
    """One grain's rollup with exactly its own columns."""
    rows = grains_from_customer_periods(folded, (grain,))
    return rows.select(*SEGMENT_KEYS, *GRAINS[grain], "customers", "revenue", "orders")
