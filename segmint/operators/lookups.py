"""Dimension lookups: demographics per customer and the state-to-region lookup.

Both enforce their key rule with a check that raises: a customer with two
different demographic rows, or two state codes that normalise alike but name
different regions, would otherwise multiply customers or revenue in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.functions import rules
from segmint.functions.scalars import extract_income, normalize_state


class KeyConflict(ValueError):
    """A lookup key maps to two different values."""


def customer_demographics(cohort_profile: DataFrame, check: bool = True) -> DataFrame:
    """One demographic row per customer: income in thousands, income band and age band."""
    rows = cohort_profile.select("customer_id", "income_group", "age_group").distinct()
    if check:
        clash = rows.groupBy("customer_id").count().where(F.col("count") > 1).limit(1).collect()
        if clash:
            raise KeyConflict(f"customer {clash[0]['customer_id']!r} has different demographic rows")
    income = extract_income("income_group")
    return rows.select(
        "customer_id", "income_group",
        income.alias("income"),
        rules.income_band(income).alias("income_band"),
        "age_group",
        rules.age_band("age_group").alias("age_band"))


def lookup_keys(state_region: DataFrame) -> DataFrame:
    """Lookup rows with a code, keyed by the normalised code."""
    return (state_region.where(F.col("state_code").isNotNull())
            .select(normalize_state("state_code").alias("state_key"), "state_code", "region"))


def lookup_conflicts(state_region: DataFrame) -> DataFrame:
    """Normalised keys shared by several distinct lookup rows, flagged when they name different regions."""
    return (lookup_keys(state_region).distinct()
            .groupBy("state_key")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("state_code").alias("codes"),
                 F.count_distinct("region").alias("regions"))
            .where(F.col("rows") > 1)
            .select("state_key", F.col("codes").cast("long"), F.col("regions").cast("long"),
                    (F.col("regions") > 1).alias("conflict")))


def region_table(state_region: DataFrame, check: bool = True) -> DataFrame:
    """Normalised key -> region. Raises :class:`KeyConflict` on a key naming two regions."""
    keyed = lookup_keys(state_region)
    table = keyed.groupBy("state_key").agg(F.count_distinct("region").alias("regions"),
                                           F.max("region").alias("region"))
    if check:
        bad = table.where(F.col("regions") > 1).limit(1).collect()
        if bad:
            raise KeyConflict(f"state key {bad[0]['state_key']!r} names different regions")
    return table.select("state_key", "region")


def region_lookup(customer_detail: DataFrame, state_region: DataFrame, check: bool = True) -> DataFrame:
    """Each customer's normalised state key and region; ``others`` when null or unknown."""
    regions = region_table(state_region, check)
    key = F.when(F.col("state").isNull(), F.lit("others")).otherwise(normalize_state("state"))
    return (customer_detail.select("customer_id", key.alias("state_key"))
            .join(regions, "state_key", "left")
            .select("customer_id", "state_key", F.coalesce("region", F.lit("others")).alias("region")))
