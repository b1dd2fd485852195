"""Exact and approximate quantiles over customer-grain metrics.

Exact quantiles use linear interpolation at position ``p * (n - 1)`` of the
sorted values. Spark's ``percentile`` keeps a value-count map of every
distinct value in one task, which cannot hold a monetary column with one
value per customer at scale. Here the values are globally numbered with a
range partitioning instead (see :mod:`segmint.operators.numbering`), and only
the two rows around each wanted position are fetched.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.operators.numbering import number_within_groups

QUANTILE_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("q25", T.DoubleType()),
    T.StructField("q50", T.DoubleType()),
    T.StructField("q75", T.DoubleType()),
])


def _long_form(df: DataFrame, metrics: list[str], key: str, group: str | None) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in metrics])
    group_value = F.col(group) if group else F.lit(0)
    return (df.select(key, group_value.alias("group"), F.explode(pairs).alias("p"))
            .select(F.struct("group", "p.metric").alias("of"), F.col("p.value").alias("value"), key)
            .where(F.col("value").isNotNull()))


def _interpolate(value_at, n: int, probs) -> list[float]:
    out = []
    for p in probs:
        h = p * (n - 1)
        lo, hi = value_at(math.floor(h)), value_at(math.ceil(h))
        out.append(lo + (h - math.floor(h)) * (hi - lo))
    return out


def exact_quantiles(df: DataFrame, metrics: list[str], key: str, probs=(0.25, 0.5, 0.75)) -> dict[str, list[float]]:
    """``{metric: [q(p) for p in probs]}``, exact with linear interpolation; None for a metric without values."""
    return exact_quantiles_by(df, None, metrics, key, probs).get(0) or {m: [None for _ in probs] for m in metrics}


def exact_quantiles_by(df: DataFrame, group: str | None, metrics: list[str], key: str,
                       probs=(0.25, 0.5, 0.75)) -> dict[object, dict[str, list[float]]]:
    """``{group value: {metric: [q(p) for p in probs]}}`` for all groups in one pass; None for a metric without values.

    Every value is numbered within its group and metric with one range partitioning, and
    only the rows around the wanted positions are fetched. ``key`` must be unique per row of
    a group; it breaks ties so equal values spread over several range partitions.
    """
    numbered, sizes = number_within_groups(_long_form(df, metrics, key, group), "of", ["value", key], name="rank")
    wanted = {(of, rank) for of, n in sizes.items() for p in probs for rank in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))}
    if not wanted:
        return {}
    schema = T.StructType([T.StructField("of", numbered.schema["of"].dataType), T.StructField("rank", T.LongType())])
    places = F.broadcast(df.sparkSession.createDataFrame(sorted(wanted), schema))
    found = {(r["of"], r["rank"]): r["value"] for r in numbered.join(places, ["of", "rank"]).collect()}
    out = {}
    for of, n in sizes.items():
        out.setdefault(of["group"], {m: [None for _ in probs] for m in metrics})[of["metric"]] = \
            _interpolate(lambda k, of=of: found[(of, k)], n, probs)
    return out


def quantile_frame(spark, values: dict[str, list[float]], metrics: list[str]) -> DataFrame:
    rows = [(m, *[None if v is None else float(v) for v in values[m]]) for m in metrics]
    return spark.createDataFrame(rows, QUANTILE_SCHEMA)


def approx_quantiles(df: DataFrame, metrics: list[str], probs=(0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from mergeable sketches: every value is one the metric takes.

    With ``accuracy`` A the rank error is at most n / A; the sketches are
    built per partition and merged, so no task sees all values.
    """
    aggs = [F.percentile_approx(F.col(m).cast("double"), list(probs), accuracy).alias(m) for m in metrics]
    wide = df.agg(*aggs)
    stacked = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("q")) for m in metrics])
    return (wide.select(F.explode(stacked).alias("s"))
            .select(F.col("s.metric").alias("metric"),
                    *[F.col("s.q")[i].alias(f"q{int(round(p * 100))}") for i, p in enumerate(probs)]))
