"""Loyalty tiers: standardised value features, k-means clusters and tier names.

The three value features (lifetime, purchase and customer value) are scaled
to z-scores with the population deviation, clustered with MLlib k-means
(k-means|| seeding, fixed seed), and the clusters are named Low, Medium and
High Loyalty by ascending centre. MLlib's result is finished with Lloyd
steps until the assignment is stable, so each centre is exactly the mean of
its members and every customer sits with its nearest centre.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint import config as C

# Feature column -> z-score column, in clustering order.
FEATURES = (("lifetime_value", "z_ltv"), ("purchase_value", "z_apv"), ("customer_value", "z_acv"))
CENTRE_COLUMNS = ("c_ltv", "c_apv", "c_acv")
# Clusters are ranked by their centre on this z column.
RANK_FEATURE = 1


@dataclass(frozen=True)
class Scaling:
    means: tuple
    stds: tuple


@dataclass(frozen=True)
class LoyaltyModel:
    """Scaling statistics and named centres, enough to assign tiers without refitting."""

    scaling: Scaling
    centres: tuple  # ((tier, (c_ltv, c_apv, c_acv), members), ...) lowest tier first


def fit_scaling(df: DataFrame) -> Scaling:
    aggs = []
    for feat, _ in FEATURES:
        aggs += [F.avg(feat).alias(f"mean_{feat}"), F.when(F.min(feat) == F.max(feat), 0.0).otherwise(F.stddev_pop(feat)).alias(f"std_{feat}")]
    row = df.agg(*aggs).first()
    return Scaling(tuple(row[f"mean_{f}"] for f, _ in FEATURES),
                   tuple(row[f"std_{f}"] for f, _ in FEATURES))


def standardize(df: DataFrame, scaling: Scaling, keep=("customer_id",)) -> DataFrame:
    """z = (x - mean) / population deviation; a constant feature gives 0."""
    cols = []
    for (feat, z), mean, std in zip(FEATURES, scaling.means, scaling.stds):
        if std is None or std == 0 or mean is None:
            cols.append(F.lit(0.0).alias(z))
        else:
            cols.append(((F.col(feat) - F.lit(mean)) / F.lit(std)).alias(z))
    return df.select(*keep, *cols)


def _sq_distance(centre) -> Column:
    return sum(((F.col(z) - F.lit(float(c))) ** 2 for (_, z), c in zip(FEATURES, centre)), F.lit(0.0))


def nearest(centres: list) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    if len(centres) <= 1:
        return F.lit(0)
    dists = [_sq_distance(c) for c in centres]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(centres)):
        closer = dists[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best


def _member_means(z: DataFrame, centres: list) -> list:
    rows = (z.withColumn("_c", nearest(centres))
            .groupBy("_c")
            .agg(*[F.avg(zc).alias(zc) for _, zc in FEATURES], F.count(F.lit(1)).alias("n"))
            .collect())
    return sorted(((r["_c"], tuple(r[zc] for _, zc in FEATURES), r["n"]) for r in rows))


def fit_centres(z: DataFrame, k: int = C.DEFAULT_CONFIG.clusters, seed: int = C.DEFAULT_CONFIG.seed,
                max_iter: int = C.DEFAULT_CONFIG.max_iter) -> list:
    """Fit k-means on the z columns and return ``[(centre, members), ...]`` of non-empty clusters.

    Centres are refined until every customer stays in its cluster, so each centre is the
    mean of its members. Without rows there are no clusters.
    """
    if z.isEmpty():
        return []
    zcols = [zc for _, zc in FEATURES]
    assembled = VectorAssembler(inputCols=zcols, outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=C.DEFAULT_CONFIG.tol,
                   featuresCol="features").fit(assembled)
    centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    while True:
        means = _member_means(z, centres)
        new = [m for _, m, _ in means]
        settled = len(new) == len(centres) and z.where(nearest(centres) != nearest(new)).isEmpty()
        centres = new
        if settled:
            return [(m, n) for _, m, n in means]


def name_centres(fitted: list) -> tuple:
    """Order centres by the purchase-value coordinate and give them tier names, Low first."""
    ordered = sorted(fitted, key=lambda cm: cm[0][RANK_FEATURE])
    return tuple((C.LOYALTY_TIERS[i], centre, n) for i, (centre, n) in enumerate(ordered))


def fit_loyalty_model(metrics: DataFrame, **kw) -> LoyaltyModel:
    scaling = fit_scaling(metrics)
    z = standardize(metrics, scaling)
    return LoyaltyModel(scaling, name_centres(fit_centres(z, **kw)))


def assign_tiers(metrics: DataFrame, model: LoyaltyModel, keep=("customer_id",)) -> DataFrame:
    """Tier of the nearest stored centre for every row (ties to the lower tier)."""
    z = standardize(metrics, model.scaling, keep=keep)
    centres = [c for _, c, _ in model.centres]
    names = [t for t, _, _ in model.centres]
    idx = nearest(centres)
    tier = F.element_at(F.array(*[F.lit(t) for t in names]), idx + 1) if names else F.lit(None).cast("string")
    return z.withColumn("_idx", idx).withColumn("loyalty_tier", tier)


def tier_expression(model: LoyaltyModel, features: dict) -> Column:
    """The tier of the nearest stored centre, computed from feature expressions of the same row."""
    zs = []
    for (feat, _), mean, std in zip(FEATURES, model.scaling.means, model.scaling.stds):
        if std is None or std == 0 or mean is None:
            zs.append(F.lit(0.0))
        else:
            zs.append((features[feat] - F.lit(mean)) / F.lit(std))
    centres = [c for _, c, _ in model.centres]
    names = [t for t, _, _ in model.centres]
    if not names:
        return F.lit(None).cast("string")
    dists = [sum(((z - F.lit(float(c))) ** 2 for z, c in zip(zs, centre)), F.lit(0.0)) for centre in centres]
    best, best_d = F.lit(names[0]), dists[0]
    for name, d in zip(names[1:], dists[1:]):
        closer = d < best_d
        best = F.when(closer, F.lit(name)).otherwise(best)
        best_d = F.when(closer, d).otherwise(best_d)
    return best


def clusters_frame(metrics: DataFrame, fitted_z: DataFrame, centres: list) -> DataFrame:
    """Customer -> cluster index and the coordinates of its centre."""
    idx = nearest(centres)
    out = fitted_z.withColumn("cluster", idx.cast("int"))
    for j, name in enumerate(CENTRE_COLUMNS):
        coord = F.element_at(F.array(*[F.lit(float(c[j])) for c in centres]).cast("array<double>"), F.col("cluster") + 1)
        out = out.withColumn(name, coord)
    return out.select("customer_id", "cluster", *CENTRE_COLUMNS)
