"""k-means laws: centres are member means, customers sit with their nearest centre, tiers rise with value."""

from __future__ import annotations

import math

import pytest

from segmint.operators import loyalty
from segmint.plans import profiles
from tests.conftest import scale_dir


def _metrics(spark, vpvs):
    rows = [(f"c{i:04d}", v, v * 2.0, v / 10.0, v / 5.0) for i, v in enumerate(vpvs)]
    return spark.createDataFrame(
        rows, "customer_id string, value_per_visit double, lifetime_value double, purchase_value double, "
              "customer_value double")


def _check_laws(z_rows, centres):
    members = {}
    for r in z_rows:
        members.setdefault(r["cluster"], []).append(r)
    assert 1 <= len(members) <= 3
    for cid, rows in members.items():
        for j, (_, zc) in enumerate(loyalty.FEATURES):
            mean = sum(r[zc] for r in rows) / len(rows)
            assert math.isclose(mean, centres[cid][j], abs_tol=1e-6)
    for r in z_rows:
        point = [r[zc] for _, zc in loyalty.FEATURES]
        own = math.dist(point, centres[r["cluster"]])
        assert all(own <= math.dist(point, c) + 1e-9 for c in centres)


def test_separated_groups_are_recovered(spark):
    vpvs = [10.0 + i * 0.01 for i in range(40)] + [500.0 + i * 0.01 for i in range(40)] + \
           [5000.0 + i * 0.01 for i in range(40)]
    metrics = _metrics(spark, vpvs)
    model = loyalty.fit_loyalty_model(metrics)
    tiers = {r["customer_id"]: r["loyalty_tier"] for r in loyalty.assign_tiers(metrics, model).collect()}
    assert {tiers[f"c{i:04d}"] for i in range(40)} == {"Low Loyalty"}
    assert {tiers[f"c{i:04d}"] for i in range(40, 80)} == {"Medium Loyalty"}
    assert {tiers[f"c{i:04d}"] for i in range(80, 120)} == {"High Loyalty"}
    assert [n for _, _, n in model.centres] == [40, 40, 40]


def test_fewer_distinct_values_than_clusters(spark):
    metrics = _metrics(spark, [7.0] * 10 + [9.0] * 5)
    model = loyalty.fit_loyalty_model(metrics)
    names = [t for t, _, _ in model.centres]
    assert names == ["Low Loyalty", "Medium Loyalty"][:len(names)]
    tiers = loyalty.assign_tiers(metrics, model).collect()
    assert {r["loyalty_tier"] for r in tiers} <= {"Low Loyalty", "Medium Loyalty"}


def test_constant_features_give_zero_scores(spark):
    metrics = _metrics(spark, [3.0] * 6)
    z = loyalty.standardize(metrics, loyalty.fit_scaling(metrics)).collect()
    assert all(r["z_ltv"] == 0 and r["z_apv"] == 0 and r["z_acv"] == 0 for r in z)


@pytest.fixture(scope="module")
def clusters(spark):
    return profiles.kmeans_loyalty_clusters(spark, scale_dir("sf0.001"))


def test_cluster_laws_on_profiles(spark, clusters):
    folder = scale_dir("sf0.001")
    z = profiles.standardize_features(spark, folder)
    rows = z.join(clusters, "customer_id").collect()
    centres = {}
    for r in rows:
        centres[r["cluster"]] = (r["c_ltv"], r["c_apv"], r["c_acv"])
    ordered = [centres[k] for k in sorted(centres)]
    _check_laws(rows, ordered)
    for zc in ("z_ltv", "z_apv", "z_acv"):
        vals = [r[zc] for r in rows]
        assert abs(sum(vals) / len(vals)) < 1e-9


def test_tiers_rise_with_value_per_visit(spark):
    folder = scale_dir("sf0.001")
    order = {"Low Loyalty": 0, "Medium Loyalty": 1, "High Loyalty": 2}
    tiers = {r["customer_id"]: order[r["loyalty_tier"]] for r in profiles.loyalty_tier(spark, folder).collect()}
    vpv = sorted((r["value_per_visit"], r["customer_id"])
                 for r in profiles.customer_value_metrics(spark, folder).collect())
    ranks = [tiers[c] for _, c in vpv]
    assert ranks == sorted(ranks)
