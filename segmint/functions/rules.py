"""Classifiers of the customer profile as native Spark column expressions.

Each function maps input columns to a label column. They are pure
``Column -> Column`` builders, so they stay inside whole-stage code
generation and can be combined freely in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmint import config as C


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match(cases, default=None) -> Column:
    """Compile ``[(condition, value), ...]`` into one ``when`` chain; first match wins."""
    expr = None
    for cond, value in cases:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def _allowed(c: Column, values) -> Column:
    if values is None:
        return F.lit(True)
    return c == values[0] if len(values) == 1 else c.isin(*values)


def quartile_score(value, q25, q50, q75, best_high: bool) -> Column:
    """Score a value against three cut points with ``<=``.

    Recency scores 1..4 as the value grows; frequency and monetary score the
    other way round (``best_high``), so 1 is the best score on all three.
    """
    v = _col(value).cast("double")
    scores = (4, 3, 2, 1) if best_high else (1, 2, 3, 4)
    return first_match(
        [(v <= F.lit(q25), F.lit(scores[0])),
         (v <= F.lit(q50), F.lit(scores[1])),
         (v <= F.lit(q75), F.lit(scores[2]))],
        scores[3],
    ).cast("int")


def micro_segment(r="r_score", f="f_score", m="m_score") -> Column:
    r, f, m = _col(r), _col(f), _col(m)
    return first_match(
        [(_allowed(r, rr) & _allowed(f, ff) & _allowed(m, mm), F.lit(label))
         for label, rr, ff, mm in C.MICRO_SEGMENT_RULES],
        C.MICRO_SEGMENT_DEFAULT,
    )


def spend_band(monetary="monetary", frequency="frequency") -> Column:
    """Band value per visit without dividing: ``monetary <= bound * frequency``."""
    m, f = _col(monetary), _col(frequency)
    return first_match(
        [(m <= F.lit(bound) * f, F.lit(label)) for bound, label in C.SPEND_BANDS],
        C.SPEND_BAND_TOP,
    )


def frequency_band(frequency="frequency") -> Column:
    f = _col(frequency)
    return (F.when(f == 1, "Oneoff")
            .when((f >= 2) & (f <= 4), "Occasional")
            .when(f > 4, "Regular"))


def range_band(product_range="product_range") -> Column:
    r = _col(product_range)
    return first_match(
        [((r >= 2) & (r <= 4), F.lit("Assortment")),
         ((r >= 5) & (r <= 15), F.lit("Collector")),
         (r > 15, F.lit("Medley"))],
        "Singleton",
    )


def recency_band(recency="recency") -> Column:
    r = _col(recency)
    expr = None
    for bound, label in C.RECENCY_BANDS:
        expr = F.when(r <= bound, label) if expr is None else expr.when(r <= bound, label)
    return expr.when(r > C.RECENCY_BANDS[-1][0], C.RECENCY_BAND_TOP)


def channel_band(online_share="online_share") -> Column:
    s = _col(online_share)
    return first_match(
        [(s.isNull(), F.lit("missing")),
         (s == 0, F.lit("Always Offline")),
         (s <= 0.5, F.lit("Mostly Offline")),
         (s < 1, F.lit("Mostly Online")),
         (s == 1, F.lit("Always Online"))],
    )


def calendar_affinity(month_cols, lines="lines") -> Column:
    """The month holding strictly more than half of the lines, else sporadic."""
    total = _col(lines)
    return first_match(
        [(F.lit(2) * _col(c) > total, F.lit(f"{name} Shoppers"))
         for c, name in zip(month_cols, C.MONTH_NAMES)],
        "Sporadic Shoppers",
    )


def growth_band(growth_pct="growth_pct") -> Column:
    g = _col(growth_pct)
    return (F.when(g == 1, "Single Transaction")
            .when((g >= 0) & (g <= 5), "Stagnant")
            .when(g > 5, "Growing")
            .when(g < 0, "Declining"))


def _discount_habit(ratio: Column, band: Column, bands, labels) -> Column:
    in_band = band.isin(*bands)
    return (F.when(in_band & (ratio > 100), labels[0])
            .when(in_band & (ratio > 0) & (ratio <= 100), labels[1])
            .when(in_band & (ratio == 0), labels[2]))


def discount_offline(ratio="discount_ratio", band="channel_band") -> Column:
    return _discount_habit(
        _col(ratio), _col(band), ("Always Offline", "Mostly Offline"),
        ("Bargain Hunter offline", "Occasional Discounter Offline", "Full Price Shopper Offline"))


def discount_online(ratio="discount_ratio", band="channel_band") -> Column:
    return _discount_habit(
        _col(ratio), _col(band), ("Always Online", "Mostly Online"),
        ("Bargain Hunter Online", "Occasional Discounter Online", "Full Price Shopper Online"))


def trait_segment(freq_band="frequency_band", spend="spend_band", rng="range_band") -> Column:
    fb, sb, rb = _col(freq_band), _col(spend), _col(rng)
    return first_match(
        [(fb.isin(*fset) & sb.isin(*sset) & rb.isin(*rset), F.lit(label))
         for label, fset, sset, rset in C.TRAIT_RULES],
        C.TRAIT_DEFAULT,
    )


def income_band(income="income") -> Column:
    i = F.coalesce(_col(income), F.lit(0))
    return first_match(
        [(i <= bound, F.lit(label)) for bound, label in C.INCOME_BANDS],
        C.INCOME_BAND_TOP,
    )


def age_band(age_group="age_group") -> Column:
    a = _col(age_group)
    cases = [(a == src, F.lit(dst)) for src, dst in C.AGE_BAND_RECODE]
    cases.append((a.isin(*C.AGE_BANDS_KEPT), a))
    return first_match(cases)


def segment_order(trait="trait_segment") -> Column:
    t = _col(trait)
    return first_match(
        [(t == label, F.lit(rank)) for label, rank in C.SEGMENT_ORDER],
        C.SEGMENT_ORDER_DEFAULT,
    ).cast("int")


def loyalty_tier_name(rank_col) -> Column:
    """Tier label for a zero-based centre rank (lowest centre first)."""
    r = _col(rank_col)
    return first_match([(r == i, F.lit(name)) for i, name in enumerate(C.LOYALTY_TIERS)])
