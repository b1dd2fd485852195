"""Business rules of the segmentation engine, kept as data.

Every threshold, label and lookup the profile and report jobs use is defined
here once. The rule compiler in :mod:`segmint.functions.rules` turns these
tables into native Spark ``when`` chains, so changing a rule never means
touching code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Month names used by the calendar affinity label, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Micro segments by RFM score triple, in priority order (first match wins).
# Each condition names the allowed values of r, f and m; None means "any".
MICRO_SEGMENT_RULES = (
    ("Best Customer", (1,), (1,), (1,)),
    ("Loyal Customers", None, (1,), None),
    ("Big Spenders", None, None, (1,)),
    ("New High Spenders", (1, 2), (3, 4), (1, 2)),
    ("New Low Spenders", (1, 2), (3, 4), (3, 4)),
    ("Low Loyal Customers", None, (2, 3), (3, 4)),
    ("Rare High Spenders", None, (3, 4), (1, 2)),
    ("At Risk Customers", (3,), (4,), (3,)),
    ("Churned Customers", (3, 4), (4,), (3,)),
    ("Churned Cheap Customers", (3, 4), (3, 4), (3, 4)),
)
MICRO_SEGMENT_DEFAULT = "Failed"

# Spend bands on value per visit (monetary / frequency): upper bound, label.
SPEND_BANDS = ((80, "Frugal"), (300, "Prudent"), (1000, "Premium"), (2000, "Splurge"))
SPEND_BAND_TOP = "Lavish"

# Recency bands on days since the last order: upper bound, label.
RECENCY_BANDS = ((201, "Active"), (658, "Dormant"))
RECENCY_BAND_TOP = "Lost"

# Trait segments in priority order: label, frequency bands, spend bands, range bands.
TRAIT_RULES = (
    ("Potential Enthusiasts", ("Occasional", "Regular"), ("Premium", "Splurge", "Lavish"), ("Assortment",)),
    ("Enthusiasts", ("Occasional", "Regular"), ("Splurge", "Lavish"), ("Collector", "Medley")),
    ("Thrifty", ("Oneoff",), ("Frugal", "Prudent"), ("Singleton",)),
)
TRAIT_DEFAULT = "Core"

# Display rank of trait segments in published tables; any other label gets the default.
SEGMENT_ORDER = (("Enthusiasts", 1), ("Thrifty", 3), ("Core", 4))
SEGMENT_ORDER_DEFAULT = 2

# Age groups kept as they are, and recodings of other spellings.
AGE_BANDS_KEPT = ("<35", "35-54", "55-65", "65+")
AGE_BAND_RECODE = (("55-64", "55-65"),)

# Income bands on income in thousands: inclusive upper bound, label.
INCOME_BANDS = ((0, ""), (49, "<$50K"), (100, "$50k-$100K"), (150, "$100k-$150K"))
INCOME_BAND_TOP = ">150K"

# Loyalty tier names, lowest cluster centre first.
LOYALTY_TIERS = ("Low Loyalty", "Medium Loyalty", "High Loyalty")


@dataclass(frozen=True)
class SegmentationConfig:
    """Parameters of the profile and report jobs.

    The defaults reproduce the published segmentation: channels counted for
    the online share, the first report year and the k-means settings.
    """

    retail_channel: str = "Retail"
    website_channel: str = "Website"
    report_after_year: int = 2014
    clusters: int = 3
    seed: int = 42
    max_iter: int = 200
    tol: float = 0.0
    quantile_probs: tuple = (0.25, 0.5, 0.75)
    default_widget_id: str = "SEGLIST"


DEFAULT_CONFIG = SegmentationConfig()
