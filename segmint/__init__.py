"""segmint: customer segmentation and period reporting on Spark.

Orders, order lines and customer data become one scored profile per
customer (recency, frequency and monetary scores, behavioural labels,
growth, lifetime value and a k-means loyalty tier) and segment reports by
region and period, published as versioned tables.
"""

__version__ = "0.1.0"
