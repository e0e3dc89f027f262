"""Influencer-marketing analytics on Spark.

Cleans and audits brand, influencer, campaign, daily performance and payment
tables, joins them into analytical views, and computes return, conversion,
engagement and growth reports, cumulative curves and recency-frequency-monetary
segments, all as DataFrame transformations.
"""

__version__ = "0.1.0"
