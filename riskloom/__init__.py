"""riskloom: payments-to-credit-risk analytics on Spark.

Raw payment records become typed, validated tables; those become one
recency/frequency/monetary feature row per customer; k-means segments of
those rows give a proxy high-risk label; Spark MLlib models learn that label;
and saved models score customers and JSON scoring requests in batch or as a
stream. A profiling module reproduces the exploratory statistics of the raw
table at scale.
"""

__all__ = ["config"]
