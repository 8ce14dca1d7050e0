"""Social-video analytics on Spark.

Turns raw counter snapshots, YouTube traffic and retention reports, subscriber
counts, comments and clip metadata into analysis-ready tables. Every job is a
composition of DataFrame operations; Catalyst plans it and the cluster runs it.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
