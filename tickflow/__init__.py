"""tickflow: market trade-feed analytics on Apache Spark.

Raw trade records from a message topic are decoded, deduplicated, totalled over
sliding event-time windows with late-data handling, and ranked per window by
total volume times net buy amount.  The same DataFrame operators serve batch
backfills and Structured Streaming jobs.
"""

from tickflow.params import JobParams

__all__ = ["JobParams"]
