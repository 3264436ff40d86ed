"""reelstats: rating-log analytics on Apache Spark.

Loads and cleans delimited rating, tag and catalog logs, computes per-film
scores, top-N reports, catalog and tag breakdowns, approximate sketches and
recommendation baselines, and keeps per-batch score snapshots with Structured
Streaming.  Every job is a DataFrame plan; I/O sits at the edges.
"""

__all__ = ["session", "schemas", "functions", "operators", "sources", "plans", "streaming"]
