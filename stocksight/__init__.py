"""stocksight: supply-chain analytics on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions grouped by area in
``operators``; ``plans`` composes them into named queries that read the raw
tables under a root folder; ``streaming`` holds the Structured Streaming jobs
over the event log; ``sources`` reads and decodes raw inputs; ``functions``
holds shared column helpers.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
