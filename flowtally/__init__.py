"""flowtally: network-tap flow rollups and enrichment on Apache Spark."""

__version__ = "0.1.0"
