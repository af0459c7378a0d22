"""Rule-driven landing, bronze, silver and enriched tables on Apache Spark."""

__version__ = "0.1.0"
