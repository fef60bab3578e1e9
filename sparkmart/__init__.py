"""Build, maintain, validate and document warehouse tables on Apache Spark."""

__version__ = "0.1.0"
