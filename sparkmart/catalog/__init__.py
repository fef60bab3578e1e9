"""Reports on database catalog metadata, loaded as DataFrames from an export or live from Spark."""
