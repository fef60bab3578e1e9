"""Column expressions and SQL text helpers. Nothing here runs a Spark job."""
