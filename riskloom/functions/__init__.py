"""Column expressions and column naming helpers. Nothing in this package triggers a Spark job."""
