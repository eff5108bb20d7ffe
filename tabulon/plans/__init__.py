"""Jobs over the project's tables; each takes ``(spark, folder)`` and returns a DataFrame."""
