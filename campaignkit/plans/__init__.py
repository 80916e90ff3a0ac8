"""The jobs: each takes ``(spark, root)`` and returns a DataFrame over the tables in ``root``."""
