"""Influencer-campaign analytics as PySpark jobs.

Layout:

* ``functions`` — Column expressions: Unicode-aware trimming, number and follower-text
  readers, form times, URL pieces (and the same rules as DuckDB text for reference queries).
* ``sources`` — reading landed tables, uploaded files (CSV in several encodings, ``.xlsx``),
  lasting snapshot tables, and report sinks (CSV with byte-order mark, JSON lines, workbooks).
* ``operators`` — reusable DataFrame operators: skew-safe ranking and running maxima, response
  validation and page rules, the HTML page parser, payee registries, identity clusters.
* ``plans`` — the jobs, each a function ``(spark, root)`` returning a DataFrame.
* ``streaming`` — the same reports kept current with Structured Streaming.
"""
