"""Spark-native commerce warehouse.

Turns raw marketplace replicas (listings, products, variants, stock, prices,
categories, orders, merchants, stock locations and storefronts) into staging
tables, dimensions and an incrementally loaded listing audit fact, plus the
reports and data-quality checks built on them.

Layout:

* ``sources``   -- declared raw schemas, validated reads, table sinks and upserts
* ``functions`` -- Column builders: hashed keys, calendar parts, defaults, text keys
* ``operators`` -- reusable DataFrame operators: version picking, rollups,
  hierarchy walks, change classification, incremental cycles, SCD2, sketches
* ``plans``     -- the jobs: each takes ``(spark, source_dir, ...)`` and returns a DataFrame
* ``streaming`` -- Structured Streaming refreshes built on the same operators
"""

__version__ = "0.1.0"
