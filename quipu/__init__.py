"""quipu: retail, credit, loan and order-database data jobs on Apache Spark.

The package is organised by what a data team touches:

* ``quipu.sources``   – reading and writing tables: catalog tables, Parquet
  paths, delimited text files held as lines, text and XML files, in-memory
  rows, JDBC databases.
* ``quipu.operators`` – reusable DataFrame transformations (projection,
  filters, joins, grouping, numbered sorts, latest-row merges, sketches).
* ``quipu.functions`` – column expressions (currency, totals, taxes,
  repeatable pseudo-random draws, user functions).
* ``quipu.plans``     – the jobs themselves, one function per report or load,
  each taking ``(spark, data_dir)``.
* ``quipu.streaming`` – Structured Streaming jobs: conforming streams,
  exactly-once fan-in of several writers into one table, live counts.

Every job is a lazy DataFrame plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
