"""stockroom: inventory analytics and data preparation on Apache Spark.

The package replays stock ledgers into running balances, posts movement
requests with overdraft checks (in batch or as a stream), tracks lots and
expiry dates, turns spreadsheets and upload files into validated tables,
finds and merges duplicate products, and writes restorable snapshots.

Layout:

* ``functions``  Column expressions (text keys, parsing, type mapping).
* ``sources``    Table reads and writes, upload files, workbooks, snapshots.
* ``operators``  DataFrame-in, DataFrame-out operators.
* ``plans``      Jobs over a folder of stored tables: ``job(spark, root)``.
* ``streaming``  Structured Streaming versions of the posting jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
