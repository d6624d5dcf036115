"""adtally: advertising ledger and delivery analytics as Spark DataFrame jobs.

The package turns raw pixel logs into capped daily revenue tables, ranks the
product categories an advertiser's audience prefers, reports on and reconciles
a double-entry ledger against ad-server spend, computes the journal entries that
correct differences, and flattens ad-server documents and geography into tables.

Layout:

* ``sources``   declared schemas, table readers and partition-safe writers
* ``functions`` reusable column expressions (money, entry kinds, decoding,
  cumulative totals)
* ``operators`` pure DataFrame-to-DataFrame operators, one per report
* ``plans``     named jobs that read a folder of tables and run operators
* ``streaming`` Structured Streaming versions of the ingestion jobs
"""

__version__ = "0.1.0"
