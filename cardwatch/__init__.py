"""cardwatch: card-payment fraud analytics on Apache Spark.

The package keeps warehouse replicas current from change records, scores
payments against fraud rules in batch and in Structured Streaming, loads the
alerts incrementally, builds the daily fraud marts, and checks data quality.
Everything is a DataFrame transform that Spark plans and runs.

Layout:
  functions/  column expressions: transit time text, windows, rounding, rules
  sources/    declared schemas, table and stream readers, change-feed decoding, JDBC
  operators/  DataFrame -> DataFrame transforms (changes, scoring, marts, checks)
  plans/      multi-step jobs that write tables (partition rewrites, compaction)
  streaming/  Structured Streaming queries
  jobs/       ready-to-run jobs of (spark, data_dir) over a folder of tables
"""

__version__ = "0.1.0"
