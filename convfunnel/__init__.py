"""Conversion-funnel attribution on Spark.

Finds users who sign up and then publish repeatedly within a trailing window
("repeat activations"), attributes each activation to its click identifiers,
keeps a ledger of users already reported, and writes the resulting
conversion feeds as day-sharded tables, NDJSON and CSV exports.

Layout:

* ``functions`` - column expressions (time arithmetic, click-id parsing).
* ``sources``   - validated reads of the conversion logs, the shard store,
  exports and delivery profiles.
* ``operators`` - DataFrame -> DataFrame building blocks of the funnel.
* ``plans``     - feeds, audits and analytics composed from the operators.
* ``streaming`` - the same logic driven by Structured Streaming.
* ``jobs``      - runnable entry points taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
