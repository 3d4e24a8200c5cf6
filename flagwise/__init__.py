"""flagwise: rule-based quality audits of large, drifting Parquet trip tables on Spark.

Records are flagged, never dropped. Rules are ordinary Spark column
expressions, reports are aggregations over the flagged rows, and the schema
audit works on a table of Parquet footers, so every job is a Spark plan that
grows with the data rather than a loop on one machine.

Layout:

* ``flagwise.functions``  column checks, rule profile, exact rounding
* ``flagwise.sources``    table readers, landing-folder scope and lineage, sinks
* ``flagwise.operators``  DataFrame -> DataFrame operators (flags, reports, ...)
* ``flagwise.plans``      jobs taking ``(spark, tables_dir)`` and end-to-end audits
* ``flagwise.streaming``  Structured Streaming versions of the audit
"""

__version__ = "0.1.0"
