"""storepulse: retail point-of-sale analytics as Spark DataFrame jobs.

The package turns a chain's till feed (tickets and ticket lines, delivered
at-least-once) plus its masters (shops, products, vendors, campaign
assignments) into sales analyses, KPI targets, data-quality controls, a star
schema with daily marts, an idempotent incremental load and streaming
freshness checks.

Layout:

* ``sources``   - declared schemas and readers for the raw tables.
* ``functions`` - column expressions shared by the operators (UTC days,
  Sunday weeks, safe ratios, text flags, Student-t p-values).
* ``operators`` - lazy DataFrame -> DataFrame analyses.
* ``plans``     - jobs that write tables: staging, core upserts, star schema,
  nightly close and the full analysis run.
* ``streaming`` - Structured Streaming ingest and monitors.
* ``jobs``      - one ``(spark, tables_dir)`` entry point per query.
"""

__all__ = ["session", "jobs"]
