"""mercato: ingestion and analytics for multi-market commerce exports on Apache Spark.

The package loads customer, order and delivery exports that land as raw text
(CSV and JSON lines), repairs and types them, tags each row with its market,
adds customer attributes, appends only new rows to warehouse tables, and runs
revenue, merchant, customer, loyalty and delivery reports over those tables.

Layout:
  functions/  column expressions shared by operators (ids, names, UTC time)
  sources/    readers and writers: warehouse tables, landing lines, JDBC
  operators/  DataFrame -> DataFrame steps: parse, repair, enrich, offsets
  plans/      reports, analytics, data-quality checks and ingestion jobs
  streaming/  Structured Streaming jobs for continuous ingestion
"""
