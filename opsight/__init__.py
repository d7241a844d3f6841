"""opsight: contact-centre anomaly analytics, fleet warranty risk, order-comment text
retrieval and daily sales forecasting, written as Spark DataFrame jobs.

Subpackages:
  sources    declared schemas, table and file readers/writers
  functions  column-level helpers (repeatable draws, text parsing, vector math, text models)
  operators  DataFrame -> DataFrame building blocks
  plans      whole jobs and the named queries built from the operators
  streaming  Structured Streaming jobs (landing, alerts, incremental refresh)
"""

__version__ = "0.1.0"
