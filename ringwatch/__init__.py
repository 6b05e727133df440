"""ringwatch: call-spike detection and customer-note processing on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``),
end-to-end batch jobs over a folder of tables (``plans``) and Structured
Streaming jobs (``streaming``).  The same operators serve batch and stream.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
