"""Person-record analytics on Spark.

The package loads nested person records (raw service payloads or landed
records), flattens them into a typed 20-column people table, enriches each
person with a gender prediction looked up by name pair, and publishes the
table all or nothing.  On that table it runs the demographic and
data-quality reports, as DataFrames or as Spark SQL text.

Layout:

* ``sources``   – fixed-schema readers, payload/record flattening, table publishing
* ``functions`` – column expressions shared by many jobs
* ``operators`` – DataFrame -> DataFrame building blocks (checks, enrichment, reports)
* ``plans``     – end-to-end jobs taking ``(spark, data_dir)``
* ``streaming`` – Structured Streaming versions of the load and the reports
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
