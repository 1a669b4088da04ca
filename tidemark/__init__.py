"""tidemark: web-log, text-stream, message-topic and delimited-record analytics on Spark.

Every job is a function from DataFrames to DataFrames, built from Spark SQL
column expressions so Catalyst can prune columns, push filters into the scan
and keep the work inside whole-stage code generation.  Sub-packages:

* ``sources``   -- table loaders, file, catalog, JDBC and message-topic I/O
* ``functions`` -- column expressions (tokenizing, log fields, decoding, dates)
* ``operators`` -- reusable relational building blocks (dedup, top-k, aggregates)
* ``plans``     -- the batch reports and jobs
* ``streaming`` -- Structured Streaming jobs and their batch backfills
"""

__version__ = "0.1.0"
