"""aerograph: weather and sensor telemetry analytics on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from native
Spark SQL expressions, so the same code serves batch tables and Structured
Streaming wherever Spark allows it. Sub-packages:

* ``functions``  column expressions: strict time parsing, number text, JSON payloads, rules
* ``sources``    table, stream and store readers and writers (Parquet, Kafka, MongoDB)
* ``operators``  decode, clean, window, alert and latest-state operators
* ``plans``      end-to-end batch jobs over a folder of tables
* ``streaming``  the long-running streaming job and the live view
"""

__version__ = "0.1.0"
