"""tickstream: turn JSON snapshot feeds (stock quotes) into typed tables with Spark.

Endpoints are polled over HTTP, every JSON snapshot (an array of quote objects)
is published as one message to a topic, and the same DataFrame operators decode
the messages into quote rows in batch and in Structured Streaming.  Sinks deliver
the rows to the console, Parquet folders, JDBC databases and catalog tables.

Sub-packages:

* ``functions`` - column expressions (UTF-8 text, UTC time buckets, JSON profiling)
* ``sources``   - topic readers (Kafka or a Parquet folder with the envelope schema)
                  and the HTTP snapshot data source
* ``operators`` - DataFrame -> DataFrame building blocks and analytics
* ``streaming`` - streaming sinks and stateful streaming jobs
* ``plans``     - ready-made jobs over a folder of landed tables
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (the JSON profiling UDF, the stateful
# streaming scan) are shipped by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from tickstream.schemas import ENVELOPE_SCHEMA, QUOTE_FIELDS, QUOTE_SCHEMA

__all__ = ["ENVELOPE_SCHEMA", "QUOTE_FIELDS", "QUOTE_SCHEMA"]
