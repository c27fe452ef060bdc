"""tidewater: user-profile ingestion on Spark.

Nested API records are validated, flattened, given stable ids, published as
JSON messages, parsed back and upserted into a table keyed by id, in batch or
as a Structured Streaming query.  Every step is a DataFrame transformation, so
the same code runs on a laptop and on a large cluster.

Layout:

* ``functions``  column expressions (JSON payloads, ids, text, dates, email)
* ``sources``    tables, the offline topic, the keyed user table
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      named jobs that take ``(spark, tables_dir)``
* ``streaming``  checkpointed micro-batch consumers and producers
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few Python helpers run on executors (NFC, MinHash) are shipped by value,
# so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
