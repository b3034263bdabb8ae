"""Tillhouse: a retail lakehouse on PySpark.

Customer and purchase CSV files are ingested as text (bronze), validated and typed (silver),
modelled as a star schema with revenue aggregates (gold) and published as JSON documents.

* ``functions``: column expressions.
* ``operators``: ``DataFrame -> DataFrame`` transformations.
* ``models``: segmentation, prediction and recommendation models trained on purchases.
* ``sources``: data sources and sinks.
* ``plans``: batch jobs that move data from one layer to the next.
* ``streaming``: Structured Streaming jobs that update the same tables incrementally.
* ``queries``: every job and report, exposed as a function of a directory of input tables.
* ``llm``: optional operators that prepare text for training; nothing else imports them.
"""

__version__ = "0.1.0"
