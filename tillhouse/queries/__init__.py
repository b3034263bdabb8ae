"""Jobs and reports, each exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a snapshot: a directory with the input of every stage as Parquet tables (see
``snapshot``). Jobs write their output to a new lake in shared scratch space, so queries never
modify the snapshot and are isolated from each other. Time-dependent queries also take ``as_of``,
which defaults to the timestamp of the sample snapshot.

If a query can be expressed in plain SQL, ``sql/<name>.sql`` contains a DuckDB reference
implementation that the tests compare its result against.
"""
