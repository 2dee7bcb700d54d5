"""barlake: market-bar (open, high, low, close, volume) analytics on Spark.

The package turns raw bar feeds, landing tables, captured changes, connector
envelopes, quote sheets and a trade warehouse into cleaned series, warehouse
loads, quality reports, time-series diagnostics and per-series forecasts.
Everything is expressed as DataFrame transformations so the same code runs on a
laptop and on a cluster.

Layout:

* ``functions`` - column expressions (parsing, calendar rules, JSON records).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``sources``   - readers and writers at the edges (tables, files, JDBC, polls).
* ``streaming`` - Structured Streaming jobs built from the same operators.
* ``plans``     - named jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
