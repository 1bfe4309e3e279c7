"""shelfwise: retail inventory and sales analytics on Apache Spark.

The library turns a nightly store/product stock feed into a keyed star schema
and answers stock, replenishment, turnover, sales and pricing questions about
it.  Every operator is a plain function from DataFrames to a lazy DataFrame
built from Spark's own expressions, so Catalyst prunes columns, pushes filters
into the Parquet scan and plans the shuffles.

Modules:

* ``shelfwise.sources``    -- reading the columnar feed and delivered CSV files
* ``shelfwise.functions``  -- exact decimal ratios, means and class labels
* ``shelfwise.operators``  -- the reports (stock, replenishment, turnover, ...)
* ``shelfwise.plans``      -- jobs that write: model load, targets, exports
* ``shelfwise.streaming``  -- incremental versions over the feed read as a stream
"""

__version__ = "0.1.0"
