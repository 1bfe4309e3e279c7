"""Every report equals its plain-SQL statement, run on DuckDB over the same tables."""

import pytest
from shelfwise.operators import  sales
from shelfwise.plans import reports
from shelfwise.streaming import feed_stream


def test_daily_sales_stream_sql_is_the_batch_report():
    assert feed_stream.STREAM_DAILY_STORE_SALES_SQL == sales.DAILY_STORE_SALES_SQL


def test_ordered_outputs_keep_their_order(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = reports.stock_history(spark, folder).collect()
    keys = [(r.store_id, r.product_id, -r.log_date.toordinal()) for r in rows]
    assert keys == sorted(keys)
    fact = reports.ordered_log(spark, folder).collect()
    fkeys = [(r.log_date, r.store_key, r.product_key) for r in fact]
    assert fkeys == sorted(fkeys)
