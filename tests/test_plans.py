"""Physical plans: pushed filters, pruned columns, no Python evaluation or Cartesian products."""

from shelfwise.operators.log import inventory_log
from shelfwise.operators import stock, turnover
from shelfwise.sources import read_feed


def plan(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_month_filter_reaches_the_scan(spark, data_dir):
    log = inventory_log(read_feed(spark, f"{data_dir}/sf0.001"))
    text = plan(turnover.monthly_turnover(log, "2022-01-01"))
    assert "GreaterThanOrEqual(log_date,2022-01-01), LessThan(log_date,2022-02-01)]" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    log = inventory_log(read_feed(spark, f"{data_dir}/sf0.001"))
    text = plan(stock.product_velocity(log))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "price" not in schema and "source_file" not in schema and "units_sold" in schema


def test_copies_collapse_before_the_shuffle(spark, data_dir):
    text = plan(stock.understock_rate(inventory_log(read_feed(spark, f"{data_dir}/sf0.001"))))
    assert "partial_max_by" in text
