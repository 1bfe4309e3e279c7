"""Changes handed to a downstream system, put into what it had, give the current log."""

import datetime as dt

from conftest import as_bag
from shelfwise.operators.log import inventory_log
from shelfwise.plans import sync
from shelfwise.schema import FEED_COLUMNS, RECORD_KEY
from shelfwise.sources import read_feed


def test_changes_in_place_of_old_records_give_the_log(spark, data_dir, tmp_path):
    feed = read_feed(spark, f"{data_dir}/odd")
    first, out = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc), str(tmp_path)
    kept = inventory_log(feed.where(feed.loaded_at <= first)).select(*FEED_COLUMNS)
    halfway = dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)
    for part, since in ((feed.where(feed.loaded_at <= halfway), first), (feed, None)):
        since = since or sync.last_sync(spark, out).astimezone(dt.timezone.utc)
        changes = spark.read.parquet(sync.sync_changes(part, out, since))
        assert changes.count() and {r[0] for r in changes.select("change").distinct().collect()} <= {"insert", "update"}
        kept = kept.join(changes, RECORD_KEY, "left_anti").select(*FEED_COLUMNS).unionByName(changes.drop("change"))
    assert as_bag(kept.collect()) == as_bag(inventory_log(feed).select(*FEED_COLUMNS).collect())
    # Nothing has arrived since.
    again = sync.sync_changes(feed, out, sync.last_sync(spark, out).astimezone(dt.timezone.utc))
    assert spark.read.parquet(again).count() == 0
