"""One spelling for each region, category, weather and season label.

Stray case and spaces split reports and dimensions.  Labels that differ in nothing else take the spelling that most rows have.
Only the distinct labels are compared; the rows then look theirs up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import stored

LABEL_COLUMNS = ["region", "category", "weather_condition", "seasonality"]
#: White space of any script at either end, the no-break space included.
OUTER_SPACE = r"(?U)^\s+|\s+\z"


def agreed_spellings(feed: DataFrame, columns: list[str]) -> DataFrame:
    """(column, label, spelling) of each distinct label of the columns, as it stands and as it should.

    The spelling on most rows wins, counted without outer spaces; among equally frequent ones the least in binary order.
    """
    combined = feed.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in columns]))
    labels = combined.select("n", each).where("label is not null").groupBy("column", "label").agg(F.sum("n").alias("n"))
    trimmed = labels.withColumn("spelling", F.regexp_replace("label", OUTER_SPACE, "")).withColumn("same", F.lower("spelling"))
    votes = trimmed.groupBy("column", "same", "spelling").agg(F.sum("n").alias("votes"))
    winners = votes.groupBy("column", "same").agg(F.min(F.struct(-F.col("votes"), "spelling")).getField("spelling").alias("spelling"))
    return trimmed.drop("spelling", "n").join(winners, ["column", "same"]).select("column", "label", "spelling")


def conform_labels(feed: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """The feed's rows, each label in the spelling that its column agrees on.  Missing labels stay missing."""
    # Stored, so that its size is known: a join by label would gather the rows of each label in one task.
    spellings = stored(agreed_spellings(feed, columns), "spellings")

    def look_up(rows: DataFrame, column: str) -> DataFrame:
        own = spellings.where(F.col("column") == column).select(F.col("label").alias(column), F.col("spelling").alias("_spelling"))
        return rows.join(own, column, "left").withColumn(column, F.col("_spelling")).drop("_spelling")

    return reduce(look_up, columns, feed).select(*feed.columns)


# Plain SQL of the conformed feed.

CONFORM_FEED_LABELS_SQL = """
WITH votes AS (
  SELECT label_column, trimmed, count(*) AS n FROM (
    {trimmed}) WHERE trimmed IS NOT NULL GROUP BY ALL),
spelling AS (
  SELECT label_column, lower(trimmed) AS same, trimmed AS spelling FROM votes
  QUALIFY row_number() OVER (PARTITION BY label_column, lower(trimmed) ORDER BY n DESC, trimmed) = 1)
SELECT f.* REPLACE ({replaced}) FROM inventory_feed f {joins}""".format(
    trimmed=" UNION ALL ".join(rf"SELECT '{c}' AS label_column, regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS trimmed FROM inventory_feed" for c in LABEL_COLUMNS),
    replaced=", ".join(f"{c}_spelling.spelling AS {c}" for c in LABEL_COLUMNS),
    joins=" ".join(
        rf"LEFT JOIN spelling {c}_spelling ON {c}_spelling.label_column = '{c}' AND {c}_spelling.same = lower(regexp_replace(f.{c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'))"
        for c in LABEL_COLUMNS
    ),
)
