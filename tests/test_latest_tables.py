"""Latest tables that are updated load by load must equal those built at once."""

import random

from pyspark.sql import functions as F

from arenalytics.operators import dedup
from arenalytics.plans import updates
from arenalytics.plans.sql import statement
from arenalytics.session import fresh_dir
from arenalytics.sources.latest import LatestTable, LoadReport
from arenalytics.sources.tables import read_table
from tests.compare import assert_same_rows

SCHEMA = "id string, ingestion_timestamp long, kafka_timestamp timestamp, partition int, offset long, _part int, part int"


def same(one, other):
    return one.count() == other.count() and one.exceptAll(other.select(*one.columns)).count() == 0


def test_monthly_loads(spark, lake):
    out = fresh_dir(spark, "latest")
    assert_same_rows(updates.latest_tables_update(spark, lake, out, parts=5), statement("latest_tables_update"), lake)
    feed = read_table(spark, lake, "match_feed")
    table = LatestTable(spark, f"{out}/latest_matches", feed.schema, ["match_id"], parts=5)
    assert same(table.read(), dedup.latest_matches(feed))
    again = table.apply(feed.where("partition = 0"))
    assert again.added == again.replaced == 0
    assert same(table.read(), dedup.latest_matches(feed))


def made_up(rng, n):
    """Versions of a few keys, some without an ingestion time, made up for the test."""
    return [(f"k{rng.randrange(40)}", rng.choice([None, rng.randrange(9)]), rng.randrange(5), rng.randrange(2), i, 1, 2) for i in range(n)]


def test_any_split_and_order_give_the_same_table(spark):
    rng = random.Random(3)
    rows = made_up(rng, 200)
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA.replace("timestamp timestamp", "timestamp long")).withColumn(
        "kafka_timestamp", F.timestamp_seconds("kafka_timestamp")
    )
    whole = dedup.latest_by_key(frame(rows), ["id"])
    rng.shuffle(rows)
    table = LatestTable(spark, fresh_dir(spark, "latest"), whole.schema, ["id"], parts=7)
    assert table.read().count() == table.count() == 0
    for start, end in ((0, 3), (3, 90), (90, 90), (90, 200)):
        load = rows[start:end] + rows[:2]
        before = table.count()
        report = table.apply(frame(load))
        assert report.added + report.replaced + report.kept == len({row[0] for row in load})
        assert table.count() == table.read().count() == before + report.added
    assert same(table.read(), whole)


def test_a_load_rewrites_only_what_it_changes(spark):
    rows = [(f"k{n}", 5, None, 0, n, 1, 2) for n in range(60)]
    table = LatestTable(spark, fresh_dir(spark, "latest"), spark.createDataFrame(rows, SCHEMA).schema, ["id"], parts=20)
    table.apply(spark.createDataFrame(rows, SCHEMA))
    assert table.apply(spark.createDataFrame(rows[:30], SCHEMA)) == LoadReport(0, 0, 30)
    assert {load for load, _ in table._places().values()} == {0}
    assert table.apply(spark.createDataFrame([("k1", 6, None, 0, 1, 1, 2), ("k2", 4, None, 0, 2, 1, 2)], SCHEMA)) == LoadReport(0, 1, 1)
    assert sorted(load for load, _ in table._places().values())[-2:] == [0, 1]
    assert table.read().where("id = 'k1'").first().ingestion_timestamp == 6
