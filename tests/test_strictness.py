"""Odd input that must neither pass as valid nor be lost.  All rows are made up
for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arenalytics.operators import decode, rankings, vendor
from arenalytics.sources.sinks import export_csv, read_csv_export
from arenalytics.session import fresh_dir
from arenalytics.streaming import dedup

TOPIC = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
NOT_OBJECTS = ["{'match_id':'x'}", '{"match_id":"x"} xyz', '{"match_id":"x"}{"match_id":"y"}', "[1]", "{", '"text"']


def messages(spark, topic, values):
    at = dt.datetime(2024, 5, 1)
    rows = [(topic, 0, i, at, None, value.encode()) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC)


def test_only_one_whole_object_is_a_record(spark):
    values = [*NOT_OBJECTS, '{"match_id":"good"}', ' {"match_id":"mistyped","team_1_kills":"many"} ']
    log = messages(spark, decode.MATCH_TOPIC, values)
    assert {r.match_id for r in decode.parse_matches(log).collect()} == {"good", "mistyped"}
    rejected = {r.offset: r.reason for r in decode.quarantine(log).collect()}
    assert rejected == {i: "malformed" for i in [*range(len(NOT_OBJECTS)), len(values) - 1]}


def test_times_are_iso_text(spark):
    good = {"2024-05-01T10:20:30Z": (10, 20, 30), "2024-05-01T10:20:30+02:00": (8, 20, 30), "2024-05-01T10:20": (10, 20, 0),
            "2024-05-01": (0, 0, 0), "2024-05-01T10:20:30.5": (10, 20, 30)}
    bad = ["1700000000", '"1700000000"', '"2024"', '"10:20"', '"2024-13-01"', '""', '"2024-05-01T10:20:30Z x"']
    values = [f'{{"match_id":"m","started_at":{text}}}' for text in [*(f'"{time}"' for time in good), *bad, "null"]]
    log = messages(spark, decode.MATCH_TOPIC, values)
    times = {r.offset: r.t for r in decode.parse_matches(log).select("offset", F.date_format("started_at", "H:m:s").alias("t")).collect()}
    assert [times[i] for i in range(len(good))] == [":".join(map(str, time)) for time in good.values()]
    assert all(times[i] is None for i in range(len(good), len(values)))
    rejected = {r.offset: r.reason for r in decode.quarantine(log).collect()}
    assert rejected == {i: "malformed" for i in range(len(good), len(values) - 1)}


def test_audit_counts_only_whole_objects(spark):
    log = messages(spark, decode.VENDOR_TOPIC, [*NOT_OBJECTS, '{"metadata":{"matchId":"M1"}}'])
    assert tuple(vendor.message_audit(log).first()) == (len(NOT_OBJECTS) + 1, 1, 1)


def test_payload_with_a_repeated_key_is_still_published(spark):
    text = '{"metadata":{"matchId":"M1"},"a":1,"a":2}'
    assert [r.value for r in vendor.publish_keyed_json(messages(spark, decode.VENDOR_TOPIC, [text])).collect()] == [text]


def test_csv_export_keeps_spaces_and_empty_names(spark):
    names = ["Team A", "Team A ", " Team A", "", None, 'q"uote, comma']
    target = fresh_dir(spark, "csv-test")
    export_csv(spark.createDataFrame([(name, i) for i, name in enumerate(names)], "name string, n int"), target)
    assert {int(r.n): r.name for r in read_csv_export(spark, target, ["name", "n"]).collect()} == dict(enumerate(names))


@pytest.mark.parametrize("form,listed", [("WWLWL", True), ("WWLW\n", False), ("WWLW", False), ("WWLWX", False)])
def test_momentum_needs_five_results(spark, small_lake, form, listed):
    player = spark.read.parquet(f"{small_lake}/profile_feed.parquet").where("total_games > 20 AND win_rate > 1").limit(1)
    assert rankings.player_momentum(player.withColumn("recent_form", F.lit(form))).count() == listed


def test_late_new_match_survives_and_copies_within_the_hour_go(spark):
    at = dt.datetime(2024, 5, 1, 12)
    schema = "match_id string, ingestion_timestamp long, timestamp timestamp, partition int, offset long, value string"
    seen = spark.createDataFrame([("a", 1, at, 0, 1, "{}"), (None, 1, at, 0, 2, "{}")], schema)
    late, soon, old = at - dt.timedelta(hours=6), at + dt.timedelta(minutes=30), at + dt.timedelta(hours=2)
    rows = [("new", 1, late, 0, 3, "{}"), ("a", 1, soon, 0, 4, "{}"), (None, 1, soon, 0, 5, "{}"), ("a", 2, soon, 0, 6, "{}"),
            ("a", 2, at, 0, 7, "{}"), ("a", 1, old, 1, 8, "{}")]
    batch = spark.createDataFrame(rows, schema)
    assert {r.offset for r in dedup.first_arrivals(batch).collect()} == {3, 4, 5, 7}
    assert {r.offset for r in dedup.not_seen(batch, seen).collect()} == {3, 6, 7, 8}
