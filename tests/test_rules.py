"""Edge cases of the record rules, on small rows built here (made up for the
test, including NULLs, ties and odd case)."""

import datetime as dt


from arenalytics.functions.columns import utc_date, utc_hour
from arenalytics.operators import dedup
from arenalytics.operators.enrich import enrich_matches, enrich_players


def test_match_enrichment(spark):
    rows = [("m1", 1799, "finished"), ("m2", None, None), ("m3", 0, "Finished"), ("m4", 60, "live")]
    df = spark.createDataFrame(rows, "match_id string, match_duration int, status string")
    got = {r.match_id: (r.duration_minutes, r.is_completed) for r in enrich_matches(df).collect()}
    assert got == {"m1": (29, True), "m2": (None, None), "m3": (0, False), "m4": (1, False)}


def test_player_enrichment(spark):
    schema = (
        "player_id string, first_name string, last_name string, active boolean, total_games int, total_wins int, "
        "win_rate double, avg_kills double, avg_deaths double, avg_assists double, kda_ratio double"
    )
    rows = [
        ("p1", "Ana", "Lee", True, 3, 1, None, 2.0, 0.0, 3.0, None),   # no deaths -> 99.99; rate from totals
        ("p2", None, None, False, 0, 0, None, 1.0, None, 1.0, None),   # no games, no deaths figure
        ("p3", None, "Kim", None, 10, 5, 0.55, 1.0, 3.0, 1.0, 4.5),    # supplied fraction kept as given
        ("p4", "Bo", None, True, None, None, None, 1.0, 8.0, 0.005, None),  # 1.005 / 8 rounds to 0.13
    ]
    df = spark.createDataFrame(rows, schema)
    got = {r.player_id: r for r in enrich_players(df).collect()}
    assert (got["p1"].calculated_kda, got["p1"].calculated_win_rate) == (99.99, 33.33)
    assert (got["p1"].status, got["p1"].full_name, got["p1"].has_activity) == ("active", "Ana Lee", True)
    assert (got["p2"].calculated_kda, got["p2"].calculated_win_rate, got["p2"].has_activity) == (None, None, False)
    assert (got["p2"].status, got["p2"].full_name) == ("inactive", "")
    assert (got["p3"].calculated_kda, got["p3"].calculated_win_rate, got["p3"].status) == (4.5, 0.55, "unknown")
    assert got["p3"].full_name == "Kim"
    assert got["p4"].calculated_kda == 0.13 and got["p4"].has_activity is None


def test_latest_version_rules(spark):
    ts = dt.datetime(2024, 5, 1, 12, 0, 0)
    rows = [
        ("a", None, ts, 0, 1, "v-null"),            # NULL ingestion time ranks lowest
        ("a", 5, ts, 0, 2, "v5"),
        ("b", 7, ts, 0, 3, "old-offset"),
        ("b", 7, ts, 0, 9, "new-offset"),           # tie broken by offset
        ("b", 7, ts, 0, 9, "new-offset"),           # replayed copy
        ("c", None, ts, 1, 4, "only"),
    ]
    df = spark.createDataFrame(
        rows, "match_id string, ingestion_timestamp long, kafka_timestamp timestamp, partition int, offset long, v string"
    )
    got = {r.match_id: r.v for r in dedup.latest_matches(df).collect()}
    assert got == {"a": "v5", "b": "new-offset", "c": "only"}


def test_utc_day_and_hour_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_date("ts").alias("d"), utc_hour("ts").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row.d, row.h) == (dt.date(2024, 3, 1), 23)


def test_quarantine_reasons_on_built_messages(spark):
    from arenalytics.operators import decode

    # made-up messages: blank, broken, wrong type, missing key, valid
    values = [
        None, b"", b"   ", b"not json", b"[1,2]", b'{"match_id":"x","match_duration":"long"}',
        b'{"game_id":"1"}', b'{"match_id":""}', b'{"match_id":"ok","match_duration":30}', b'{"match_id\xff":"y"}',
    ]
    rows = [("match-updates", 0, i, dt.datetime(2024, 1, 1), None, v) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    ok, bad = decode.split_matches(msgs)
    reasons = {r.offset: r.reason for r in bad.collect()}
    assert reasons == {0: "empty", 1: "empty", 2: "empty", 3: "malformed", 4: "malformed", 5: "malformed",
                       6: "missing_key", 7: "missing_key", 9: "malformed"}
    assert [r.offset for r in ok.collect()] == [8]
    parsed = {r.offset: r for r in decode.parse_matches(msgs).collect()}
    assert set(parsed) == {5, 6, 7, 8}
    assert parsed[5].match_id == "x" and parsed[5].match_duration is None


def test_momentum_needs_exactly_five_results(spark):
    from arenalytics.operators.rankings import player_momentum

    # made-up profiles: valid form, trailing newline, lower case, too short
    rows = [("p1", "Mid", "WWLWL", 50.0), ("p2", "Mid", "WWLWL\n", 50.0), ("p3", "Mid", "wwlwl", 50.0),
            ("p4", "Top", "WLW", 50.0), ("p5", None, "LLLLL", 10.0)]
    df = spark.createDataFrame(rows, "player_id string, role string, recent_form string, win_rate double")
    df = df.selectExpr("*", "CAST(NULL AS DOUBLE) AS kda_ratio", "1.0 AS avg_kills", "1.0 AS avg_deaths",
                       "1.0 AS avg_assists", "10 AS total_games", "5 AS total_wins")
    got = {r.player_id: (r.recent_win_rate, r.momentum, r.momentum_rank) for r in player_momentum(df).collect()}
    assert got == {"p1": (60.0, 10.0, 1), "p5": (0.0, -10.0, 1)}


def test_date_filter_ignores_session_zone(spark, small_lake):
    from arenalytics.plans import matches

    utc = sorted(r.match_id for r in matches.filter_matches(spark, small_lake).collect())
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = sorted(r.match_id for r in matches.filter_matches(spark, small_lake).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tokyo == utc


def test_garbage_vendor_numbers_do_not_fail(spark):
    from arenalytics.operators import vendor

    # made-up payloads: absurd start time and duration, and an empty roster
    values = [
        b'{"metadata":{"matchId":"M1"},"info":{"gameStartTimestamp":99999999999999999,"gameDuration":99999999999}}',
        b'{"metadata":{"matchId":"M2"},"info":{"gameStartTimestamp":1704067200000,"gameDuration":1800,"participants":[]}}',
    ]
    rows = [("api-matches", 0, i, dt.datetime(2024, 1, 1), None, v) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    flat = {r.match_id: r for r in vendor.flatten_raw_matches(msgs).collect()}
    assert flat["M1"].game_start is None and flat["M1"].game_duration is None
    assert flat["M2"].game_start == dt.datetime(2024, 1, 1) and flat["M2"].total_kills is None
    norm = {r.match_id: r for r in vendor.normalize_raw_matches(msgs).collect()}
    assert norm["M1"].started_at is None and norm["M2"].status == "live"
    assert vendor.champion_daily_stats(msgs).count() == 0
