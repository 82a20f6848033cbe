"""The whole lake from the raw message log, in one run.

Each layer is written before the next one reads it: the archive of all messages, the
silver tables and the quarantine decoded from it, the latest matches and players, and
the analytics views of those.  Every dataset has a fixed place under the lake folder and
is replaced there, so a second run leaves the same lake.  The first failure ends the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalytics.operators import dedup
from arenalytics.operators.decode import MATCH_TOPIC, PROFILE_TOPIC, VENDOR_TOPIC, on_topic
from arenalytics.plans.families import FAMILIES, Silver, run_family
from arenalytics.schemas import LINEAGE_COLUMNS, MATCH_COLUMNS, PLAYER_COLUMNS
from arenalytics.session import fresh_dir, run_concurrently
from arenalytics.sources.sinks import read_dataset, write_dataset
from arenalytics.sources.tables import PLAYER_GAMES, TOPIC_LOG, read_match_silver, read_player_silver, read_table
from arenalytics.streaming.ingest import MATCHES, PLAYERS, VENDOR, write_records

# Topic, how its messages are read, and the silver table they go to.
FEEDS = [(MATCH_TOPIC, MATCHES, "matches"), (VENDOR_TOPIC, VENDOR, "matches"), (PROFILE_TOPIC, PLAYERS, "players")]


def rebuild_silver(messages: DataFrame, lake: str) -> dict[str, int]:
    """Decode archived messages into silver matches and players and the quarantine.

    Each feed has a folder of its own in both, so the feeds run side by side."""

    def decode(topic: str, feed, table: str) -> tuple[int, int]:
        part = f"feed={feed.name}"
        return write_records(feed, on_topic(messages, topic), f"{lake}/silver/{table}/{part}", f"{lake}/silver/quarantine/{part}")

    counts = run_concurrently([lambda feed=feed: decode(*feed) for feed in FEEDS])
    rows = dict.fromkeys(("matches", "players", "quarantine"), 0)
    for (_, _, table), (accepted, rejected) in zip(FEEDS, counts):
        rows[table] += accepted
        rows["quarantine"] += rejected
    return rows


def lake_rebuild(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive, silver tables, quarantine, latest tables and all analytics datasets from the raw message log; return the rows of each."""
    lake = out or fresh_dir(spark, "lake")
    log = read_table(spark, root, TOPIC_LOG)
    written = [("bronze", "messages", write_dataset(log, f"{lake}/bronze/messages", ["topic"]))]
    archive = read_dataset(spark, f"{lake}/bronze/messages", log.schema)
    written += [("silver", name, rows) for name, rows in rebuild_silver(archive, lake).items()]

    def latest(name: str, rows: DataFrame) -> DataFrame:
        path = f"{lake}/silver/{name}"
        written.append(("silver", name, write_dataset(rows, path)))
        return read_dataset(spark, path, rows.schema)

    # The latest tables have the columns of the landed feeds, which the views expect.
    matches = read_match_silver(spark, f"{lake}/silver/matches").where("match_id <> ''")
    players = read_player_silver(spark, f"{lake}/silver/players").where("player_id <> ''")
    silver = Silver(
        latest("latest_matches", dedup.latest_matches(matches.select(*MATCH_COLUMNS, *LINEAGE_COLUMNS))),
        latest("latest_players", dedup.latest_players(players.select(*PLAYER_COLUMNS, *LINEAGE_COLUMNS))),
        None,
    )
    games = dedup.latest_games(read_table(spark, root, PLAYER_GAMES))
    write_dataset(games, f"{lake}/silver/latest_games")
    silver.games = read_dataset(spark, f"{lake}/silver/latest_games", games.schema)
    for family in FAMILIES:
        written += [("gold", view, rows) for _, view, rows in run_family(spark, family, silver, f"{lake}/gold")]
    return spark.createDataFrame(written, "layer string, dataset string, row_count long")
