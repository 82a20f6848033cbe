"""Win-loss records of teams, kept right while match updates stream in.

The stream keeps one state row per match: its latest version and what that version
adds to the records.  When a newer version arrives, the match takes back what it
added before and adds its new result; an older version changes nothing, however late
it comes.  So each micro-batch gives a few corrections per team, which are added to
the table of records.

The state belongs to Spark's checkpoint, and the records of a micro-batch always start
from those of the batch before.  A batch that is repeated after a stop therefore
gives the same table again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from arenalytics.operators import decode
from arenalytics.operators.matches import FINISHED
from arenalytics.schemas import MATCH_FIELDS
from arenalytics.sources.versions import VersionedTable
from arenalytics.streaming.ingest import Trigger

UNSET = -(2**63)  # sorts a missing ingestion time first
VERSION = ["ingested", "arrived", "partition", "offset"]
STATE = "ingested long, arrived long, partition long, offset long, finished boolean, one string, two string, winner string"
CORRECTIONS = "team_name string, matches long, wins long"


def match_versions(messages: DataFrame) -> DataFrame:
    """What the records need of each accepted match message."""
    accepted, _ = decode.split_messages(decode.on_topic(messages, decode.MATCH_TOPIC), MATCH_FIELDS, "match_id")
    return accepted.select(
        "match_id",
        F.coalesce("ingestion_timestamp", F.lit(UNSET)).alias("ingested"),
        F.unix_micros("kafka_timestamp").alias("arrived"),
        F.col("partition").cast("long"), F.col("offset").cast("long"),
        F.coalesce(F.col("status") == FINISHED, F.lit(False)).alias("finished"),
        F.col("team_1_name").alias("one"), F.col("team_2_name").alias("two"), F.col("winner_name").alias("winner"),
    )


def _results(version: tuple) -> list[tuple[str, int]]:
    """Team and win (1 or 0) of both sides, if the version is a finished match."""
    finished, *sides, winner = version[len(VERSION) :]
    return [(team, int(team == winner)) for team in sides if team is not None] if finished else []


def corrections(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new messages of one match change in the records of its teams."""
    before = state.get if state.exists else None
    latest = before
    for batch in batches:
        for row in batch.drop(columns="match_id").itertuples(index=False, name=None):
            if latest is None or row[: len(VERSION)] > tuple(latest[: len(VERSION)]):
                latest = row
    if latest is not before:
        latest = (*map(int, latest[: len(VERSION)]), bool(latest[len(VERSION)]), *(None if pd.isna(x) else x for x in latest[-3:]))
        state.update(latest)
        rows = [(team, 1, win) for team, win in _results(latest)]
        rows += [(team, -1, -win) for team, win in _results(tuple(before) if before else latest[:4] + (False, None, None, None))]
        yield pd.DataFrame(rows, columns=["team_name", "matches", "wins"])


def team_corrections(messages: DataFrame) -> DataFrame:
    """Stream of changes to the team records."""
    matches = match_versions(messages).groupBy("match_id")
    return matches.applyInPandasWithState(corrections, CORRECTIONS, STATE, "update", GroupStateTimeout.NoTimeout)


def start_team_records(messages: DataFrame, out: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep the records of all teams up to date in ``out/team_records``."""
    table = VersionedTable(messages.sparkSession, f"{out}/team_records")

    def update(changes: DataFrame, batch_id: int) -> None:
        before = table.read(before=batch_id)
        rows = changes if before is None else changes.union(before.select(*changes.columns))
        summed = rows.groupBy("team_name").agg(F.sum("matches").alias("matches"), F.sum("wins").alias("wins"))
        table.write(summed.where("matches <> 0"), batch_id)

    writer = team_corrections(messages).writeStream.outputMode("update").foreachBatch(update)
    writer = writer.queryName("team_records").option("checkpointLocation", f"{out}/_checkpoints/team_records")
    return trigger.apply(writer).start()


def team_records(table: DataFrame) -> DataFrame:
    """Records as reported: matches, wins, losses and win rate in percent."""
    total, wins = F.col("matches"), F.col("wins")
    return table.select(
        "team_name", total.alias("total_matches"), "wins", (total - wins).alias("losses"), (wins * 100 / total).alias("win_rate")
    )
