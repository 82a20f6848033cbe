"""Record layouts of the match, player and vendor feeds.

The flat match record has 27 fields and the player profile 28; both arrive
as JSON on their topics and land in silver with message lineage appended.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 fields of a flat match record, in wire order.
MATCH_FIELDS: list[tuple[str, T.DataType]] = [
    ("match_id", T.StringType()),
    ("game_id", T.StringType()),
    ("platform_game_id", T.StringType()),
    ("tournament_id", T.StringType()),
    ("tournament_name", T.StringType()),
    ("game_version", T.StringType()),
    ("patch", T.StringType()),
    ("team_1_id", T.StringType()),
    ("team_1_name", T.StringType()),
    ("team_2_id", T.StringType()),
    ("team_2_name", T.StringType()),
    ("winner_id", T.StringType()),
    ("winner_name", T.StringType()),
    ("match_duration", T.IntegerType()),
    ("team_1_kills", T.IntegerType()),
    ("team_2_kills", T.IntegerType()),
    ("team_1_gold", T.IntegerType()),
    ("team_2_gold", T.IntegerType()),
    ("team_1_towers", T.IntegerType()),
    ("team_2_towers", T.IntegerType()),
    ("status", T.StringType()),
    ("started_at", T.TimestampType()),
    ("finished_at", T.TimestampType()),
    ("match_type", T.StringType()),
    ("game_number", T.IntegerType()),
    ("data_source", T.StringType()),
    ("ingestion_timestamp", T.LongType()),
]

# The 28 fields of a player profile snapshot, in wire order.
PLAYER_FIELDS: list[tuple[str, T.DataType]] = [
    ("player_id", T.StringType()),
    ("summoner_name", T.StringType()),
    ("game_name", T.StringType()),
    ("tag_line", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("nickname", T.StringType()),
    ("nationality", T.StringType()),
    ("current_team_id", T.StringType()),
    ("current_team_name", T.StringType()),
    ("role", T.StringType()),
    ("active", T.BooleanType()),
    ("professional", T.BooleanType()),
    ("total_games", T.IntegerType()),
    ("total_wins", T.IntegerType()),
    ("total_losses", T.IntegerType()),
    ("win_rate", T.DoubleType()),
    ("avg_kills", T.DoubleType()),
    ("avg_deaths", T.DoubleType()),
    ("avg_assists", T.DoubleType()),
    ("kda_ratio", T.DoubleType()),
    ("avg_cs_per_min", T.DoubleType()),
    ("avg_gold_per_min", T.DoubleType()),
    ("last_match_date", T.TimestampType()),
    ("recent_form", T.StringType()),
    ("data_source", T.StringType()),
    ("profile_updated_at", T.TimestampType()),
    ("ingestion_timestamp", T.LongType()),
]

MATCH_COLUMNS = [name for name, _ in MATCH_FIELDS]
PLAYER_COLUMNS = [name for name, _ in PLAYER_FIELDS]

# Lineage added to every landed message.
LINEAGE_COLUMNS = ["kafka_timestamp", "partition", "offset"]

CORRUPT_COLUMN = "_corrupt_record"


def struct_of(fields: list[tuple[str, T.DataType]], corrupt_column: bool = False) -> T.StructType:
    """A StructType for ``fields``; optionally with a column for unparsable text."""
    out = [T.StructField(name, dtype, True) for name, dtype in fields]
    if corrupt_column:
        out.append(T.StructField(CORRUPT_COLUMN, T.StringType(), True))
    return T.StructType(out)


MATCH_SCHEMA = struct_of(MATCH_FIELDS)
PLAYER_SCHEMA = struct_of(PLAYER_FIELDS)

# Silver tables written by the ingest streams: the record, its lineage and
# the derived columns.
_SILVER_LINEAGE = [
    ("kafka_timestamp", T.TimestampType()),
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("processing_timestamp", T.TimestampType()),
]
MATCH_FEED_SCHEMA = struct_of(MATCH_FIELDS + _SILVER_LINEAGE[:3])
MATCH_SILVER_SCHEMA = struct_of(
    MATCH_FIELDS + _SILVER_LINEAGE + [("duration_minutes", T.IntegerType()), ("is_completed", T.BooleanType())]
)
PLAYER_SILVER_SCHEMA = struct_of(
    PLAYER_FIELDS
    + _SILVER_LINEAGE
    + [
        ("calculated_win_rate", T.DoubleType()),
        ("calculated_kda", T.DoubleType()),
        ("status", T.StringType()),
        ("full_name", T.StringType()),
        ("has_activity", T.BooleanType()),
    ]
)

# Raw topic rows as a stream source returns them.
TOPIC_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# Vendor match payload: metadata plus info with a participant array.  Ids and
# the map id are read as text whatever their JSON type; times are epoch ms.
PARTICIPANT_SCHEMA = T.StructType(
    [
        T.StructField("puuid", T.StringType()),
        T.StructField("summonerName", T.StringType()),
        T.StructField("championName", T.StringType()),
        T.StructField("kills", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("assists", T.LongType()),
        T.StructField("win", T.BooleanType()),
    ]
)

VENDOR_SCHEMA = T.StructType(
    [
        T.StructField("test", T.BooleanType()),
        T.StructField(
            "metadata",
            T.StructType(
                [
                    T.StructField("dataVersion", T.StringType()),
                    T.StructField("matchId", T.StringType()),
                    T.StructField("participants", T.ArrayType(T.StringType())),
                ]
            ),
        ),
        T.StructField(
            "info",
            T.StructType(
                [
                    T.StructField("gameId", T.StringType()),
                    T.StructField("gameCreation", T.LongType()),
                    T.StructField("gameStartTimestamp", T.LongType()),
                    T.StructField("gameEndTimestamp", T.LongType()),
                    T.StructField("gameDuration", T.LongType()),
                    T.StructField("gameMode", T.StringType()),
                    T.StructField("gameType", T.StringType()),
                    T.StructField("gameVersion", T.StringType()),
                    T.StructField("mapId", T.StringType()),
                    T.StructField("participants", T.ArrayType(PARTICIPANT_SCHEMA)),
                ]
            ),
        ),
    ]
)

# One stream progress report (the JSON of StreamingQueryProgress).
PROGRESS_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("description", T.StringType()),
        T.StructField("startOffset", T.StringType()),
        T.StructField("endOffset", T.StringType()),
        T.StructField("numInputRows", T.LongType()),
        T.StructField("inputRowsPerSecond", T.DoubleType()),
        T.StructField("processedRowsPerSecond", T.DoubleType()),
    ]
)

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("runId", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("batchId", T.LongType()),
        T.StructField("numInputRows", T.LongType()),
        T.StructField("inputRowsPerSecond", T.DoubleType()),
        T.StructField("processedRowsPerSecond", T.DoubleType()),
        T.StructField("durationMs", T.MapType(T.StringType(), T.LongType())),
        T.StructField("sources", T.ArrayType(PROGRESS_SOURCE_SCHEMA)),
        T.StructField(
            "sink",
            T.StructType(
                [
                    T.StructField("description", T.StringType()),
                    T.StructField("numOutputRows", T.LongType()),
                ]
            ),
        ),
    ]
)
