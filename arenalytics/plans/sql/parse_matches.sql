WITH msgs AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS t
  FROM topic_log WHERE topic = 'match-updates'
)
SELECT
  json_extract_string(t, '$.match_id') AS match_id,
  json_extract_string(t, '$.game_id') AS game_id,
  json_extract_string(t, '$.platform_game_id') AS platform_game_id,
  json_extract_string(t, '$.tournament_id') AS tournament_id,
  json_extract_string(t, '$.tournament_name') AS tournament_name,
  json_extract_string(t, '$.game_version') AS game_version,
  json_extract_string(t, '$.patch') AS patch,
  json_extract_string(t, '$.team_1_id') AS team_1_id,
  json_extract_string(t, '$.team_1_name') AS team_1_name,
  json_extract_string(t, '$.team_2_id') AS team_2_id,
  json_extract_string(t, '$.team_2_name') AS team_2_name,
  json_extract_string(t, '$.winner_id') AS winner_id,
  json_extract_string(t, '$.winner_name') AS winner_name,
  CASE WHEN json_type(t, '$.match_duration') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.match_duration') AS INTEGER) END AS match_duration,
  CASE WHEN json_type(t, '$.team_1_kills') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.team_1_kills') AS INTEGER) END AS team_1_kills,
  CASE WHEN json_type(t, '$.team_2_kills') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.team_2_kills') AS INTEGER) END AS team_2_kills,
  CASE WHEN json_type(t, '$.team_1_gold') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.team_1_gold') AS INTEGER) END AS team_1_gold,
  CASE WHEN json_type(t, '$.team_2_gold') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.team_2_gold') AS INTEGER) END AS team_2_gold,
  CASE WHEN json_type(t, '$.team_1_towers') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.team_1_towers') AS INTEGER) END AS team_1_towers,
  CASE WHEN json_type(t, '$.team_2_towers') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.team_2_towers') AS INTEGER) END AS team_2_towers,
  json_extract_string(t, '$.status') AS status,
  CASE WHEN json_type(t, '$.started_at') = 'VARCHAR' THEN TRY_CAST(json_extract_string(t, '$.started_at') AS TIMESTAMPTZ) END AS started_at,
  CASE WHEN json_type(t, '$.finished_at') = 'VARCHAR' THEN TRY_CAST(json_extract_string(t, '$.finished_at') AS TIMESTAMPTZ) END AS finished_at,
  json_extract_string(t, '$.match_type') AS match_type,
  CASE WHEN json_type(t, '$.game_number') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.game_number') AS INTEGER) END AS game_number,
  json_extract_string(t, '$.data_source') AS data_source,
  CASE WHEN json_type(t, '$.ingestion_timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.ingestion_timestamp') AS BIGINT) END AS ingestion_timestamp,
  "timestamp" AS kafka_timestamp, "partition", "offset"
FROM msgs
WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
