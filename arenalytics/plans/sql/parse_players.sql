WITH msgs AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS t
  FROM topic_log WHERE topic = 'profile-updates'
)
SELECT
  json_extract_string(t, '$.player_id') AS player_id,
  json_extract_string(t, '$.summoner_name') AS summoner_name,
  json_extract_string(t, '$.game_name') AS game_name,
  json_extract_string(t, '$.tag_line') AS tag_line,
  json_extract_string(t, '$.first_name') AS first_name,
  json_extract_string(t, '$.last_name') AS last_name,
  json_extract_string(t, '$.nickname') AS nickname,
  json_extract_string(t, '$.nationality') AS nationality,
  json_extract_string(t, '$.current_team_id') AS current_team_id,
  json_extract_string(t, '$.current_team_name') AS current_team_name,
  json_extract_string(t, '$.role') AS role,
  CASE WHEN json_type(t, '$.active') = 'BOOLEAN' THEN CAST(json_extract(t, '$.active') AS BOOLEAN) END AS active,
  CASE WHEN json_type(t, '$.professional') = 'BOOLEAN' THEN CAST(json_extract(t, '$.professional') AS BOOLEAN) END AS professional,
  CASE WHEN json_type(t, '$.total_games') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.total_games') AS INTEGER) END AS total_games,
  CASE WHEN json_type(t, '$.total_wins') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.total_wins') AS INTEGER) END AS total_wins,
  CASE WHEN json_type(t, '$.total_losses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.total_losses') AS INTEGER) END AS total_losses,
  CASE WHEN json_type(t, '$.win_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.win_rate') AS DOUBLE) END AS win_rate,
  CASE WHEN json_type(t, '$.avg_kills') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.avg_kills') AS DOUBLE) END AS avg_kills,
  CASE WHEN json_type(t, '$.avg_deaths') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.avg_deaths') AS DOUBLE) END AS avg_deaths,
  CASE WHEN json_type(t, '$.avg_assists') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.avg_assists') AS DOUBLE) END AS avg_assists,
  CASE WHEN json_type(t, '$.kda_ratio') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.kda_ratio') AS DOUBLE) END AS kda_ratio,
  CASE WHEN json_type(t, '$.avg_cs_per_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.avg_cs_per_min') AS DOUBLE) END AS avg_cs_per_min,
  CASE WHEN json_type(t, '$.avg_gold_per_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.avg_gold_per_min') AS DOUBLE) END AS avg_gold_per_min,
  CASE WHEN json_type(t, '$.last_match_date') = 'VARCHAR' THEN TRY_CAST(json_extract_string(t, '$.last_match_date') AS TIMESTAMPTZ) END AS last_match_date,
  json_extract_string(t, '$.recent_form') AS recent_form,
  json_extract_string(t, '$.data_source') AS data_source,
  CASE WHEN json_type(t, '$.profile_updated_at') = 'VARCHAR' THEN TRY_CAST(json_extract_string(t, '$.profile_updated_at') AS TIMESTAMPTZ) END AS profile_updated_at,
  CASE WHEN json_type(t, '$.ingestion_timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.ingestion_timestamp') AS BIGINT) END AS ingestion_timestamp,
  "timestamp" AS kafka_timestamp, "partition", "offset"
FROM msgs
WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
