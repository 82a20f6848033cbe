WITH msgs AS (
  SELECT "partition", "offset", "timestamp", key, try(decode(value)) AS t
  FROM topic_log WHERE topic = 'api-matches'
),
objects AS (
  SELECT * FROM msgs WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
),
payloads AS (
  SELECT *, json_extract_string(t, '$.metadata.matchId') AS match_id FROM objects
  WHERE NOT (coalesce(CAST(json_extract(t, '$.test') AS BOOLEAN), false)
             OR coalesce(starts_with(json_extract_string(t, '$.metadata.matchId'), 'TEST'), false))
),
feed AS (
  SELECT *,
    coalesce(CAST(json_extract(t, '$.info.gameDuration') AS INTEGER), 0) AS game_duration,
    coalesce(json_array_length(json_extract(t, '$.info.participants')), 0) AS participants_count,
    coalesce(json_extract_string(t, '$.info.gameMode'), 'N/A') AS game_mode,
    CAST(json_extract(t, '$.info.participants[*]') AS JSON[]) AS parts
  FROM payloads
),
totals AS (
  SELECT *,
    list_sum([coalesce(CAST(x->>'kills' AS BIGINT), 0) for x in parts]) AS k,
    list_sum([coalesce(CAST(x->>'deaths' AS BIGINT), 0) for x in parts]) AS d,
    list_sum([coalesce(CAST(x->>'assists' AS BIGINT), 0) for x in parts]) AS a
  FROM feed
),
kda AS (
  SELECT *, CASE WHEN participants_count > 0
    THEN CAST(round_even(CAST(CAST(CAST(k + a AS DOUBLE) / greatest(d, 1) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END AS avg_kda
  FROM totals
)
SELECT "partition", "offset",
  coalesce(match_id, 'N/A') AS match_id,
  coalesce(json_extract_string(t, '$.info.gameId'), 'N/A') AS game_id,
  game_mode,
  coalesce(json_extract_string(t, '$.info.gameType'), 'N/A') AS game_type,
  coalesce(json_extract_string(t, '$.info.gameVersion'), 'N/A') AS game_version,
  coalesce(json_extract_string(t, '$.info.mapId'), 'N/A') AS map_id,
  game_duration,
  CAST(participants_count AS INTEGER) AS participants_count,
  CASE WHEN CAST(json_extract(t, '$.info.gameStartTimestamp') AS BIGINT) <> 0
       THEN epoch_ms(CAST(json_extract(t, '$.info.gameStartTimestamp') AS BIGINT)) END AS game_start,
  CASE WHEN CAST(json_extract(t, '$.info.gameEndTimestamp') AS BIGINT) <> 0
       THEN epoch_ms(CAST(json_extract(t, '$.info.gameEndTimestamp') AS BIGINT)) END AS game_end,
  CASE WHEN participants_count > 0 THEN k END AS total_kills,
  CASE WHEN participants_count > 0 THEN d END AS total_deaths,
  CASE WHEN participants_count > 0 THEN a END AS total_assists,
  avg_kda
FROM kda
