WITH objects AS (
  SELECT "timestamp", "partition", "offset", try(decode(value)) AS t FROM topic_log WHERE topic = 'api-matches'
),
identified AS (
  SELECT *, json_extract_string(t, '$.metadata.matchId') AS match_id FROM objects
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
),
matches AS (
  SELECT * FROM identified
  WHERE match_id <> '' AND NOT starts_with(match_id, 'TEST') AND coalesce(json_extract_string(t, '$.test'), '') <> 'true'
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY "timestamp", "partition", "offset") = 1
),
places AS (
  SELECT *, CAST(json_array_length(t, '$.info.participants') AS BIGINT) AS n, unnest(range(n)) AS i
  FROM matches
),
players AS (
  SELECT *, json_extract(t, '$.info.participants[' || i || ']') AS x FROM places
)
SELECT json_extract_string(x, '$.puuid') AS player_id, match_id,
       make_timestamp(nullif(CAST(json_extract_string(t, '$.info.gameStartTimestamp') AS BIGINT), 0) * 1000) AS game_timestamp,
       json_extract_string(x, '$.championName') AS champion_played,
       CAST(NULL AS VARCHAR) AS "position",
       coalesce(CAST(json_extract_string(x, '$.kills') AS INT), 0) AS kills,
       coalesce(CAST(json_extract_string(x, '$.deaths') AS INT), 0) AS deaths,
       coalesce(CAST(json_extract_string(x, '$.assists') AS INT), 0) AS assists,
       NULL AS cs, NULL AS gold_earned, NULL AS damage_dealt, NULL AS damage_taken, NULL AS vision_score,
       CAST(json_extract_string(t, '$.info.gameDuration') AS INT) AS game_duration,
       CASE json_extract_string(x, '$.win') WHEN 'true' THEN 'win' WHEN 'false' THEN 'loss' END AS team_result,
       CASE WHEN i < n // 2 THEN 1 ELSE 2 END AS side,
       epoch_ms("timestamp") AS ingestion_timestamp
FROM players
WHERE player_id <> ''
QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY i) = 1
