WITH resolved AS (
WITH accounts AS (
  SELECT * FROM account_lookups
  QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY fetched_at DESC, game_name DESC, tag_line DESC) = 1
),
by_id AS (SELECT game_name, tag_line, min(puuid) AS p FROM accounts GROUP BY game_name, tag_line),
by_legacy AS (SELECT legacy_name, min(puuid) AS p FROM accounts WHERE legacy_name IS NOT NULL GROUP BY legacy_name),
req AS (
  SELECT request_id, handle, strpos(handle, '#') > 0 AS has_tag,
         CASE WHEN strpos(handle, '#') > 0 THEN substr(handle, 1, strpos(handle, '#') - 1) ELSE handle END AS name,
         CASE WHEN strpos(handle, '#') > 0 THEN substr(handle, strpos(handle, '#') + 1) ELSE 'NA1' END AS tag
  FROM handle_requests WHERE handle IS NOT NULL
)
SELECT req.request_id, req.handle, CASE WHEN req.has_tag THEN i.p ELSE coalesce(l.p, i.p) END AS puuid
FROM req
LEFT JOIN by_id i ON i.game_name = req.name AND i.tag_line = req.tag
LEFT JOIN by_legacy l ON NOT req.has_tag AND l.legacy_name = req.handle
),
games AS (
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
),
accounts AS (
  SELECT * FROM account_lookups
  QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY fetched_at DESC, game_name DESC, tag_line DESC) = 1
),
tracked AS (SELECT puuid, count(*) AS requests FROM resolved WHERE puuid IS NOT NULL GROUP BY puuid),
champions AS (
  SELECT player_id, champion_played FROM games WHERE champion_played IS NOT NULL GROUP BY player_id, champion_played
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, champion_played) = 1
)
SELECT t.puuid, a.game_name, a.tag_line, t.requests, count(g.match_id) AS games,
  count(*) FILTER (g.team_result = 'win') AS wins,
  CASE WHEN count(g.match_id) > 0 THEN count(*) FILTER (g.team_result = 'win') * 100 / count(g.match_id) END AS win_rate,
  sum(g.kills + g.assists) / greatest(sum(g.deaths), 1) AS kda,
  any_value(c.champion_played) AS top_champion, max(g.game_timestamp) AS last_played
FROM tracked t
JOIN accounts a USING (puuid)
LEFT JOIN games g ON g.player_id = t.puuid
LEFT JOIN champions c ON c.player_id = t.puuid
GROUP BY t.puuid, a.game_name, a.tag_line, t.requests
