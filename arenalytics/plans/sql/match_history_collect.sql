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
),
resolved AS (
  SELECT DISTINCT CASE WHEN req.has_tag THEN i.p ELSE coalesce(l.p, i.p) END AS puuid
  FROM req
  LEFT JOIN by_id i ON i.game_name = req.name AND i.tag_line = req.tag
  LEFT JOIN by_legacy l ON NOT req.has_tag AND l.legacy_name = req.handle
),
listed AS (
  SELECT puuid, match_id, max(played_at) AS played_at FROM match_index
  WHERE puuid IN (SELECT puuid FROM resolved WHERE puuid IS NOT NULL) GROUP BY puuid, match_id
),
recent AS (
  SELECT * FROM listed
  QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY played_at DESC NULLS LAST, match_id) <= 20
),
objects AS (
  SELECT "partition", "offset", try(decode(value)) AS t FROM topic_log WHERE topic = 'api-matches'
),
payloads AS (
  SELECT json_extract_string(t, '$.metadata.matchId') AS match_id, t AS payload FROM objects
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' AND json_extract_string(t, '$.metadata.matchId') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(t, '$.metadata.matchId') ORDER BY "offset", "partition") = 1
),
history AS (
  SELECT recent.puuid, recent.match_id, recent.played_at, payloads.payload
  FROM recent JOIN payloads USING (match_id)
)
SELECT match_id AS key, min(payload) AS value FROM history GROUP BY match_id
