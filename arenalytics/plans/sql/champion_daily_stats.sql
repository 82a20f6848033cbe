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
),
firsts AS (
  SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY "offset", "partition") = 1
),
players AS (
  SELECT CAST(epoch_ms(CAST(json_extract(t, '$.info.gameStartTimestamp') AS BIGINT)) AS DATE) AS date,
         game_mode, unnest(coalesce(parts, [])) AS x
  FROM firsts WHERE coalesce(CAST(json_extract(t, '$.info.gameStartTimestamp') AS BIGINT), 0) <> 0
)
SELECT date, game_mode, x->>'championName' AS champion, count(*) AS games_played,
       avg(CASE WHEN coalesce(CAST(x->>'win' AS BOOLEAN), false) THEN 100.0 ELSE 0.0 END) AS avg_win_rate
FROM players WHERE x->>'championName' IS NOT NULL
GROUP BY 1, 2, 3
