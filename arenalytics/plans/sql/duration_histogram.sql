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
minutes AS (SELECT CAST(game_duration AS DOUBLE) / 60.0 AS m FROM feed),
bounds AS (SELECT min(m) AS lo, max(m) AS hi FROM minutes),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((m - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) END AS bin
  FROM minutes, bounds
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(r.range AS INTEGER) AS bin, lo + (r.range - 1) * ((hi - lo) / 20) AS low, lo + r.range * ((hi - lo) / 20) AS high,
       coalesce(counts.n, 0) AS match_count
FROM range(1, 21) r, bounds LEFT JOIN counts ON counts.bin = r.range
