WITH games AS (
  SELECT * FROM player_games
  QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY ingestion_timestamp DESC) = 1
),
rates AS (
  UNPIVOT (
    SELECT player_id, match_id, game_timestamp, COLUMNS(
      lambda c: c IN ('kills', 'deaths', 'assists', 'cs', 'gold_earned', 'damage_dealt', 'damage_taken', 'vision_score')
    ) / (game_duration / 60) FROM games WHERE game_timestamp IS NOT NULL AND game_duration > 0
  ) ON kills, deaths, assists, cs, gold_earned, damage_dealt, damage_taken, vision_score INTO NAME metric VALUE value
),
compared AS (
  SELECT one.player_id, one.match_id, one.game_timestamp, one.metric, one.value,
    count(*) AS n, avg(earlier.value) AS expected, stddev_pop(earlier.value) AS spread,
    min(earlier.value) < max(earlier.value) AS varied
  FROM rates one
  JOIN rates earlier ON earlier.player_id = one.player_id AND earlier.metric = one.metric
    AND earlier.game_timestamp < one.game_timestamp
  GROUP BY one.player_id, one.match_id, one.game_timestamp, one.metric, one.value
)
SELECT player_id, match_id, game_timestamp, metric, value, expected, (value - expected) / spread AS score
FROM compared WHERE n >= 10 AND varied AND abs((value - expected) / spread) > 3
