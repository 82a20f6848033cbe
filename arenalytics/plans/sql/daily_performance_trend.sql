WITH games AS (
  SELECT * FROM player_games
  QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY ingestion_timestamp DESC) = 1
)
SELECT player_id, CAST(timezone('UTC', game_timestamp) AS DATE) AS day, count(*) AS games,
  (sum(coalesce(kills, 0)) + sum(coalesce(assists, 0))) / greatest(sum(coalesce(deaths, 0)), 1) AS kda,
  CAST(count(*) FILTER (WHERE team_result = 'win') * 100.0 / count(*) AS DOUBLE) AS win_rate
FROM games WHERE game_timestamp IS NOT NULL GROUP BY 1, 2
