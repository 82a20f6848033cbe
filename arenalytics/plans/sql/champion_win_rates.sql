WITH games AS (
  SELECT * FROM player_games
  QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY ingestion_timestamp DESC) = 1
)
SELECT champion_played AS champion, count(*) AS games, count(*) FILTER (WHERE team_result = 'win') AS wins,
       CAST(count(*) FILTER (WHERE team_result = 'win') * 100.0 / count(*) AS DOUBLE) AS win_rate
FROM games WHERE champion_played IS NOT NULL GROUP BY champion_played
