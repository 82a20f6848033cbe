WITH games AS (
  SELECT * FROM player_games
  QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY ingestion_timestamp DESC) = 1
)
SELECT champion_played AS champion, count(*) AS picks, count(DISTINCT match_id) AS matches,
  CAST(count(DISTINCT match_id) * 100.0 / (SELECT count(DISTINCT match_id) FROM games) AS DOUBLE) AS pick_rate
FROM games WHERE champion_played IS NOT NULL GROUP BY champion_played
