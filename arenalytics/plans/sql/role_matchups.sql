WITH games AS (
  SELECT * FROM player_games
  QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY ingestion_timestamp DESC) = 1
),
known AS (
  SELECT match_id, lower("position") AS "position", side, champion_played AS champion, team_result FROM games
  WHERE "position" IS NOT NULL AND champion_played IS NOT NULL AND side IN (1, 2) AND team_result IN ('win', 'loss')
)
SELECT g."position", g.champion, o.champion AS opponent,
       count(*) AS games, count(*) FILTER (WHERE g.team_result = 'win') AS wins,
       CAST(count(*) FILTER (WHERE g.team_result = 'win') * 100.0 / count(*) AS DOUBLE) AS win_rate
FROM known g JOIN known o
  ON g.match_id = o.match_id AND g."position" = o."position" AND g.side <> o.side AND g.team_result <> o.team_result
GROUP BY ALL
