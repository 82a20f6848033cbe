WITH matches AS (
  SELECT * FROM match_feed
  QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
),
games AS (
  SELECT * FROM player_games
  QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY ingestion_timestamp DESC) = 1
),
team_rows AS (
  SELECT team_1_name AS team_name, CASE WHEN winner_name = team_1_name THEN 1 ELSE 0 END AS wins FROM matches WHERE status = 'finished'
  UNION ALL
  SELECT team_2_name, CASE WHEN winner_name = team_2_name THEN 1 ELSE 0 END FROM matches WHERE status = 'finished'
),
rec AS (
  SELECT team_name, count(*) AS n, sum(wins) AS w, sum(1 - wins) AS l,
         CAST(round(sum(wins) * 100.0 / count(*), 2) AS DECIMAL(5,2)) AS win_rate
  FROM team_rows WHERE team_name IS NOT NULL GROUP BY team_name
),
combat AS (
  SELECT CASE WHEN g.side = 1 THEN m.team_1_name WHEN g.side = 2 THEN m.team_2_name END AS team_name,
         sum(kills) AS k, sum(deaths) AS d, sum(assists) AS a
  FROM games g JOIN matches m USING (match_id) GROUP BY 1
)
SELECT rec.team_name, CAST(rank() OVER (ORDER BY win_rate DESC, w DESC) AS INTEGER) AS rank,
  CAST(n AS INTEGER) AS total_matches, CAST(w AS INTEGER) AS wins, CAST(l AS INTEGER) AS losses, win_rate,
  CAST(round((coalesce(k, 0) + coalesce(a, 0)) / greatest(coalesce(d, 0), 1), 2) AS DECIMAL(8,2)) AS avg_kda,
  CAST(coalesce(k, 0) AS INTEGER) AS total_kills, CAST(coalesce(d, 0) AS INTEGER) AS total_deaths,
  CAST(coalesce(a, 0) AS INTEGER) AS total_assists
FROM rec LEFT JOIN combat USING (team_name)
