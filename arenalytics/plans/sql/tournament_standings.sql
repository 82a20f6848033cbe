WITH matches AS (
  SELECT * FROM match_feed
  QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
),
sides AS (
  SELECT tournament_name, team_1_name AS team_name, CASE WHEN winner_name = team_1_name THEN 1 ELSE 0 END AS w
  FROM matches WHERE status = 'finished'
  UNION ALL
  SELECT tournament_name, team_2_name, CASE WHEN winner_name = team_2_name THEN 1 ELSE 0 END
  FROM matches WHERE status = 'finished'
),
rec AS (
  SELECT tournament_name, team_name, count(*) AS matches, sum(w) AS wins, sum(1 - w) AS losses,
         CAST(sum(w) * 100.0 / count(*) AS DOUBLE) AS win_rate
  FROM sides WHERE team_name IS NOT NULL GROUP BY tournament_name, team_name
)
SELECT tournament_name, team_name, matches, wins, losses, win_rate,
       CAST(rank() OVER (PARTITION BY tournament_name ORDER BY win_rate DESC, wins DESC) AS INTEGER) AS rank
FROM rec
