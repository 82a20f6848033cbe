WITH matches AS (
  SELECT * FROM match_feed
  QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
),
sides AS (
  SELECT team_1_name AS team_name, team_2_name AS opponent_name, CASE WHEN winner_name = team_1_name THEN 1 ELSE 0 END AS w
  FROM matches WHERE status = 'finished'
  UNION ALL
  SELECT team_2_name, team_1_name, CASE WHEN winner_name = team_2_name THEN 1 ELSE 0 END
  FROM matches WHERE status = 'finished'
)
SELECT team_name, opponent_name, count(*) AS matches, sum(w) AS wins, sum(1 - w) AS losses
FROM sides GROUP BY team_name, opponent_name
