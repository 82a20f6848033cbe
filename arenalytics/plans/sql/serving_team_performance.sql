WITH matches AS (
  SELECT * FROM match_feed
  QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
),
team_rows AS (
  SELECT match_id, 1 AS side, team_1_name AS team_name, team_1_kills AS total_kills, team_1_gold AS total_gold,
         match_duration, CASE WHEN winner_name = team_1_name THEN 1 ELSE 0 END AS wins
  FROM matches WHERE status = 'finished'
  UNION ALL
  SELECT match_id, 2, team_2_name, team_2_kills, team_2_gold,
         match_duration, CASE WHEN winner_name = team_2_name THEN 1 ELSE 0 END
  FROM matches WHERE status = 'finished'
)
SELECT team_name, CAST(count(*) AS INTEGER) AS total_matches, CAST(sum(wins) AS INTEGER) AS wins,
       CAST(sum(1 - wins) AS INTEGER) AS losses,
       CAST(round(sum(wins) * 100.0 / count(*), 2) AS DECIMAL(5,2)) AS win_rate,
       CAST(floor(avg(match_duration)) AS INTEGER) AS avg_match_duration
FROM team_rows WHERE team_name IS NOT NULL GROUP BY team_name
