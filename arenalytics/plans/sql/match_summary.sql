WITH matches AS (
  SELECT * FROM match_feed
  QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT (SELECT count(*) FROM matches) AS total_matches,
       (SELECT count(*) FROM (SELECT DISTINCT tournament_name FROM matches)) AS unique_tournaments,
       (SELECT count(*) FROM (SELECT team_1_name FROM matches UNION SELECT team_2_name FROM matches)) AS unique_teams,
       (SELECT avg(match_duration) FROM matches) AS avg_duration_seconds
