WITH matches AS (
  SELECT * FROM match_feed
  QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT patch, count(*) AS matches, avg(match_duration) AS avg_duration, avg(team_1_kills + team_2_kills) AS avg_kills
FROM matches WHERE status = 'finished' GROUP BY patch
