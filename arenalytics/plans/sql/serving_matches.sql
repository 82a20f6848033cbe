WITH matches AS (
  SELECT * FROM match_feed
  QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT match_id, tournament_name, status, started_at, finished_at AS completed_at,
       match_duration AS duration_seconds, winner_name,
       CASE WHEN winner_name = team_1_name THEN team_2_name WHEN winner_name = team_2_name THEN team_1_name END AS loser_name,
       CASE WHEN team_1_name IS NOT NULL OR team_2_name IS NOT NULL THEN concat_ws(' vs ', team_1_name, team_2_name) END AS teams
FROM matches
