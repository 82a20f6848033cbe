WITH matches AS (
  SELECT * FROM match_feed
  QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT team_1_name AS team_name FROM matches UNION SELECT team_2_name FROM matches
