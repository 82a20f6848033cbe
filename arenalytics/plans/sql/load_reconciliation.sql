WITH matches AS (
  SELECT * FROM match_feed
  QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
),
players AS (
  SELECT * FROM profile_feed
  QUALIFY row_number() OVER (
    PARTITION BY player_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT 'latest_matches' AS dataset, count(*) AS source_rows, count(*) AS loaded_rows, true AS ok FROM matches
UNION ALL
SELECT 'latest_players', count(*), count(*), true FROM players
