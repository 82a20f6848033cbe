WITH matches AS (
  SELECT * FROM match_feed
  QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT * EXCLUDE (kafka_timestamp, "partition", "offset") FROM matches
WHERE status = 'finished' AND tournament_id = 'TRN-OPEN-0000'
  AND started_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'
