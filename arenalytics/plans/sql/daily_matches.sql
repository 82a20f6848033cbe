WITH matches AS (
  SELECT * FROM match_feed
  QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT CAST(timezone('UTC', started_at) AS DATE) AS match_date, count(*) AS match_count
FROM matches WHERE started_at IS NOT NULL GROUP BY 1
