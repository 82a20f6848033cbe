WITH matches AS (
  SELECT * FROM match_feed
  QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
),
hourly AS (
  SELECT date_trunc('hour', timezone('UTC', started_at)) AS t, count(*) AS n, avg(match_duration) AS d
  FROM matches WHERE started_at IS NOT NULL GROUP BY 1
)
SELECT timezone('UTC', t) AS time, 'match_count' AS metric, CAST(n AS DOUBLE) AS value FROM hourly
UNION ALL
SELECT timezone('UTC', t), 'avg_duration', d FROM hourly
