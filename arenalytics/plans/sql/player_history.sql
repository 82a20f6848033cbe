WITH versions AS (
  SELECT player_id, ingestion_timestamp, current_team_id, role, active FROM profile_feed
  QUALIFY row_number() OVER (
    PARTITION BY player_id, ingestion_timestamp ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY ingestion_timestamp NULLS FIRST) AS n FROM versions
),
starts AS (
  SELECT one.* FROM numbered one
  LEFT JOIN numbered last ON last.player_id = one.player_id AND last.n = one.n - 1
  WHERE last.n IS NULL OR last.current_team_id IS DISTINCT FROM one.current_team_id
    OR last.role IS DISTINCT FROM one.role OR last.active IS DISTINCT FROM one.active
)
SELECT player_id, epoch_ms(ingestion_timestamp) AS valid_from,
  epoch_ms(lead(ingestion_timestamp) OVER (PARTITION BY player_id ORDER BY n)) AS valid_to,
  current_team_id, role, active
FROM starts
