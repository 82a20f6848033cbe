WITH versions AS (
  SELECT 'latest_matches' AS dataset, match_id AS id, kafka_timestamp, "partition", "offset", ingestion_timestamp FROM match_feed
  UNION ALL
  SELECT 'latest_players', player_id, kafka_timestamp, "partition", "offset", ingestion_timestamp FROM profile_feed
), numbered AS (
  SELECT dataset, id, CAST(date_trunc('month', kafka_timestamp AT TIME ZONE 'UTC') AS DATE) AS load_month,
    dense_rank() OVER (
      PARTITION BY dataset, id
      ORDER BY ingestion_timestamp NULLS FIRST, kafka_timestamp, "partition", "offset") AS version
  FROM versions
), loads AS (
  SELECT dataset, load_month, id, count(*) AS n, max(version) AS newest FROM numbered GROUP BY ALL
), compared AS (
  SELECT *, max(newest) OVER (
    PARTITION BY dataset, id ORDER BY load_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
  FROM loads
), counted AS (
  SELECT dataset, load_month, CAST(sum(n) AS BIGINT) AS row_count,
    count(*) FILTER (known IS NULL) AS added,
    count(*) FILTER (newest > known) AS replaced,
    count(*) FILTER (newest <= known) AS kept
  FROM compared GROUP BY dataset, load_month
)
SELECT *, CAST(sum(added) OVER (PARTITION BY dataset ORDER BY load_month) AS BIGINT) AS total_rows FROM counted
