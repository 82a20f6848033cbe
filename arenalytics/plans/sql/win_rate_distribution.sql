WITH players AS (
  SELECT * FROM profile_feed
  QUALIFY row_number() OVER (
    PARTITION BY player_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
),
p AS (
  SELECT *,
    coalesce(kda_ratio, CASE
      WHEN avg_deaths > 0 THEN CAST(round(CAST(CAST((avg_kills + avg_assists) / avg_deaths AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)
      WHEN avg_deaths = 0 THEN 99.99 END) AS kda,
    coalesce(win_rate, CASE
      WHEN total_games > 0 THEN CAST(round(CAST(CAST(total_wins * 100 / total_games AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END) AS wr
  FROM players
),
b AS (SELECT CAST(greatest(least(floor(wr / 10), 9), 0) AS INTEGER) AS bin, count(*) AS n FROM p WHERE wr IS NOT NULL GROUP BY 1)
SELECT CAST(r.range * 10 AS INTEGER) AS bin_start, coalesce(b.n, 0) AS player_count
FROM range(10) r LEFT JOIN b ON b.bin = r.range
