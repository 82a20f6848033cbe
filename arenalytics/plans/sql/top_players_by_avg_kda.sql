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
games AS (
  SELECT * FROM player_games
  QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY ingestion_timestamp DESC) = 1
),
k AS (
  SELECT player_id,
    ((coalesce(kills, 0) + coalesce(assists, 0)) * 200 + greatest(coalesce(deaths, 0), 1)) // (2 * greatest(coalesce(deaths, 0), 1)) AS k100
  FROM games
),
a AS (
  SELECT player_id, ((2 * sum(k100) + count(*)) // (2 * count(*))) / 100.0 AS avg_kda
  FROM k GROUP BY player_id HAVING count(*) >= 10
)
SELECT a.player_id, p.summoner_name, avg_kda,
  CAST(row_number() OVER (ORDER BY avg_kda DESC, a.player_id) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (ORDER BY avg_kda DESC) AS INTEGER) AS dense_rank
FROM a LEFT JOIN p USING (player_id)
ORDER BY avg_kda DESC, a.player_id LIMIT 100
