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
r AS (
  SELECT role, count(*) AS total_players, avg(kda) FILTER (WHERE kda <> 99.99) AS avg_kda,
         avg(wr) AS avg_win_rate, avg(avg_kills) AS avg_kills, avg(avg_deaths) AS avg_deaths, avg(avg_assists) AS avg_assists
  FROM p WHERE role IS NOT NULL GROUP BY role
)
SELECT role, CAST(total_players AS INTEGER) AS total_players,
  TRY_CAST(round(CAST(CAST(avg_kda AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(8,2)) AS avg_kda,
  TRY_CAST(round(CAST(CAST(avg_win_rate AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS avg_win_rate,
  TRY_CAST(round(CAST(CAST(avg_kills AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(8,2)) AS avg_kills,
  TRY_CAST(round(CAST(CAST(avg_deaths AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(8,2)) AS avg_deaths,
  TRY_CAST(round(CAST(CAST(avg_assists AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(8,2)) AS avg_assists
FROM r
