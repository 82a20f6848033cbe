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
)
SELECT count(*) AS total_players, count(*) FILTER (WHERE active) AS active_players,
       avg(win_rate) AS avg_win_rate, avg(kda_ratio) AS avg_kda,
       (SELECT count(*) FROM (SELECT DISTINCT current_team_name FROM p)) AS unique_teams
FROM p
