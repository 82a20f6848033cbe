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
box AS (SELECT player_id, avg(cs) AS avg_cs, avg(gold_earned) AS avg_gold FROM games GROUP BY player_id),
champ AS (
  SELECT player_id, champion_played AS champion_name FROM (
    SELECT player_id, champion_played, count(*) AS n FROM games WHERE champion_played IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY n DESC, champion_played COLLATE "binary") = 1
)
SELECT p.player_id, summoner_name, current_team_name AS team, role, champ.champion_name,
  CASE WHEN active THEN 'active' WHEN NOT active THEN 'inactive' ELSE 'unknown' END AS status,
  total_games AS total_matches, total_wins AS wins, total_losses AS losses,
  TRY_CAST(round(CAST(CAST(wr AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS win_rate,
  TRY_CAST(round(CAST(CAST(avg_kills AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(8,2)) AS avg_kills,
  TRY_CAST(round(CAST(CAST(avg_deaths AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(8,2)) AS avg_deaths,
  TRY_CAST(round(CAST(CAST(avg_assists AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(8,2)) AS avg_assists,
  TRY_CAST(round(CAST(CAST(kda AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(8,2)) AS kda_ratio,
  TRY_CAST(round(CAST(CAST(box.avg_cs AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS avg_cs,
  CAST(floor(box.avg_gold) AS INTEGER) AS avg_gold
FROM p LEFT JOIN box USING (player_id) LEFT JOIN champ USING (player_id)
