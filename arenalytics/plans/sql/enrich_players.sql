SELECT player_id, "partition", "offset",
  coalesce(win_rate, CASE WHEN total_games > 0 THEN CAST(round(CAST(CAST(total_wins / total_games * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END) AS calculated_win_rate,
  coalesce(kda_ratio, CASE WHEN avg_deaths > 0 THEN CAST(round(CAST(CAST((avg_kills + avg_assists) / avg_deaths AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)
                           WHEN avg_deaths = 0 THEN 99.99 END) AS calculated_kda,
  CASE WHEN active THEN 'active' WHEN NOT active THEN 'inactive' ELSE 'unknown' END AS status,
  concat_ws(' ', first_name, last_name) AS full_name,
  total_games > 0 AS has_activity
FROM profile_feed
