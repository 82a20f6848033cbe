WITH fields AS (
  SELECT 'match_feed' AS dataset, day, field, value FROM (SELECT CAST(kafka_timestamp AS DATE) AS day, CAST(COLUMNS(*) AS VARCHAR) FROM match_feed)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE day)))
  UNION ALL
  SELECT 'profile_feed' AS dataset, day, field, value FROM (SELECT CAST(kafka_timestamp AS DATE) AS day, CAST(COLUMNS(*) AS VARCHAR) FROM profile_feed)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE day)))
  UNION ALL
  SELECT 'player_games' AS dataset, day, field, value FROM (SELECT CAST(make_timestamp(ingestion_timestamp * 1000) AS DATE) AS day, CAST(COLUMNS(*) AS VARCHAR) FROM player_games)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE day)))
)
SELECT dataset, day, field, count(*) AS row_count, count(*) FILTER (WHERE value IS NULL) AS nulls,
       CASE field
         WHEN 'status' THEN count(*) FILTER (WHERE value NOT IN ('finished', 'live', 'scheduled'))
         WHEN 'match_type' THEN count(*) FILTER (WHERE value NOT IN ('best_of', 'regular'))
         WHEN 'role' THEN count(*) FILTER (WHERE value NOT IN ('Top', 'Jungle', 'Mid', 'ADC', 'Support'))
         WHEN 'team_result' THEN count(*) FILTER (WHERE value NOT IN ('win', 'loss'))
         WHEN 'recent_form' THEN count(*) FILTER (WHERE NOT regexp_full_match(value, '[WL]{5}'))
       END AS unexpected
FROM fields GROUP BY dataset, day, field
