WITH matches AS (
  SELECT * FROM match_feed
  QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT CAST(timezone('UTC', started_at) AS DATE) AS match_date, count(*) AS matches,
       avg(team_1_gold - team_2_gold) AS avg_diff, avg(abs(team_1_gold - team_2_gold)) AS avg_abs_diff
FROM matches
WHERE status = 'finished' AND started_at IS NOT NULL AND team_1_gold IS NOT NULL AND team_2_gold IS NOT NULL
GROUP BY 1
