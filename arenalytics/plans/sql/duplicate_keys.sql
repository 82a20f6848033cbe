SELECT match_id AS key, count(*) AS copies FROM match_feed GROUP BY match_id HAVING count(*) > 1
