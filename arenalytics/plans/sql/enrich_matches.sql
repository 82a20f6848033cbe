SELECT match_id, "partition", "offset", status, match_duration,
       CAST(trunc(match_duration / 60.0) AS INTEGER) AS duration_minutes,
       status = 'finished' AS is_completed
FROM match_feed
