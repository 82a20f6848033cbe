SELECT match_id, "partition", "offset", status, match_duration, match_duration / 60.0 AS duration_minutes
FROM match_feed
