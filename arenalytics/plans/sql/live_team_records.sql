WITH texts AS (
  SELECT "timestamp", "partition", "offset", try(decode(value)) AS t
  FROM topic_log WHERE topic = 'match-updates'
), accepted AS (
  SELECT * FROM texts
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
    AND coalesce(json_extract_string(t, '$.match_id'), '') <> ''
    -- a known number field that holds something else makes the message malformed
    AND len(list_filter(
      ['match_duration', 'team_1_kills', 'team_2_kills', 'team_1_gold', 'team_2_gold', 'team_1_towers', 'team_2_towers',
       'game_number', 'ingestion_timestamp'],
      lambda f: coalesce(json_type(t, '$.' || f), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT'))) = 0
), latest AS (
  SELECT t FROM accepted
  QUALIFY row_number() OVER (
    PARTITION BY json_extract_string(t, '$.match_id')
    ORDER BY try_cast(json_extract_string(t, '$.ingestion_timestamp') AS BIGINT) DESC NULLS LAST,
      "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
), sides AS (
  SELECT unnest([json_extract_string(t, '$.team_1_name'), json_extract_string(t, '$.team_2_name')]) AS team_name,
    json_extract_string(t, '$.winner_name') AS winner
  FROM latest WHERE json_extract_string(t, '$.status') = 'finished'
), counted AS (
  SELECT team_name, count(*) AS total_matches, count(*) FILTER (winner = team_name) AS wins
  FROM sides WHERE team_name IS NOT NULL GROUP BY team_name
)
SELECT team_name, total_matches, wins, total_matches - wins AS losses, wins * 100 / total_matches AS win_rate
FROM counted
