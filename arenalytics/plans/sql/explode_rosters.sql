WITH matches AS (
  SELECT * FROM match_feed
  QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
),
games AS (
  SELECT * FROM player_games
  QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY ingestion_timestamp DESC) = 1
)
SELECT g.player_id, g.match_id, g.side,
       CASE WHEN g.side = 1 THEN m.team_1_name ELSE m.team_2_name END AS team_name,
       CASE WHEN g.side = 1 THEN m.team_2_name ELSE m.team_1_name END AS opponent_name,
       g.team_result = 'win' AS won, g.champion_played, g.kills, g.deaths, g.assists
FROM games g JOIN matches m USING (match_id)
