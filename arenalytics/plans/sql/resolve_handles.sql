WITH accounts AS (
  SELECT * FROM account_lookups
  QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY fetched_at DESC, game_name DESC, tag_line DESC) = 1
),
by_id AS (SELECT game_name, tag_line, min(puuid) AS p FROM accounts GROUP BY game_name, tag_line),
by_legacy AS (SELECT legacy_name, min(puuid) AS p FROM accounts WHERE legacy_name IS NOT NULL GROUP BY legacy_name),
req AS (
  SELECT request_id, handle, strpos(handle, '#') > 0 AS has_tag,
         CASE WHEN strpos(handle, '#') > 0 THEN substr(handle, 1, strpos(handle, '#') - 1) ELSE handle END AS name,
         CASE WHEN strpos(handle, '#') > 0 THEN substr(handle, strpos(handle, '#') + 1) ELSE 'NA1' END AS tag
  FROM handle_requests WHERE handle IS NOT NULL
)
SELECT req.request_id, req.handle, CASE WHEN req.has_tag THEN i.p ELSE coalesce(l.p, i.p) END AS puuid
FROM req
LEFT JOIN by_id i ON i.game_name = req.name AND i.tag_line = req.tag
LEFT JOIN by_legacy l ON NOT req.has_tag AND l.legacy_name = req.handle
