WITH r AS (
  SELECT query_name, logged_at,
         coalesce(CAST(json_extract(progress, '$.batchId') AS BIGINT), -1) AS batch_id,
         coalesce(CAST(json_extract(progress, '$.inputRowsPerSecond') AS DOUBLE), 0.0) AS input_rows_per_second,
         coalesce(CAST(json_extract(progress, '$.processedRowsPerSecond') AS DOUBLE), 0.0) AS processed_rows_per_second
  FROM stream_progress
)
SELECT query_name, batch_id, logged_at, input_rows_per_second, processed_rows_per_second
FROM r WHERE input_rows_per_second > 0 AND processed_rows_per_second * 5 < input_rows_per_second * 4
