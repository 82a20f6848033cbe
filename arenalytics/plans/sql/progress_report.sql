WITH r AS (
  SELECT query_name, logged_at, progress,
         coalesce(CAST(json_extract(progress, '$.batchId') AS BIGINT), -1) AS batch_id
  FROM stream_progress
  QUALIFY row_number() OVER (PARTITION BY query_name ORDER BY logged_at DESC, batch_id DESC) <= 5
),
s AS (
  SELECT r.*,
         unnest(CASE WHEN coalesce(json_array_length(json_extract(progress, '$.sources')), 0) > 0
                     THEN json_extract(progress, '$.sources[*]') ELSE [NULL::JSON] END) AS src
  FROM r
)
SELECT query_name, batch_id, logged_at,
       coalesce(CAST(json_extract(progress, '$.numInputRows') AS BIGINT), 0) AS num_input_rows,
       coalesce(CAST(json_extract(progress, '$.inputRowsPerSecond') AS DOUBLE), 0.0) AS input_rows_per_second,
       coalesce(CAST(json_extract(progress, '$.processedRowsPerSecond') AS DOUBLE), 0.0) AS processed_rows_per_second,
       coalesce(CAST(json_extract(progress, '$.durationMs.triggerExecution') AS BIGINT), 0) AS duration_ms,
       json_extract_string(src, '$.description') AS source,
       CAST(json_extract(src, '$.startOffset') AS VARCHAR) AS start_offset,
       CAST(json_extract(src, '$.endOffset') AS VARCHAR) AS end_offset,
       coalesce(CAST(json_extract(progress, '$.sink.numOutputRows') AS BIGINT), -1) AS sink_rows
FROM s
