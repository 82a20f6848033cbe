SELECT query_name,
       json_extract_string(progress, '$.runId') AS run_id,
       coalesce(CAST(json_extract(progress, '$.batchId') AS BIGINT), -1) AS batch_id,
       coalesce(CAST(json_extract(progress, '$.numInputRows') AS BIGINT), 0) AS record_count,
       nullif(regexp_extract(json_extract_string(progress, '$.sources[0].description'), 'Subscribe\[([^\]]*)\]', 1), '') AS topic
FROM stream_progress
