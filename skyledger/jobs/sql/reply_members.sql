-- The typed members of each model reply.
SELECT
    * EXCLUDE (reply_text),
    if(json_type(doc, '$.target_event_date') = 'VARCHAR', doc ->> '$.target_event_date', NULL) AS target,
    trunc(try_cast((doc -> '$.estimated_max_temp_f')::VARCHAR AS DOUBLE))::INT AS estimate,
    trunc(try_cast((doc -> '$.estimated_range_f.low')::VARCHAR AS DOUBLE))::INT AS low,
    trunc(try_cast((doc -> '$.estimated_range_f.high')::VARCHAR AS DOUBLE))::INT AS high,
    if(json_type(doc, '$.physical_reasoning') = 'VARCHAR', doc ->> '$.physical_reasoning', NULL)
        AS reasoning,
    if(json_type(doc, '$.markets') = 'ARRAY', json_extract(doc, '$.markets[*]'), NULL) AS entries
FROM (SELECT *, CASE WHEN json_valid(reply_text) THEN reply_text::JSON END AS doc FROM forecast_replies)
