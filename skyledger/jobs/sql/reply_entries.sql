-- One row per entry of each reply's markets.
-- uses: reply_members
SELECT
    reply_id, bulletin_path, target, (n - 1)::INT AS entry_pos,
    if(json_type(e, '$.ticker') = 'VARCHAR', e ->> '$.ticker', NULL) AS ticker,
    trunc(try_cast((e -> '$.probability_pct')::VARCHAR AS DOUBLE))::INT AS pct,
    trunc(try_cast((e -> '$.yes_fair_value_cents')::VARCHAR AS DOUBLE))::INT AS cents
FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS n FROM reply_members)
