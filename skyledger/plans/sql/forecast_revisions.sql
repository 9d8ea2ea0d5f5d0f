-- uses: bulletin_recommendations, price_forecasts
WITH ordered AS (
    SELECT
        *, (row_number() OVER issues - 1)::INT AS revision_pos,
        lag(reply_id) OVER issues AS previous_id,
        estimated_max_temp_f - lag(estimated_max_temp_f) OVER issues AS estimate_change_f
    FROM bulletin_recommendations
    WINDOW issues AS (PARTITION BY station_id, target_event_date ORDER BY issued_at, bulletin_path)
), sides AS (
    SELECT reply_id, unnest([reply_id, previous_id]) AS side_id, unnest([1, -1]) AS direction
    FROM ordered WHERE previous_id IS NOT NULL
), changes AS (
    SELECT s.reply_id, abs(sum(direction * yes_fair_value_cents)) AS moved
    FROM sides s JOIN price_forecasts p ON p.reply_id = side_id
    GROUP BY s.reply_id, market_ticker
)
SELECT
    bulletin_path, target_event_date, station_id, revision_pos, estimated_max_temp_f,
    estimate_change_f, sum(moved) / 2 AS mass_moved_pct
FROM ordered LEFT JOIN changes USING (reply_id)
GROUP BY ALL
