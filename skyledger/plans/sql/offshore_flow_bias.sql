-- uses: hourly_price_surface, contract_catalog, scan_bulletins, bulletin_sections
WITH worded AS (
    SELECT *, section_text ILIKE '%offshore%' AS off_shore, section_text ILIKE '%onshore%' AS on_shore
    FROM scan_bulletins JOIN bulletin_sections USING (bulletin_path)
    WHERE section_name = 'SHORT TERM'
), hours AS (
    SELECT
        strike_type, hour_local, mid_cents, won,
        CASE
            WHEN bulletin_path IS NULL THEN 'no_bulletin' WHEN off_shore AND on_shore THEN 'mixed'
            WHEN off_shore THEN 'offshore' WHEN on_shore THEN 'onshore' ELSE 'neither'
        END AS flow
    FROM hourly_price_surface p
    JOIN contract_catalog USING (market_ticker)
    LEFT JOIN worded b
        ON b.station_id = p.station_id AND issue_date = p.event_date AND issued_at <= hour_ts
    WHERE has_bracket AND won IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market_ticker, hour_ts ORDER BY issued_at DESC, bulletin_path DESC) = 1
)
SELECT
    flow, strike_type, hour_local, count(*) AS contract_hours, avg(mid_cents) AS mean_mid_cents,
    100 * count(*) FILTER (won) / count(*) AS win_percent, win_percent - mean_mid_cents AS bias_cents
FROM hours
GROUP BY flow, strike_type, hour_local
