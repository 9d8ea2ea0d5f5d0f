-- uses: fetched_contracts
SELECT
    c.ticker AS market_ticker, station_id, series_ticker, event_date,
    if(starts_with(c.ticker, series_ticker)
        AND regexp_matches(c.ticker[length(series_ticker) + 1:], '(?s)^-\d\d[A-Z]{3}\d\d-.'),
        c.ticker[length(series_ticker) + 10:], c.ticker) AS suffix,
    c.strike_type,
    CASE c.strike_type
        WHEN 'between' THEN c.floor_strike IS NOT NULL AND c.cap_strike IS NOT NULL
        WHEN 'less' THEN c.cap_strike IS NOT NULL
        WHEN 'greater' THEN c.floor_strike IS NOT NULL
        ELSE false
    END AS has_bracket,
    if(has_bracket, CASE c.strike_type
        WHEN 'between' THEN ceil(c.floor_strike) WHEN 'greater' THEN floor(c.floor_strike) + 1
    END, NULL)::INT AS low_f,
    if(has_bracket, CASE c.strike_type
        WHEN 'between' THEN floor(c.cap_strike) WHEN 'less' THEN ceil(c.cap_strike) - 1
    END, NULL)::INT AS high_f,
    CASE lower(c.result) WHEN 'yes' THEN true WHEN 'no' THEN false END AS won
FROM fetched_contracts JOIN stations USING (series_ticker)
WHERE is_latest AND c.ticker <> ''
QUALIFY row_number() OVER (PARTITION BY c.ticker ORDER BY fetch_id DESC, contract_pos) = 1
