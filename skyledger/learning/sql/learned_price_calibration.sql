-- The isotonic fit by its max-min formula over all runs of price levels.
-- uses: hourly_price_surface, contract_catalog
WITH levels AS (
    SELECT strike_type, mid_cents, count(*) AS examples, count(*) FILTER (won) AS wins
    FROM hourly_price_surface JOIN contract_catalog USING (market_ticker)
    WHERE has_bracket AND won IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT
        strike_type, a.mid_cents AS from_cents, b.mid_cents,
        sum(b.wins) OVER run / sum(b.examples) OVER run AS rate
    FROM levels a JOIN levels b USING (strike_type)
    WHERE a.mid_cents <= b.mid_cents
    WINDOW run AS (PARTITION BY strike_type, a.mid_cents ORDER BY b.mid_cents)
), floors AS (
    SELECT *, min(rate) OVER (PARTITION BY strike_type, from_cents ORDER BY mid_cents DESC) AS lowest
    FROM runs
)
SELECT strike_type, mid_cents, examples, wins, max(lowest) AS calibrated_probability
FROM levels JOIN floors USING (strike_type, mid_cents)
GROUP BY ALL
