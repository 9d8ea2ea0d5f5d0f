-- uses: mispricing_backtest, contract_catalog
WITH days AS (
    SELECT
        station_id, event_date, count(*) AS trades,
        count(*) FILTER (m.profit_cents > 0) AS winning_trades,
        sum(cost_cents)::BIGINT AS staked_cents, sum(m.profit_cents)::BIGINT AS profit_cents
    FROM mispricing_backtest m JOIN contract_catalog USING (market_ticker)
    WHERE won IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT *, (sum(profit_cents) OVER (PARTITION BY station_id ORDER BY event_date))::BIGINT
        AS total_profit_cents
    FROM days
)
SELECT *, max(greatest(total_profit_cents, 0)) OVER (PARTITION BY station_id ORDER BY event_date)
    - total_profit_cents AS drawdown_cents
FROM totals
