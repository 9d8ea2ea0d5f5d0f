-- One row per contract of each dated fetch.
-- uses: fetched_events
SELECT
    * EXCLUDE (contracts), unnest(contracts) AS c,
    (generate_subscripts(contracts, 1) - 1)::INT AS contract_pos
FROM fetched_events
