-- uses: current_day_contracts, blended_rise_model
SELECT
    station_id, contract_pos, event_date, event_ticker, market_ticker, yes_sub_title, strike_type,
    floor_strike, cap_strike, hour_local, bucket_id, temp_bucket, avg_remaining, p25, median, p75,
    hist_samples
FROM current_day_contracts JOIN blended_rise_model USING (station_id)
