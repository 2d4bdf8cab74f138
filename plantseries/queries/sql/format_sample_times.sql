-- The rounding here is for times from 1970 on.
-- uses: readings
SELECT DISTINCT sample_id,
       make_timestamp((epoch_us(ts) + 499999 + epoch_us(ts) // 1000000 % 2) // 1000000 * 1000000) AS second_ts,
       make_timestamp((epoch_us(ts) + 299999999 + epoch_us(ts) // 600000000 % 2) // 600000000 * 600000000) AS grid_ts,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS ledger_text, strftime(ts, '%m/%d/%Y') AS request_text,
       strftime(ts, '%m/%d/%Y %H:%M:%S.%f') AS sample_text
FROM readings
