-- Raw rows with plain UTC times, and with their number and text only where these are usable.
SELECT sample_id, server_name, tag_name, is_good, value_num, value_text,
       make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
       CASE WHEN is_good AND isfinite(value_num) THEN value_num END AS v,
       CASE WHEN is_good THEN value_text END AS good_text
FROM tag_samples
