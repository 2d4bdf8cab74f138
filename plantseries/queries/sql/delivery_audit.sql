WITH files AS (
    SELECT profile, plant_name, file_id, size_bytes, epoch_us(staged_at) AS staged, count(DISTINCT receipt_id) AS attempts,
           min(epoch_us(attempted_at)) FILTER (delivered) AS arrived
    FROM staged_files LEFT JOIN upload_receipts USING (file_id) GROUP BY ALL
)
SELECT profile, plant_name, count(*) AS n_files, count(arrived) AS n_delivered,
       count(*) FILTER (arrived IS NULL AND attempts > 0) AS n_failed, count(*) FILTER (attempts = 0) AS n_untried,
       sum(attempts)::BIGINT AS n_attempts, sum(if(arrived IS NULL, 0, size_bytes))::BIGINT AS delivered_bytes,
       max(arrived - staged) / 1e6 AS max_wait_seconds,
       make_timestamp(min(staged) FILTER (arrived IS NULL)) AS oldest_undelivered_at
FROM files GROUP BY ALL
