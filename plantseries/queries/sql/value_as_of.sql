-- uses: counting_samples
WITH probes AS (
    SELECT *, make_timestamp(epoch_us(probe_ts)) AS moment, coalesce(retrieval_mode, 'at_or_before') AS mode FROM value_probes
), backward AS (
    SELECT probe_id, s.* FROM probes p ASOF JOIN counting_samples s
      ON p.server_name = s.server_name AND p.tag_name = s.tag_name AND moment - to_microseconds((mode = 'before')::INT) >= ts
    WHERE mode IN ('at_or_before', 'before') OR (mode = 'exact' AND ts = moment)
), forward AS (
    SELECT probe_id, s.* FROM probes p ASOF JOIN counting_samples s
      ON p.server_name = s.server_name AND p.tag_name = s.tag_name AND moment + to_microseconds((mode = 'after')::INT) <= ts
    WHERE mode IN ('at_or_after', 'after')
)
SELECT probe_id, sample_id, ts AS sample_ts, v AS value_num, good_text AS value_text
FROM probes LEFT JOIN (SELECT * FROM backward UNION ALL SELECT * FROM forward) USING (probe_id)
