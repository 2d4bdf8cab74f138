-- Every text that may be a plant's start date, with the UTC instant that it means.
WITH texts AS (
    SELECT typed, regexp_replace(typed, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS bare
    FROM (SELECT plant_start AS typed FROM channel_rows UNION SELECT cell_text FROM sheet_cells WHERE col_no = 1)
), fields AS (
    SELECT *, regexp_extract(
        bare, '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})(?:[ T](\d\d:\d\d:\d\d)(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['date', 'clock', 'sign', 'hh', 'mm']) AS f
    FROM texts
)
SELECT typed,
       CASE WHEN regexp_full_match(bare, '\d{1,5}(\.\d+)?')
            THEN TIMESTAMP '1899-12-30' + to_microseconds(round(try_cast(bare AS DECIMAL(25, 20)) * 86400000000)::BIGINT)
            ELSE try_strptime(f.date || ' ' || coalesce(nullif(f.clock, ''), '00:00:00'), ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S'])
                 - to_minutes(coalesce(try_cast(f.sign || f.hh AS INT) * 60 + try_cast(f.sign || f.mm AS INT), 0)) END AS cod
FROM fields
