-- Year of the stripped birth text read as day/month/four-digit year; anything else gives null.
WITH r AS (
    SELECT run_ts, term, referencia,
        regexp_replace(nacimiento, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s
    FROM raw_profiles
)
SELECT run_ts, term, referencia,
    CASE WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN CAST(year(try_strptime(s, '%d/%m/%Y')) AS INTEGER) END AS y_nacimiento
FROM r
