-- Area of the stripped field of study by exact, case-sensitive label; default Otra.
WITH r AS (
    SELECT run_ts, term, referencia,
        regexp_replace(preparacion_academica,
            '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS k
    FROM raw_profiles
)
SELECT run_ts, term, referencia,
    coalesce((SELECT area FROM study_fields f WHERE f.label = r.k), 'Otra') AS area_formacion
FROM r
