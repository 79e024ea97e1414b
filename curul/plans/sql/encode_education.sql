-- Degree text lower-cased, stripped and whitespace-collapsed, looked up as an exact label; default 0.
WITH r AS (
    SELECT run_ts, term, referencia,
        regexp_replace(regexp_replace(lower(ultimo_grado_de_estudios), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g'),
            '^ | $', '', 'g') AS k
    FROM raw_profiles
)
SELECT run_ts, term, referencia,
    CAST(coalesce((SELECT ordinal FROM degree_levels d WHERE d.label = r.k), 0) AS INTEGER) AS grado_estudios_ord
FROM r
