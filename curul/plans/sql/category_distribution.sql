-- Per snapshot and term: row counts by election principle, study area, party and degree ordinal.
WITH tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
    ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
k AS (
    SELECT run_ts, term,
        regexp_replace(lower(principio_de_eleccion),
            '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS principle,
        regexp_replace(preparacion_academica,
            '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS field,
        upper(regexp_replace(CASE WHEN partido IN (SELECT t FROM tokens) THEN NULL ELSE partido END,
            '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS party,
        regexp_replace(regexp_replace(lower(ultimo_grado_de_estudios), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g'),
            '^ | $', '', 'g') AS degree
    FROM raw_profiles
),
v AS (
    SELECT run_ts, term,
        CASE WHEN principle IN ('mayoría relativa', 'mayoria relativa') THEN '1'
             WHEN principle IN ('representación proporcional', 'representacion proporcional') THEN '0'
             ELSE '-1' END AS mayoria_relativa,
        coalesce((SELECT area FROM study_fields f WHERE f.label = k.field), 'Otra') AS area_formacion,
        CASE WHEN party = 'IND.' THEN 'INDEPENDIENTE' WHEN party IS NULL OR party = '' THEN 'DESCONOCIDO'
             ELSE party END AS partido,
        CAST(coalesce((SELECT ordinal FROM degree_levels d WHERE d.label = k.degree), 0) AS VARCHAR) AS grado_estudios_ord
    FROM k
)
SELECT run_ts, term, dimension, value, count(*) AS n
FROM v UNPIVOT (value FOR dimension IN (mayoria_relativa, area_formacion, partido, grado_estudios_ord))
GROUP BY run_ts, term, dimension, value
