-- Distinct fields of study and region states that no vocabulary covers, with the rows carrying them.
WITH tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
    ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
fields AS (
    SELECT regexp_replace(CASE WHEN preparacion_academica IN (SELECT t FROM tokens) THEN NULL ELSE preparacion_academica END,
        '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS value
    FROM raw_profiles
),
regions AS (
    SELECT CASE WHEN region_de_eleccion IN (SELECT t FROM tokens) THEN NULL ELSE region_de_eleccion END AS v
    FROM raw_profiles
),
states_found AS (
    SELECT regexp_replace(
        regexp_extract(v, '(?is)Entidad:[\s\pZ]*(.+?)[\s\pZ]+(Distrito|Circunscripci[oó]n):[\s\pZ]*(.+)', 1),
        '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS value
    FROM regions
    WHERE regexp_matches(v, '(?is)Entidad:[\s\pZ]*(.+?)[\s\pZ]+(Distrito|Circunscripci[oó]n):[\s\pZ]*(.+)')
)
SELECT 'study_field' AS kind, value, count(*) AS n_rows FROM fields
WHERE value IS NOT NULL AND value <> '' AND value NOT IN (SELECT label FROM study_fields)
GROUP BY value
UNION ALL
SELECT 'state' AS kind, value, count(*) AS n_rows FROM states_found
WHERE value <> 'N/A' AND value NOT IN (SELECT state_name FROM states)
GROUP BY value
