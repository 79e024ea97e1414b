-- State code and district or circumscription parsed from the election-region text.
WITH tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
    ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
r AS (
    SELECT run_ts, term, referencia,
        CASE WHEN region_de_eleccion IN (SELECT t FROM tokens) THEN NULL ELSE region_de_eleccion END AS v
    FROM raw_profiles
),
tail AS (
    SELECT run_ts, term, referencia,
        CASE WHEN contains(lower(v), 'entidad:') THEN substr(v, strpos(lower(v), 'entidad:') + 8) END AS t
    FROM r
),
parts AS (
    SELECT run_ts, term, referencia,
        regexp_split_to_array(regexp_replace(t, '(?i)(distrito|circunscripci[oó]n):', chr(1)), chr(1)) AS p
    FROM tail
)
SELECT run_ts, term, referencia,
    coalesce((SELECT state_code FROM states s WHERE len(p) = 2
        AND s.state_name = regexp_replace(p[1], '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), 'DESCONOCIDO') AS entidad_codigo,
    CASE WHEN len(p) = 2 THEN nullif(regexp_replace(p[2], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') END AS distrito_circ
FROM parts
