-- Party stripped and upper-cased; IND. as INDEPENDIENTE; null, blank or a null token as DESCONOCIDO.
WITH tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
    ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
r AS (
    SELECT run_ts, term, referencia,
        upper(regexp_replace(CASE WHEN partido IN (SELECT t FROM tokens) THEN NULL ELSE partido END,
            '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS p
    FROM raw_profiles
)
SELECT run_ts, term, referencia,
    CASE WHEN p = 'IND.' THEN 'INDEPENDIENTE' WHEN p IS NULL OR p = '' THEN 'DESCONOCIDO' ELSE p END AS partido_norm
FROM r
