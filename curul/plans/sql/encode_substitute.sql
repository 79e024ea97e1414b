-- Substitute id as a whole number with default 0, and whether it is positive.
WITH tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
    ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
r AS (
    SELECT run_ts, term, referencia,
        TRY_CAST(regexp_replace(CASE WHEN suplente_referencia IN (SELECT t FROM tokens) THEN NULL ELSE suplente_referencia END,
            '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DECIMAL(38, 18)) AS d
    FROM raw_profiles
),
s AS (
    SELECT run_ts, term, referencia, coalesce(CASE WHEN d = floor(d) THEN TRY_CAST(d AS BIGINT) END, 0) AS id FROM r
)
SELECT run_ts, term, referencia, id AS suplente_referencia_int, CAST(id > 0 AS INTEGER) AS tiene_suplente FROM s
