-- Term number and profile id read as whole numbers; junk, fractions and null tokens give null.
WITH tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
    ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
r AS (
    SELECT run_ts, term, referencia,
        TRY_CAST(regexp_replace(CASE WHEN legislatura_num IN (SELECT t FROM tokens) THEN NULL ELSE legislatura_num END,
            '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DECIMAL(38, 18)) AS leg,
        TRY_CAST(regexp_replace(CASE WHEN referencia IN (SELECT t FROM tokens) THEN NULL ELSE referencia END,
            '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DECIMAL(38, 18)) AS ref
    FROM raw_profiles
)
SELECT run_ts, term, referencia,
    CASE WHEN leg = floor(leg) THEN TRY_CAST(leg AS INTEGER) END AS legislatura_num_int,
    CASE WHEN ref = floor(ref) THEN TRY_CAST(ref AS BIGINT) END AS referencia_int
FROM r
