-- Term start year minus birth year, kept only between 18 and 90 inclusive.
WITH r AS (
    SELECT run_ts, term, referencia, legislatura_num,
        regexp_replace(nacimiento, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s
    FROM raw_profiles
),
y AS (
    SELECT r.*,
        CASE WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN year(try_strptime(s, '%d/%m/%Y')) END AS birth,
        coalesce(
            (SELECT start_year FROM legislatures l WHERE l.term_name = r.term),
            (SELECT start_year FROM legislatures l
             WHERE l.term_num = TRY_CAST(regexp_replace(r.legislatura_num,
                 '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DECIMAL(38, 18)))
        ) AS start_year
    FROM r
)
SELECT run_ts, term, referencia,
    CAST(CASE WHEN start_year - birth BETWEEN 18 AND 90 THEN start_year - birth END AS INTEGER) AS edad_al_tomar_cargo
FROM y
