-- Per snapshot and term: unparsed birth dates, out-of-range ages and a summary of valid ages.
WITH r AS (
    SELECT run_ts, term, legislatura_num,
        regexp_replace(nacimiento, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s
    FROM raw_profiles
),
y AS (
    SELECT r.run_ts, r.term,
        CASE WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN year(try_strptime(s, '%d/%m/%Y')) END AS birth,
        coalesce(
            (SELECT start_year FROM legislatures l WHERE l.term_name = r.term),
            (SELECT start_year FROM legislatures l
             WHERE l.term_num = TRY_CAST(regexp_replace(r.legislatura_num,
                 '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DECIMAL(38, 18)))
        ) AS start_year
    FROM r
),
a AS (
    SELECT run_ts, term, birth, start_year - birth AS diff,
        CASE WHEN start_year - birth BETWEEN 18 AND 90 THEN start_year - birth END AS age
    FROM y
)
SELECT run_ts, term, count(*) AS n_rows,
    CAST(count_if(birth IS NULL) AS BIGINT) AS n_birth_unparsed,
    CAST(count_if(diff IS NOT NULL AND NOT diff BETWEEN 18 AND 90) AS BIGINT) AS n_age_out_of_range,
    CAST(min(age) AS INTEGER) AS min_age, CAST(max(age) AS INTEGER) AS max_age, avg(age) AS mean_age
FROM a GROUP BY run_ts, term
