-- Connected components of latest-snapshot profiles linked by stored person id or by folded name and birth year.
WITH RECURSIVE tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
    ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
nodes AS (
    SELECT DISTINCT legislatura_num, referencia FROM raw_profiles
    WHERE run_ts = (SELECT max(run_ts) FROM raw_profiles) AND coalesce(error, '') <> 'fetch_failed'
),
attrs AS (
    SELECT legislatura_num, referencia,
        CASE WHEN diputado_id NOT IN (SELECT t FROM tokens) AND regexp_replace(diputado_id, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '' THEN 'id|' || diputado_id END AS k1,
        CASE WHEN regexp_full_match(regexp_replace(nacimiento, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              AND try_strptime(regexp_replace(nacimiento, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '%d/%m/%Y') IS NOT NULL
              AND trim(regexp_replace(regexp_replace(lower(strip_accents(nombre)), '[^a-z0-9 ]', '', 'g'), ' +', ' ', 'g')) <> ''
            THEN 'nb|' || trim(regexp_replace(regexp_replace(lower(strip_accents(nombre)), '[^a-z0-9 ]', '', 'g'), ' +', ' ', 'g'))
                 || '|' || CAST(year(try_strptime(regexp_replace(nacimiento, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '%d/%m/%Y')) AS VARCHAR) END AS k2
    FROM raw_profiles
    WHERE run_ts = (SELECT max(run_ts) FROM raw_profiles) AND coalesce(error, '') <> 'fetch_failed'
),
keys AS (
    SELECT DISTINCT legislatura_num, referencia, k FROM attrs UNPIVOT (k FOR kind IN (k1, k2))
),
edges AS (
    SELECT DISTINCT a.legislatura_num AS l1, a.referencia AS r1, b.legislatura_num AS l2, b.referencia AS r2
    FROM keys a JOIN keys b ON a.k = b.k
),
reach(l1, r1, l2, r2) AS (
    SELECT legislatura_num, referencia, legislatura_num, referencia FROM nodes
    UNION
    SELECT reach.l1, reach.r1, edges.l2, edges.r2 FROM reach JOIN edges ON reach.l2 = edges.l1 AND reach.r2 = edges.r1
),
comp AS (
    SELECT l1 AS legislatura_num, r1 AS referencia, min(l2 || ':' || r2) AS person_key
    FROM reach GROUP BY l1, r1
)
SELECT legislatura_num, referencia, person_key,
    CAST(count(*) OVER (PARTITION BY person_key) AS INTEGER) AS component_size
FROM comp
