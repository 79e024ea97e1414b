-- Persons (stored person id) of the latest snapshot seen in two or more terms, with terms and parties.
WITH tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
    ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
latest AS (
    SELECT * FROM raw_profiles WHERE run_ts = (SELECT max(run_ts) FROM raw_profiles)
),
r AS (
    SELECT CASE WHEN diputado_id IN (SELECT t FROM tokens) THEN NULL ELSE diputado_id END AS diputado_id,
        TRY_CAST(TRY_CAST(trim(legislatura_num) AS DECIMAL(38, 18)) AS INTEGER) AS leg,
        upper(regexp_replace(CASE WHEN partido IN (SELECT t FROM tokens) THEN NULL ELSE partido END,
            '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS party
    FROM latest
    WHERE coalesce(error, '') <> 'fetch_failed'
),
p AS (
    SELECT diputado_id, leg,
        CASE WHEN party = 'IND.' THEN 'INDEPENDIENTE' WHEN party IS NULL OR party = '' THEN 'DESCONOCIDO' ELSE party END AS party
    FROM r
    WHERE regexp_matches(diputado_id, '[^\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]')
)
SELECT diputado_id, CAST(count(DISTINCT leg) AS INTEGER) AS n_terms,
    list_sort(list_distinct(list(leg))) AS terms,
    list_sort(list_distinct(list(party))) AS parties,
    CAST(count(DISTINCT party) > 1 AS INTEGER) AS switched_party
FROM p GROUP BY diputado_id HAVING count(DISTINCT leg) >= 2
