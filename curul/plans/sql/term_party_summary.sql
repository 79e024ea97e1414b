-- Per term and party of the latest snapshot: deputies, mean age on taking office, committee leaders.
WITH tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
    ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
rows_in AS (
    SELECT *, row_number() OVER () AS rid,
        regexp_replace(CASE WHEN comisiones IN (SELECT t FROM tokens) THEN NULL ELSE comisiones END,
            '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s
    FROM raw_profiles WHERE run_ts = (SELECT max(run_ts) FROM raw_profiles)
),
parsed AS (
    SELECT rid,
        CASE WHEN s LIKE '%]' AND json_valid(s) THEN
            CASE WHEN json_type(s) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s, '$[*]') END
        END AS es
    FROM rows_in
),
entries AS (
    SELECT rid, generate_subscripts(es, 1) - 1 AS position, unnest(es) AS e FROM parsed WHERE es IS NOT NULL
),
normed AS (
    SELECT rid, position,
        regexp_replace(regexp_replace(regexp_replace(coalesce(json_extract_string(e, '$."Comisión"'), ''),
            '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g'), '^ | $', '', 'g'), '\.+$', '') AS norm,
        coalesce(json_extract_string(e, '$."Puesto"'), '') AS puesto,
        regexp_replace(coalesce(json_extract_string(e, '$."Estatus"'), ''),
            '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS estatus
    FROM entries
),
named AS (
    SELECT *,
        CASE WHEN contains(norm, 'Com. Perm.') THEN 'Com. Perm.' WHEN contains(norm, 'C. Diputados') THEN 'C. Diputados'
             WHEN contains(norm, 'H. Congreso') THEN 'H. Congreso de la Unión'
             WHEN contains(norm, 'C. Senadores') THEN 'C. Senadores' ELSE 'desconocido' END AS body,
        regexp_replace(regexp_replace(norm, '[\s\pZ]*\((C\. ?(Diputados|Senadores)|H\. ?Congreso[^)]*)\)[\s\pZ]*$', ''),
            '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS name
    FROM normed
),
memberships AS (
    SELECT n.rid, n.position, n.body, n.puesto, n.estatus,
        CASE WHEN starts_with(n.name, 'Especial') THEN 'Especial' WHEN starts_with(n.name, 'Comité') THEN 'Comité'
             WHEN starts_with(n.name, 'Bicamaral') THEN 'Bicamaral' ELSE 'regular' END AS type,
        coalesce(c.canonical_name, n.name) AS canonical
    FROM named n LEFT JOIN committee_names c ON c.name = n.name
)
, leaders AS (
    SELECT rid,
        count(*) FILTER (WHERE regexp_replace(puesto, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('Presidente', 'Vicepresidente', 'Copresidente')) AS p,
        count(*) FILTER (WHERE regexp_replace(puesto, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'Secretario') AS s
    FROM memberships GROUP BY rid
),
feat AS (
    SELECT r.rid,
        TRY_CAST(TRY_CAST(regexp_replace(r.legislatura_num, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DECIMAL(38, 18)) AS INTEGER) AS legislatura_num,
        upper(regexp_replace(CASE WHEN r.partido IN (SELECT t FROM tokens) THEN NULL ELSE r.partido END, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS party,
        CASE WHEN regexp_full_match(regexp_replace(r.nacimiento, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN year(try_strptime(regexp_replace(r.nacimiento, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '%d/%m/%Y')) END AS birth,
        coalesce((SELECT start_year FROM legislatures l WHERE l.term_name = r.term),
                 (SELECT start_year FROM legislatures l
                  WHERE l.term_num = TRY_CAST(regexp_replace(r.legislatura_num, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DECIMAL(38, 18)))) AS start_year,
        coalesce(ld.p, 0) AS p, coalesce(ld.s, 0) AS s
    FROM rows_in r LEFT JOIN leaders ld ON ld.rid = r.rid
),
f AS (
    SELECT legislatura_num,
        CASE WHEN party = 'IND.' THEN 'INDEPENDIENTE' WHEN party IS NULL OR party = '' THEN 'DESCONOCIDO' ELSE party END AS partido,
        CASE WHEN start_year - birth BETWEEN 18 AND 90 THEN start_year - birth END AS age,
        CAST(p + s > 0 AS INTEGER) AS lider_comision, CAST(p > 0 AS INTEGER) AS presidente_comision
    FROM feat
)
SELECT legislatura_num, partido, count(*) AS n_profiles, count(age) AS n_with_age, avg(age) AS mean_age,
    CAST(count_if(lider_comision = 1) AS BIGINT) AS n_leaders, CAST(count_if(presidente_comision = 1) AS BIGINT) AS n_presidents
FROM f GROUP BY legislatura_num, partido
