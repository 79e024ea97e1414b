-- One row per committee membership with canonical name, legislative body, type and post.
WITH tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
    ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
rows_in AS (
    SELECT *, row_number() OVER () AS rid,
        regexp_replace(CASE WHEN comisiones IN (SELECT t FROM tokens) THEN NULL ELSE comisiones END,
            '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s
    FROM raw_profiles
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
SELECT r.run_ts, r.term, r.referencia, CAST(m.position AS INTEGER) AS position, m.canonical, m.body, m.type, m.puesto
FROM memberships m JOIN rows_in r ON r.rid = m.rid
