-- Entries of the other-items list under a research-and-teaching header, blocks concatenated.
WITH rows_in AS (
    SELECT *, row_number() OVER () AS rid,
        regexp_replace(otros_rubros, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_otros_rubros
    FROM raw_profiles
),
parsed AS (
    SELECT rid, run_ts, term, referencia, legislatura_num,
        coalesce(CASE WHEN s_otros_rubros LIKE '%]' AND json_valid(s_otros_rubros) THEN
            CASE WHEN json_type(s_otros_rubros) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_otros_rubros, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_otros_rubros, '$[*]') END END, CAST([] AS JSON[])) AS otros_rubros
    FROM rows_in
),
entries AS (
    SELECT rid, generate_subscripts(otros_rubros, 1) AS pos, unnest(otros_rubros) AS e FROM parsed
),
marked AS (
    SELECT rid, pos, e,
        CASE WHEN regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA') THEN regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS sentinel
    FROM entries
),
scoped AS (
    SELECT *, last_value(sentinel IGNORE NULLS) OVER (PARTITION BY rid ORDER BY pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block
    FROM marked
),
blocks AS (
    SELECT rid, list(e ORDER BY pos) AS kept FROM scoped
    WHERE sentinel IS NULL AND block = 'INVESTIGACIÓN Y DOCENCIA' GROUP BY rid
)
SELECT p.run_ts, p.term, p.referencia,
    list_transform(coalesce(b.kept, CAST([] AS JSON[])), lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS investigacion_docencia
FROM parsed p LEFT JOIN blocks b ON p.rid = b.rid
