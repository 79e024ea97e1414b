-- Lengths of the trimmed legislative, political and business lists, the research block and governing bodies.
WITH rows_in AS (
    SELECT *, row_number() OVER () AS rid,
        regexp_replace(trayectoria_legislativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_trayectoria_legislativa,
        regexp_replace(trayectoria_politica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_trayectoria_politica,
        regexp_replace(trayectoria_empresarial, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_trayectoria_empresarial,
        regexp_replace(otros_rubros, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_otros_rubros,
        regexp_replace(organos_de_gobierno, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_organos_de_gobierno
    FROM raw_profiles
),
parsed_all AS (
    SELECT rid, run_ts, term, referencia, legislatura_num,
        coalesce(CASE WHEN s_trayectoria_legislativa LIKE '%]' AND json_valid(s_trayectoria_legislativa) THEN
            CASE WHEN json_type(s_trayectoria_legislativa) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_trayectoria_legislativa, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_trayectoria_legislativa, '$[*]') END END, CAST([] AS JSON[])) AS trayectoria_legislativa,
        coalesce(CASE WHEN s_trayectoria_politica LIKE '%]' AND json_valid(s_trayectoria_politica) THEN
            CASE WHEN json_type(s_trayectoria_politica) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_trayectoria_politica, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_trayectoria_politica, '$[*]') END END, CAST([] AS JSON[])) AS trayectoria_politica,
        coalesce(CASE WHEN s_trayectoria_empresarial LIKE '%]' AND json_valid(s_trayectoria_empresarial) THEN
            CASE WHEN json_type(s_trayectoria_empresarial) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_trayectoria_empresarial, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_trayectoria_empresarial, '$[*]') END END, CAST([] AS JSON[])) AS trayectoria_empresarial,
        coalesce(CASE WHEN s_otros_rubros LIKE '%]' AND json_valid(s_otros_rubros) THEN
            CASE WHEN json_type(s_otros_rubros) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_otros_rubros, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_otros_rubros, '$[*]') END END, CAST([] AS JSON[])) AS otros_rubros,
        coalesce(CASE WHEN s_organos_de_gobierno LIKE '%]' AND json_valid(s_organos_de_gobierno) THEN
            CASE WHEN json_type(s_organos_de_gobierno) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_organos_de_gobierno, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_organos_de_gobierno, '$[*]') END END, CAST([] AS JSON[])) AS organos_de_gobierno
    FROM rows_in
),
entries AS (
    SELECT rid, generate_subscripts(otros_rubros, 1) AS pos, unnest(otros_rubros) AS e FROM parsed_all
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
    CAST(len(CASE WHEN coalesce(list_position(list_transform(p.trayectoria_legislativa, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true), 0) = 0 THEN p.trayectoria_legislativa ELSE p.trayectoria_legislativa[1:list_position(list_transform(p.trayectoria_legislativa, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true) - 1] END) AS INTEGER) AS n_trayectoria_legislativa,
    CAST(len(CASE WHEN coalesce(list_position(list_transform(p.trayectoria_politica, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true), 0) = 0 THEN p.trayectoria_politica ELSE p.trayectoria_politica[1:list_position(list_transform(p.trayectoria_politica, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true) - 1] END) AS INTEGER) AS n_trayectoria_politica,
    CAST(len(CASE WHEN coalesce(list_position(list_transform(p.trayectoria_empresarial, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true), 0) = 0 THEN p.trayectoria_empresarial ELSE p.trayectoria_empresarial[1:list_position(list_transform(p.trayectoria_empresarial, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true) - 1] END) AS INTEGER) AS n_trayectoria_empresarial,
    CAST(coalesce(len(b.kept), 0) AS INTEGER) AS n_investigacion_docencia,
    CAST(len(p.organos_de_gobierno) AS INTEGER) AS n_organos_gobierno
FROM parsed_all p LEFT JOIN blocks b ON p.rid = b.rid
