-- Career lists cut before their first section-header entry.
WITH rows_in AS (
    SELECT *, row_number() OVER () AS rid,
        regexp_replace(trayectoria_administrativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_trayectoria_administrativa,
        regexp_replace(trayectoria_legislativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_trayectoria_legislativa,
        regexp_replace(trayectoria_politica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_trayectoria_politica,
        regexp_replace(trayectoria_academica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_trayectoria_academica,
        regexp_replace(trayectoria_empresarial, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_trayectoria_empresarial,
        regexp_replace(otros_rubros, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_otros_rubros
    FROM raw_profiles
),
parsed AS (
    SELECT rid, run_ts, term, referencia, legislatura_num,
        coalesce(CASE WHEN s_trayectoria_administrativa LIKE '%]' AND json_valid(s_trayectoria_administrativa) THEN
            CASE WHEN json_type(s_trayectoria_administrativa) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_trayectoria_administrativa, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_trayectoria_administrativa, '$[*]') END END, CAST([] AS JSON[])) AS trayectoria_administrativa,
        coalesce(CASE WHEN s_trayectoria_legislativa LIKE '%]' AND json_valid(s_trayectoria_legislativa) THEN
            CASE WHEN json_type(s_trayectoria_legislativa) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_trayectoria_legislativa, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_trayectoria_legislativa, '$[*]') END END, CAST([] AS JSON[])) AS trayectoria_legislativa,
        coalesce(CASE WHEN s_trayectoria_politica LIKE '%]' AND json_valid(s_trayectoria_politica) THEN
            CASE WHEN json_type(s_trayectoria_politica) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_trayectoria_politica, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_trayectoria_politica, '$[*]') END END, CAST([] AS JSON[])) AS trayectoria_politica,
        coalesce(CASE WHEN s_trayectoria_academica LIKE '%]' AND json_valid(s_trayectoria_academica) THEN
            CASE WHEN json_type(s_trayectoria_academica) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_trayectoria_academica, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_trayectoria_academica, '$[*]') END END, CAST([] AS JSON[])) AS trayectoria_academica,
        coalesce(CASE WHEN s_trayectoria_empresarial LIKE '%]' AND json_valid(s_trayectoria_empresarial) THEN
            CASE WHEN json_type(s_trayectoria_empresarial) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_trayectoria_empresarial, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_trayectoria_empresarial, '$[*]') END END, CAST([] AS JSON[])) AS trayectoria_empresarial,
        coalesce(CASE WHEN s_otros_rubros LIKE '%]' AND json_valid(s_otros_rubros) THEN
            CASE WHEN json_type(s_otros_rubros) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_otros_rubros, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_otros_rubros, '$[*]') END END, CAST([] AS JSON[])) AS otros_rubros
    FROM rows_in
),
trimmed AS (
    SELECT run_ts, term, referencia,
        CASE WHEN coalesce(list_position(list_transform(trayectoria_administrativa, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true), 0) = 0 THEN trayectoria_administrativa ELSE trayectoria_administrativa[1:list_position(list_transform(trayectoria_administrativa, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true) - 1] END AS trayectoria_administrativa,
        CASE WHEN coalesce(list_position(list_transform(trayectoria_legislativa, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true), 0) = 0 THEN trayectoria_legislativa ELSE trayectoria_legislativa[1:list_position(list_transform(trayectoria_legislativa, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true) - 1] END AS trayectoria_legislativa,
        CASE WHEN coalesce(list_position(list_transform(trayectoria_politica, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true), 0) = 0 THEN trayectoria_politica ELSE trayectoria_politica[1:list_position(list_transform(trayectoria_politica, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true) - 1] END AS trayectoria_politica,
        CASE WHEN coalesce(list_position(list_transform(trayectoria_academica, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true), 0) = 0 THEN trayectoria_academica ELSE trayectoria_academica[1:list_position(list_transform(trayectoria_academica, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true) - 1] END AS trayectoria_academica,
        CASE WHEN coalesce(list_position(list_transform(trayectoria_empresarial, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true), 0) = 0 THEN trayectoria_empresarial ELSE trayectoria_empresarial[1:list_position(list_transform(trayectoria_empresarial, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true) - 1] END AS trayectoria_empresarial,
        CASE WHEN coalesce(list_position(list_transform(otros_rubros, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true), 0) = 0 THEN otros_rubros ELSE otros_rubros[1:list_position(list_transform(otros_rubros, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true) - 1] END AS otros_rubros
    FROM parsed
)
SELECT run_ts, term, referencia,
    list_transform(trayectoria_administrativa, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS trayectoria_administrativa,
    list_transform(trayectoria_legislativa, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS trayectoria_legislativa,
    list_transform(trayectoria_politica, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS trayectoria_politica,
    list_transform(trayectoria_academica, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS trayectoria_academica,
    list_transform(trayectoria_empresarial, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS trayectoria_empresarial,
    list_transform(otros_rubros, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS otros_rubros
FROM trimmed
