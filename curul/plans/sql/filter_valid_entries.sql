-- Stripped, non-blank administrative and political entry texts that are not section headers.
WITH rows_in AS (
    SELECT *, row_number() OVER () AS rid,
        regexp_replace(trayectoria_administrativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_trayectoria_administrativa,
        regexp_replace(trayectoria_politica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_trayectoria_politica
    FROM raw_profiles
),
parsed AS (
    SELECT rid, run_ts, term, referencia, legislatura_num,
        coalesce(CASE WHEN s_trayectoria_administrativa LIKE '%]' AND json_valid(s_trayectoria_administrativa) THEN
            CASE WHEN json_type(s_trayectoria_administrativa) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_trayectoria_administrativa, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_trayectoria_administrativa, '$[*]') END END, CAST([] AS JSON[])) AS trayectoria_administrativa,
        coalesce(CASE WHEN s_trayectoria_politica LIKE '%]' AND json_valid(s_trayectoria_politica) THEN
            CASE WHEN json_type(s_trayectoria_politica) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_trayectoria_politica, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_trayectoria_politica, '$[*]') END END, CAST([] AS JSON[])) AS trayectoria_politica
    FROM rows_in
),
trimmed AS (
    SELECT run_ts, term, referencia,
        CASE WHEN coalesce(list_position(list_transform(trayectoria_administrativa, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true), 0) = 0 THEN trayectoria_administrativa ELSE trayectoria_administrativa[1:list_position(list_transform(trayectoria_administrativa, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true) - 1] END AS a,
        CASE WHEN coalesce(list_position(list_transform(trayectoria_politica, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true), 0) = 0 THEN trayectoria_politica ELSE trayectoria_politica[1:list_position(list_transform(trayectoria_politica, lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Del año"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('TRAYECTORIA LEGISLATIVA', 'TRAYECTORIA POLÍTICA', 'TRAYECTORIA ACADÉMICA', 'ESCOLARIDAD Y PREPARACIÓN ACADÉMICA', 'TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA', 'OTROS RUBROS', 'INVESTIGACIÓN Y DOCENCIA')), true) - 1] END AS p
    FROM parsed
),
v AS (SELECT run_ts, term, referencia, list_transform(list_filter(a, lambda e: NOT regexp_matches(coalesce(json_extract_string(e, '$."Del año"'), ''), '(?i)TRAYECTORIA|ESCOLARIDAD|INVESTIGACIÓN|OTROS RUBROS') AND regexp_replace(coalesce(json_extract_string(e, '$."Experiencia"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''), lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Experiencia"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS admin_texts, list_transform(list_filter(p, lambda e: NOT regexp_matches(coalesce(json_extract_string(e, '$."Del año"'), ''), '(?i)TRAYECTORIA|ESCOLARIDAD|INVESTIGACIÓN|OTROS RUBROS') AND regexp_replace(coalesce(json_extract_string(e, '$."Experiencia"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''), lambda e: regexp_replace(coalesce(json_extract_string(e, '$."Experiencia"'), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS politica_texts FROM trimmed)
SELECT run_ts, term, referencia, admin_texts, politica_texts, CAST(len(admin_texts) AS INTEGER) AS n_trayectoria_admin FROM v
