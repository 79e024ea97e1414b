-- The ten JSON list columns as lists of string maps; unusable cells give [].
WITH rows_in AS (
    SELECT *, row_number() OVER () AS rid,
        regexp_replace(comisiones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_comisiones,
        regexp_replace(licencias_reincorporaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_licencias_reincorporaciones,
        regexp_replace(trayectoria_administrativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_trayectoria_administrativa,
        regexp_replace(trayectoria_legislativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_trayectoria_legislativa,
        regexp_replace(trayectoria_politica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_trayectoria_politica,
        regexp_replace(trayectoria_academica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_trayectoria_academica,
        regexp_replace(trayectoria_empresarial, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_trayectoria_empresarial,
        regexp_replace(otros_rubros, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_otros_rubros,
        regexp_replace(organos_de_gobierno, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_organos_de_gobierno,
        regexp_replace(observaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s_observaciones
    FROM raw_profiles
),
parsed AS (
    SELECT rid, run_ts, term, referencia, legislatura_num,
        coalesce(CASE WHEN s_comisiones LIKE '%]' AND json_valid(s_comisiones) THEN
            CASE WHEN json_type(s_comisiones) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_comisiones, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_comisiones, '$[*]') END END, CAST([] AS JSON[])) AS comisiones,
        coalesce(CASE WHEN s_licencias_reincorporaciones LIKE '%]' AND json_valid(s_licencias_reincorporaciones) THEN
            CASE WHEN json_type(s_licencias_reincorporaciones) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_licencias_reincorporaciones, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_licencias_reincorporaciones, '$[*]') END END, CAST([] AS JSON[])) AS licencias_reincorporaciones,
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
                THEN json_extract(s_otros_rubros, '$[*]') END END, CAST([] AS JSON[])) AS otros_rubros,
        coalesce(CASE WHEN s_organos_de_gobierno LIKE '%]' AND json_valid(s_organos_de_gobierno) THEN
            CASE WHEN json_type(s_organos_de_gobierno) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_organos_de_gobierno, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_organos_de_gobierno, '$[*]') END END, CAST([] AS JSON[])) AS organos_de_gobierno,
        coalesce(CASE WHEN s_observaciones LIKE '%]' AND json_valid(s_observaciones) THEN
            CASE WHEN json_type(s_observaciones) = 'ARRAY'
                  AND NOT coalesce(list_bool_or(list_transform(json_extract(s_observaciones, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false)
                THEN json_extract(s_observaciones, '$[*]') END END, CAST([] AS JSON[])) AS observaciones
    FROM rows_in
)
SELECT run_ts, term, referencia,
    list_transform(comisiones, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS comisiones,
    list_transform(licencias_reincorporaciones, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS licencias_reincorporaciones,
    list_transform(trayectoria_administrativa, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS trayectoria_administrativa,
    list_transform(trayectoria_legislativa, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS trayectoria_legislativa,
    list_transform(trayectoria_politica, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS trayectoria_politica,
    list_transform(trayectoria_academica, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS trayectoria_academica,
    list_transform(trayectoria_empresarial, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS trayectoria_empresarial,
    list_transform(otros_rubros, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS otros_rubros,
    list_transform(organos_de_gobierno, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS organos_de_gobierno,
    list_transform(observaciones, lambda e: map_from_entries(list_transform(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"')), lambda x: struct_pack(key := x.key, value := coalesce(x.value, ''))))) AS observaciones
FROM parsed
