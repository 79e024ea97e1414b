-- Per snapshot and term: rows, failed fetches, repeated rows, unusable list cells and blank person ids.
WITH per_row AS (
    SELECT run_ts, term,
        CAST(coalesce(error = 'fetch_failed', false) AS INTEGER) AS failed,
        CAST(NOT coalesce(regexp_replace(comisiones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND regexp_replace(comisiones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '[]' AND NOT coalesce(CASE WHEN regexp_replace(comisiones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(comisiones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(comisiones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(comisiones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) AS INTEGER) +
        CAST(NOT coalesce(regexp_replace(licencias_reincorporaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND regexp_replace(licencias_reincorporaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '[]' AND NOT coalesce(CASE WHEN regexp_replace(licencias_reincorporaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(licencias_reincorporaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(licencias_reincorporaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(licencias_reincorporaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) AS INTEGER) +
        CAST(NOT coalesce(regexp_replace(trayectoria_administrativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND regexp_replace(trayectoria_administrativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '[]' AND NOT coalesce(CASE WHEN regexp_replace(trayectoria_administrativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(trayectoria_administrativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(trayectoria_administrativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(trayectoria_administrativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) AS INTEGER) +
        CAST(NOT coalesce(regexp_replace(trayectoria_legislativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND regexp_replace(trayectoria_legislativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '[]' AND NOT coalesce(CASE WHEN regexp_replace(trayectoria_legislativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(trayectoria_legislativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(trayectoria_legislativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(trayectoria_legislativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) AS INTEGER) +
        CAST(NOT coalesce(regexp_replace(trayectoria_politica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND regexp_replace(trayectoria_politica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '[]' AND NOT coalesce(CASE WHEN regexp_replace(trayectoria_politica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(trayectoria_politica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(trayectoria_politica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(trayectoria_politica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) AS INTEGER) +
        CAST(NOT coalesce(regexp_replace(trayectoria_academica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND regexp_replace(trayectoria_academica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '[]' AND NOT coalesce(CASE WHEN regexp_replace(trayectoria_academica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(trayectoria_academica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(trayectoria_academica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(trayectoria_academica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) AS INTEGER) +
        CAST(NOT coalesce(regexp_replace(trayectoria_empresarial, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND regexp_replace(trayectoria_empresarial, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '[]' AND NOT coalesce(CASE WHEN regexp_replace(trayectoria_empresarial, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(trayectoria_empresarial, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(trayectoria_empresarial, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(trayectoria_empresarial, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) AS INTEGER) +
        CAST(NOT coalesce(regexp_replace(otros_rubros, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND regexp_replace(otros_rubros, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '[]' AND NOT coalesce(CASE WHEN regexp_replace(otros_rubros, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(otros_rubros, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(otros_rubros, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(otros_rubros, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) AS INTEGER) +
        CAST(NOT coalesce(regexp_replace(organos_de_gobierno, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND regexp_replace(organos_de_gobierno, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '[]' AND NOT coalesce(CASE WHEN regexp_replace(organos_de_gobierno, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(organos_de_gobierno, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(organos_de_gobierno, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(organos_de_gobierno, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) AS INTEGER) +
        CAST(NOT coalesce(regexp_replace(observaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND regexp_replace(observaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '[]' AND NOT coalesce(CASE WHEN regexp_replace(observaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(observaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(observaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(observaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) AS INTEGER) AS bad_lists,
        CAST(coalesce(regexp_replace(diputado_id, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AS INTEGER) AS blank_id
    FROM raw_profiles
),
distinct_rows AS (
    SELECT run_ts, term, count(*) AS n FROM (SELECT DISTINCT * FROM raw_profiles) GROUP BY run_ts, term
)
SELECT p.run_ts, p.term, count(*) AS n_rows, CAST(sum(failed) AS BIGINT) AS n_failed,
    count(*) - any_value(d.n) AS n_repeats, CAST(sum(bad_lists) AS BIGINT) AS n_bad_lists,
    CAST(sum(blank_id) AS BIGINT) AS n_blank_id
FROM per_row p JOIN distinct_rows d ON d.run_ts = p.run_ts AND d.term = p.term
GROUP BY p.run_ts, p.term
