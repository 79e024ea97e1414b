-- One row per raw row and failed check: fetch failure, bad ids, bad term, unusable lists, bad birth date.
WITH cells AS (  -- missing-value tokens are blank
    SELECT * REPLACE (
        CASE WHEN nacimiento IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE nacimiento END AS nacimiento,
        CASE WHEN comisiones IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE comisiones END AS comisiones,
        CASE WHEN licencias_reincorporaciones IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE licencias_reincorporaciones END AS licencias_reincorporaciones,
        CASE WHEN trayectoria_administrativa IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trayectoria_administrativa END AS trayectoria_administrativa,
        CASE WHEN trayectoria_legislativa IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trayectoria_legislativa END AS trayectoria_legislativa,
        CASE WHEN trayectoria_politica IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trayectoria_politica END AS trayectoria_politica,
        CASE WHEN trayectoria_academica IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trayectoria_academica END AS trayectoria_academica,
        CASE WHEN trayectoria_empresarial IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trayectoria_empresarial END AS trayectoria_empresarial,
        CASE WHEN otros_rubros IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE otros_rubros END AS otros_rubros,
        CASE WHEN organos_de_gobierno IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE organos_de_gobierno END AS organos_de_gobierno,
        CASE WHEN observaciones IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE observaciones END AS observaciones)
    FROM raw_profiles
), c AS (
    SELECT run_ts, term, referencia, legislatura_num, list_filter([
        CASE WHEN coalesce(error = 'fetch_failed', false) THEN 'fetch_failed' END,
        CASE WHEN NOT coalesce(regexp_full_match(regexp_replace(referencia, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]+'), false) THEN 'bad_referencia' END,
        CASE WHEN NOT coalesce(regexp_full_match(regexp_replace(legislatura_num, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?[0-9]{1,9}') AND TRY_CAST(regexp_replace(legislatura_num, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS INTEGER) IN (SELECT term_num FROM legislatures) AND TRY_CAST(regexp_replace(legislatura_num, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS INTEGER) = (SELECT term_num FROM legislatures l WHERE l.term_name = cells.term), false) THEN 'bad_term' END,
        CASE WHEN NOT coalesce(regexp_replace(comisiones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND NOT coalesce(CASE WHEN regexp_replace(comisiones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(comisiones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(comisiones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(comisiones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) THEN 'bad_list:comisiones' END,
        CASE WHEN NOT coalesce(regexp_replace(licencias_reincorporaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND NOT coalesce(CASE WHEN regexp_replace(licencias_reincorporaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(licencias_reincorporaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(licencias_reincorporaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(licencias_reincorporaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) THEN 'bad_list:licencias_reincorporaciones' END,
        CASE WHEN NOT coalesce(regexp_replace(trayectoria_administrativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND NOT coalesce(CASE WHEN regexp_replace(trayectoria_administrativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(trayectoria_administrativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(trayectoria_administrativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(trayectoria_administrativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) THEN 'bad_list:trayectoria_administrativa' END,
        CASE WHEN NOT coalesce(regexp_replace(trayectoria_legislativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND NOT coalesce(CASE WHEN regexp_replace(trayectoria_legislativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(trayectoria_legislativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(trayectoria_legislativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(trayectoria_legislativa, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) THEN 'bad_list:trayectoria_legislativa' END,
        CASE WHEN NOT coalesce(regexp_replace(trayectoria_politica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND NOT coalesce(CASE WHEN regexp_replace(trayectoria_politica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(trayectoria_politica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(trayectoria_politica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(trayectoria_politica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) THEN 'bad_list:trayectoria_politica' END,
        CASE WHEN NOT coalesce(regexp_replace(trayectoria_academica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND NOT coalesce(CASE WHEN regexp_replace(trayectoria_academica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(trayectoria_academica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(trayectoria_academica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(trayectoria_academica, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) THEN 'bad_list:trayectoria_academica' END,
        CASE WHEN NOT coalesce(regexp_replace(trayectoria_empresarial, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND NOT coalesce(CASE WHEN regexp_replace(trayectoria_empresarial, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(trayectoria_empresarial, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(trayectoria_empresarial, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(trayectoria_empresarial, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) THEN 'bad_list:trayectoria_empresarial' END,
        CASE WHEN NOT coalesce(regexp_replace(otros_rubros, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND NOT coalesce(CASE WHEN regexp_replace(otros_rubros, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(otros_rubros, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(otros_rubros, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(otros_rubros, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) THEN 'bad_list:otros_rubros' END,
        CASE WHEN NOT coalesce(regexp_replace(organos_de_gobierno, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND NOT coalesce(CASE WHEN regexp_replace(organos_de_gobierno, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(organos_de_gobierno, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(organos_de_gobierno, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(organos_de_gobierno, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) THEN 'bad_list:organos_de_gobierno' END,
        CASE WHEN NOT coalesce(regexp_replace(observaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND NOT coalesce(CASE WHEN regexp_replace(observaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') LIKE '%]' AND json_valid(regexp_replace(observaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN json_type(regexp_replace(observaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(regexp_replace(observaciones, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '$[*]'), lambda e: json_type(e) <> 'OBJECT')), false) END, false) THEN 'bad_list:observaciones' END,
        CASE WHEN NOT coalesce(regexp_replace(nacimiento, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '', true) AND NOT coalesce(regexp_full_match(regexp_replace(nacimiento, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(regexp_replace(nacimiento, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '%d/%m/%Y') IS NOT NULL, false) THEN 'bad_birth' END], lambda x: x IS NOT NULL) AS checks
    FROM cells
)
SELECT run_ts, term, referencia, legislatura_num, unnest(checks) AS "check" FROM c
