-- Profiles added, removed or changed between the two greatest snapshots, with the changed columns.
WITH runs AS (SELECT DISTINCT run_ts FROM raw_profiles ORDER BY run_ts DESC LIMIT 2),
new_run AS (SELECT max(run_ts) AS v FROM runs),
old_run AS (SELECT min(run_ts) AS v FROM runs),
cells AS (
    SELECT run_ts, legislatura_num AS k_leg, referencia AS k_ref, column_name, v
    FROM (SELECT *, legislatura_num AS leg_v, referencia AS ref_v FROM raw_profiles
          WHERE run_ts IN (SELECT run_ts FROM runs))
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (
        diputado_id, ref_v, leg_v, profile_url, nombre, numero_de_la_legislatura,
        periodo_de_la_legislatura, partido, nacimiento, entidad, ciudad, principio_de_eleccion, ubicacion,
        correo_electronico, telefono, suplente, suplente_referencia, ultimo_grado_de_estudios,
        preparacion_academica, experiencia_legislativa, redes_sociales, comisiones,
        licencias_reincorporaciones, trayectoria_administrativa, trayectoria_legislativa,
        trayectoria_politica, trayectoria_academica, trayectoria_empresarial, otros_rubros,
        organos_de_gobierno, observaciones, error))
),
col_sets AS (
    SELECT k_leg, k_ref, replace(replace(column_name, 'ref_v', 'referencia'), 'leg_v', 'legislatura_num') AS column_name,
        coalesce(list_sort(list_distinct(list(coalesce(v, chr(0))) FILTER (WHERE run_ts = (SELECT v FROM old_run)))), []) AS old_vals,
        coalesce(list_sort(list_distinct(list(coalesce(v, chr(0))) FILTER (WHERE run_ts = (SELECT v FROM new_run)))), []) AS new_vals
    FROM cells GROUP BY k_leg, k_ref, column_name
),
rows_of AS (
    SELECT legislatura_num AS k_leg, referencia AS k_ref,
        coalesce(list_sort(list_distinct(list(to_json(r)) FILTER (WHERE run_ts = (SELECT v FROM old_run)))), []) AS old_rows,
        coalesce(list_sort(list_distinct(list(to_json(r)) FILTER (WHERE run_ts = (SELECT v FROM new_run)))), []) AS new_rows
    FROM (SELECT run_ts, legislatura_num, referencia,
              struct_pack(diputado_id, referencia, legislatura_num, profile_url, nombre, numero_de_la_legislatura,
                  periodo_de_la_legislatura, partido, nacimiento, entidad, ciudad, principio_de_eleccion, ubicacion,
                  correo_electronico, telefono, suplente, suplente_referencia, ultimo_grado_de_estudios,
                  preparacion_academica, experiencia_legislativa, redes_sociales, comisiones,
                  licencias_reincorporaciones, trayectoria_administrativa, trayectoria_legislativa,
                  trayectoria_politica, trayectoria_academica, trayectoria_empresarial, otros_rubros,
                  organos_de_gobierno, observaciones, error) AS r
          FROM raw_profiles WHERE run_ts IN (SELECT run_ts FROM runs))
    GROUP BY legislatura_num, referencia
),
diffs AS (
    SELECT k_leg, k_ref,
        CASE WHEN len(old_rows) = 0 THEN 'added' WHEN len(new_rows) = 0 THEN 'removed' ELSE 'changed' END AS status
    FROM rows_of WHERE old_rows <> new_rows
)
SELECT d.k_leg AS legislatura_num, d.k_ref AS referencia, d.status,
    CASE WHEN d.status = 'changed'
        THEN coalesce((SELECT list_sort(list(c.column_name)) FROM col_sets c
                       WHERE c.k_leg = d.k_leg AND c.k_ref = d.k_ref AND c.old_vals <> c.new_vals), [])
        ELSE [] END AS changed_columns
FROM diffs d
