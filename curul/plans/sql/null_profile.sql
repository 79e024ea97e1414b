-- Per snapshot and term: rows, null cells over the 32 raw columns, and the five columns with most nulls.
WITH tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
    ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
cells AS (
    SELECT run_ts, term, column_name, (v IS NULL OR v IN (SELECT t FROM tokens)) AS is_null
    FROM raw_profiles UNPIVOT INCLUDE NULLS (v FOR column_name IN (
        diputado_id, referencia, legislatura_num, profile_url, nombre, numero_de_la_legislatura,
        periodo_de_la_legislatura, partido, nacimiento, entidad, ciudad, principio_de_eleccion, ubicacion,
        correo_electronico, telefono, suplente, suplente_referencia, ultimo_grado_de_estudios,
        preparacion_academica, experiencia_legislativa, redes_sociales, comisiones,
        licencias_reincorporaciones, trayectoria_administrativa, trayectoria_legislativa,
        trayectoria_politica, trayectoria_academica, trayectoria_empresarial, otros_rubros,
        organos_de_gobierno, observaciones, error))
),
per_column AS (
    SELECT run_ts, term, column_name, CAST(count_if(is_null) AS BIGINT) AS column_nulls
    FROM cells GROUP BY run_ts, term, column_name
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_ts, term ORDER BY column_nulls DESC, column_name) AS rank,
        CAST(sum(column_nulls) OVER (PARTITION BY run_ts, term) AS BIGINT) AS total_nulls
    FROM per_column
),
counts AS (SELECT run_ts, term, count(*) AS n_rows FROM raw_profiles GROUP BY run_ts, term)
SELECT r.run_ts, r.term, CAST(r.rank AS INTEGER) AS rank, c.n_rows, r.total_nulls, r.column_name, r.column_nulls
FROM ranked r JOIN counts c ON r.run_ts = c.run_ts AND r.term = c.term
WHERE r.rank <= 5
