-- Case-sensitive substring flags for earlier legislative offices and their count.
WITH r AS (
    SELECT run_ts, term, referencia,
        CAST(coalesce(contains(experiencia_legislativa, 'Diputado Local') OR contains(experiencia_legislativa, 'Diputada Local'), false) AS INTEGER) AS l,
        CAST(coalesce(contains(experiencia_legislativa, 'Diputado Federal') OR contains(experiencia_legislativa, 'Diputada Federal'), false) AS INTEGER) AS f,
        CAST(coalesce(contains(experiencia_legislativa, 'Senador'), false) AS INTEGER) AS s
    FROM raw_profiles
)
SELECT run_ts, term, referencia, l AS fue_diputado_local, f AS fue_diputado_federal, s AS fue_senador,
    CAST(l + f + s AS INTEGER) AS n_cargos_legislativos_prev
FROM r
