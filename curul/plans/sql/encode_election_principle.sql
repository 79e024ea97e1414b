-- Relative majority 1, proportional representation 0, anything else -1.
WITH r AS (
    SELECT run_ts, term, referencia,
        regexp_replace(lower(principio_de_eleccion),
            '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS k
    FROM raw_profiles
)
SELECT run_ts, term, referencia,
    CAST(CASE WHEN k IN ('mayoría relativa', 'mayoria relativa') THEN 1
              WHEN k IN ('representación proporcional', 'representacion proporcional') THEN 0
              ELSE -1 END AS INTEGER) AS mayoria_relativa
FROM r
