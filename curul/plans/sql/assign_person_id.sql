-- First 12 hex digits of SHA-256 over the folded name, '|' and the stripped birth text.
WITH r AS (
    SELECT run_ts, term, referencia,
        trim(regexp_replace(regexp_replace(lower(strip_accents(nombre)), '[^a-z0-9 ]', '', 'g'), ' +', ' ', 'g')) AS name,
        regexp_replace(nacimiento, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS birth
    FROM raw_profiles
)
SELECT run_ts, term, referencia,
    CASE WHEN name <> '' AND birth <> '' THEN substr(sha256(name || '|' || birth), 1, 12) END AS person_id
FROM r
