-- 1 where a contact field is neither null, a null token nor blank.
WITH tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
    ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null'))
SELECT run_ts, term, referencia,
    CAST(correo_electronico NOT IN (SELECT t FROM tokens) AND regexp_matches(correo_electronico, '[^\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]') IS TRUE AS INTEGER) AS tiene_correo_electronico,
    CAST(telefono NOT IN (SELECT t FROM tokens) AND regexp_matches(telefono, '[^\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]') IS TRUE AS INTEGER) AS tiene_telefono,
    CAST(redes_sociales NOT IN (SELECT t FROM tokens) AND regexp_matches(redes_sociales, '[^\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]') IS TRUE AS INTEGER) AS tiene_redes_sociales,
    CAST(ubicacion NOT IN (SELECT t FROM tokens) AND regexp_matches(ubicacion, '[^\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]') IS TRUE AS INTEGER) AS tiene_ubicacion
FROM raw_profiles
