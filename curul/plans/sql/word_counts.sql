-- Number of runs of non-whitespace characters in free-text columns; null counts 0.
WITH tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
    ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null'))
SELECT run_ts, term, referencia,
    CAST(coalesce(CASE WHEN experiencia_legislativa NOT IN (SELECT t FROM tokens) THEN len(regexp_extract_all(experiencia_legislativa, '[^\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+')) END, 0) AS INTEGER) AS n_palabras_experiencia_legislativa,
    CAST(coalesce(CASE WHEN ubicacion NOT IN (SELECT t FROM tokens) THEN len(regexp_extract_all(ubicacion, '[^\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+')) END, 0) AS INTEGER) AS n_palabras_ubicacion,
    CAST(coalesce(CASE WHEN preparacion_academica NOT IN (SELECT t FROM tokens) THEN len(regexp_extract_all(preparacion_academica, '[^\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+')) END, 0) AS INTEGER) AS n_palabras_preparacion_academica
FROM raw_profiles
