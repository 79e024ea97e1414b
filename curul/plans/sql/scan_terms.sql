-- Rows of the latest snapshot for every term, null tokens as nulls, with the canonical term name.
WITH tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
    ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null'))
SELECT CASE WHEN r.diputado_id IN (SELECT t FROM tokens) THEN NULL ELSE r.diputado_id END AS diputado_id,
    CASE WHEN r.referencia IN (SELECT t FROM tokens) THEN NULL ELSE r.referencia END AS referencia,
    CASE WHEN r.legislatura_num IN (SELECT t FROM tokens) THEN NULL ELSE r.legislatura_num END AS legislatura_num,
    CASE WHEN r.profile_url IN (SELECT t FROM tokens) THEN NULL ELSE r.profile_url END AS profile_url,
    CASE WHEN r.nombre IN (SELECT t FROM tokens) THEN NULL ELSE r.nombre END AS nombre,
    CASE WHEN r.numero_de_la_legislatura IN (SELECT t FROM tokens) THEN NULL ELSE r.numero_de_la_legislatura END AS numero_de_la_legislatura,
    CASE WHEN r.periodo_de_la_legislatura IN (SELECT t FROM tokens) THEN NULL ELSE r.periodo_de_la_legislatura END AS periodo_de_la_legislatura,
    CASE WHEN r.partido IN (SELECT t FROM tokens) THEN NULL ELSE r.partido END AS partido,
    CASE WHEN r.nacimiento IN (SELECT t FROM tokens) THEN NULL ELSE r.nacimiento END AS nacimiento,
    CASE WHEN r.entidad IN (SELECT t FROM tokens) THEN NULL ELSE r.entidad END AS entidad,
    CASE WHEN r.ciudad IN (SELECT t FROM tokens) THEN NULL ELSE r.ciudad END AS ciudad,
    CASE WHEN r.principio_de_eleccion IN (SELECT t FROM tokens) THEN NULL ELSE r.principio_de_eleccion END AS principio_de_eleccion,
    CASE WHEN r.ubicacion IN (SELECT t FROM tokens) THEN NULL ELSE r.ubicacion END AS ubicacion,
    CASE WHEN r.correo_electronico IN (SELECT t FROM tokens) THEN NULL ELSE r.correo_electronico END AS correo_electronico,
    CASE WHEN r.telefono IN (SELECT t FROM tokens) THEN NULL ELSE r.telefono END AS telefono,
    CASE WHEN r.suplente IN (SELECT t FROM tokens) THEN NULL ELSE r.suplente END AS suplente,
    CASE WHEN r.suplente_referencia IN (SELECT t FROM tokens) THEN NULL ELSE r.suplente_referencia END AS suplente_referencia,
    CASE WHEN r.ultimo_grado_de_estudios IN (SELECT t FROM tokens) THEN NULL ELSE r.ultimo_grado_de_estudios END AS ultimo_grado_de_estudios,
    CASE WHEN r.preparacion_academica IN (SELECT t FROM tokens) THEN NULL ELSE r.preparacion_academica END AS preparacion_academica,
    CASE WHEN r.experiencia_legislativa IN (SELECT t FROM tokens) THEN NULL ELSE r.experiencia_legislativa END AS experiencia_legislativa,
    CASE WHEN r.redes_sociales IN (SELECT t FROM tokens) THEN NULL ELSE r.redes_sociales END AS redes_sociales,
    CASE WHEN r.comisiones IN (SELECT t FROM tokens) THEN NULL ELSE r.comisiones END AS comisiones,
    CASE WHEN r.licencias_reincorporaciones IN (SELECT t FROM tokens) THEN NULL ELSE r.licencias_reincorporaciones END AS licencias_reincorporaciones,
    CASE WHEN r.trayectoria_administrativa IN (SELECT t FROM tokens) THEN NULL ELSE r.trayectoria_administrativa END AS trayectoria_administrativa,
    CASE WHEN r.trayectoria_legislativa IN (SELECT t FROM tokens) THEN NULL ELSE r.trayectoria_legislativa END AS trayectoria_legislativa,
    CASE WHEN r.trayectoria_politica IN (SELECT t FROM tokens) THEN NULL ELSE r.trayectoria_politica END AS trayectoria_politica,
    CASE WHEN r.trayectoria_academica IN (SELECT t FROM tokens) THEN NULL ELSE r.trayectoria_academica END AS trayectoria_academica,
    CASE WHEN r.trayectoria_empresarial IN (SELECT t FROM tokens) THEN NULL ELSE r.trayectoria_empresarial END AS trayectoria_empresarial,
    CASE WHEN r.otros_rubros IN (SELECT t FROM tokens) THEN NULL ELSE r.otros_rubros END AS otros_rubros,
    CASE WHEN r.organos_de_gobierno IN (SELECT t FROM tokens) THEN NULL ELSE r.organos_de_gobierno END AS organos_de_gobierno,
    CASE WHEN r.observaciones IN (SELECT t FROM tokens) THEN NULL ELSE r.observaciones END AS observaciones,
    CASE WHEN r.error IN (SELECT t FROM tokens) THEN NULL ELSE r.error END AS error,
    CASE WHEN r.region_de_eleccion IN (SELECT t FROM tokens) THEN NULL ELSE r.region_de_eleccion END AS region_de_eleccion,
    r.run_ts, l.term_name AS term
FROM raw_profiles r
JOIN legislatures l ON upper(regexp_replace(r.term, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = upper(l.term_name)
WHERE r.run_ts = (SELECT max(run_ts) FROM raw_profiles)
