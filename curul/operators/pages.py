"""Extraction of profiles, party groups and member lists from stored pages.

``page_digests`` runs the one Python pass (see :mod:`curul.functions.html_digest`); everything
after it is Spark expressions. Per-page rules stay inside the page's row (higher-order
functions over its tables and rows), so they need no shuffle; only "first sighting per term"
and "latest fetch per profile" group rows across pages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from curul.functions.html_digest import DIGEST, digest_batches
from curul.functions.text import WS, squash, strip
from curul.functions.vocab import Vocabularies
from curul.plans.features import person_id
from curul.schema import FAILED_FETCH, LIST_COLUMNS, RAW_COLUMNS
from curul.sources.tables import spread

PAGE_COLUMNS = ["page_id", "kind", "legislatura_num", "referencia", "url", "fetched_at"]
#: Spark's setting for the bytes that a Python worker gets at once, and its value for pages where the session names none.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def page_digests(pages: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Page rows with the HTML replaced by its digest (null when the fetch failed).

    Filters on ``kind`` are applied before the Python pass, so only the needed pages cross to
    Python; the HTML column is dropped right after it.

    A Python worker holds two batches of pages at a time, so the session's batches are made smaller
    than Spark's default unless the session sets their size itself.
    """
    conf = pages.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    if kinds is not None:
        pages = pages.where(F.col("kind").isin(kinds))
    html_col = "html" if "html" in pages.columns else "content"
    keep = [c for c in PAGE_COLUMNS if c in pages.columns]
    src = spread(pages.select(*keep, html_col))
    fields = [f for f in src.schema.fields if f.name in keep]
    schema = StructType(fields + [StructField("digest", DIGEST)])
    return src.mapInArrow(lambda it: digest_batches(it, keep, html_col), schema)


def _joined(nodes: Column, sep: str) -> Column:
    return F.coalesce(F.array_join(nodes, sep), F.lit(""))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used, also inside other functions' lambdas."""
    return F.transform(F.array(value), use)[0]


def _table_rows(d: Column, table_pos: Column) -> Column:
    return F.filter(d["rows"], lambda r: F.array_contains(r["tables"], table_pos))


# ---- index and member pages -------------------------------------------------------------------

LINK_TARGET = "resultadosNumeraliaLegisladores"


def party_link_sightings(digests: DataFrame) -> DataFrame:
    """Every qualifying party link of index pages, with its document-order key."""
    def first_link(r, status):
        ok = F.filter(r["links"], lambda link: link["href"].contains(LINK_TARGET)
                      & link["href"].contains("Partido=") & link["href"].contains(status))
        return F.try_element_at(ok, F.lit(1))

    rows = F.transform(F.col("digest.rows"), lambda r: F.struct(
        r["pos"].alias("pos"),
        F.coalesce(strip(F.try_element_at(F.transform(r["td"], lambda c: _joined(c["nodes"], "")), F.lit(1))),
                   F.lit("Desconocido")).alias("party"),
        F.array(
            F.struct(F.lit(0).alias("s"), F.lit(False).alias("en_licencia"), first_link(r, "Estatus=A").alias("l")),
            F.struct(F.lit(1).alias("s"), F.lit(True).alias("en_licencia"), first_link(r, "ENFUNCION=N").alias("l")),
        ).alias("found")))
    return (digests.where(F.col("kind") == "index").where(F.col("digest").isNotNull())
            .select("page_id", "legislatura_num", F.explode(rows).alias("r"))
            .select("page_id", "legislatura_num", "r.pos", "r.party", F.explode("r.found").alias("f"))
            .where(F.col("f.l").isNotNull())
            .select("legislatura_num", F.col("f.l.url").alias("url"), "party",
                    strip(_joined(F.col("f.l.nodes"), "")).alias("count_text"),
                    F.col("f.en_licencia").alias("en_licencia"),
                    F.struct("page_id", "pos", F.col("f.s").alias("s")).alias("order")))


def extract_party_links(digests: DataFrame, keep_order: bool = False) -> DataFrame:
    """Party groups per term: the first sighting of each member-list URL wins."""
    s = party_link_sightings(digests)
    out = (s.groupBy("legislatura_num", "url")
           .agg(F.min_by(F.struct("party", "count_text", "en_licencia", "order"), F.col("order")).alias("g"))
           .select("legislatura_num", "url", "g.party", "g.count_text", "g.en_licencia", "g.order"))
    return out if keep_order else out.drop("order")


def extract_member_refs(digests: DataFrame) -> DataFrame:
    """Distinct profile ids named in onclick attributes of member pages, by first appearance."""
    ids = F.array_distinct(F.filter(
        F.transform(F.col("digest.onclicks"), lambda o: F.regexp_extract(o, r"Referencia=([0-9]+)", 1)),
        lambda x: x != ""))
    return (digests.where(F.col("kind") == "members").where(F.col("digest").isNotNull())
            .select("page_id", "legislatura_num", "url", F.posexplode(ids).alias("p", "referencia"))
            .select("page_id", "legislatura_num", "url", "referencia", (F.col("p") + 1).cast("int").alias("position")))


def dedupe_refs(digests: DataFrame) -> DataFrame:
    """One row per (term, profile id): the group whose link comes first in index-page order wins."""
    links = extract_party_links(digests, keep_order=True)
    members = extract_member_refs(digests).select("legislatura_num", "url", "referencia")
    joined = members.join(links, ["legislatura_num", "url"])
    return (joined.groupBy("legislatura_num", "referencia").agg(
                F.min_by(F.struct("party", "url", "en_licencia"), F.col("order")).alias("g"),
                F.countDistinct("url").cast("int").alias("n_groups"))
            .select("legislatura_num", "referencia", "g.party", "g.url", "g.en_licencia", "n_groups"))


def held_refs(snapshot_rows: DataFrame) -> DataFrame:
    """(term number, stripped id) of a snapshot's rows with a non-blank id; failed rows count."""
    from curul.operators.encoding import whole_number

    ref = strip(F.col("referencia"))
    return (snapshot_rows.where(F.coalesce(ref != "", F.lit(False)))
            .select(whole_number(F.col("legislatura_num"), "int").alias("legislatura_num"), ref.alias("referencia"))
            .distinct())


def pending_refs(listed: DataFrame, held: DataFrame) -> DataFrame:
    """Listed ids that the snapshot does not hold yet."""
    return listed.join(held, ["legislatura_num", "referencia"], "left_anti")


# ---- profile pages ----------------------------------------------------------------------------

def _key(text: Column) -> Column:
    k = strip(F.regexp_replace(F.lower(text), ":+$", ""))
    k = F.translate(F.replace(k, F.lit(" "), F.lit("_")), "áéíóúüñ°.", "aeiouun")
    return F.regexp_replace(k, "^_+|_+$", "")


def profile_fields(d: Column) -> Column:
    """Map of normalised label to value from the first label/value table; last repeat wins."""
    tf = F.try_element_at(F.filter(d["tables"], lambda t: F.array_contains(t["classes"], "TFtable")), F.lit(1))

    def entries_of(key, cell):
        is_sub = (key == "suplente") & cell["has_link"]
        ref = F.regexp_extract(F.coalesce(cell["link_href"], F.lit("")), r"Referencia=([0-9]+)", 1)
        plain = F.array(F.struct(key.alias("k"), _joined(cell["nodes"], " ").alias("v")))
        linked = F.array(F.struct(F.lit("suplente_referencia").alias("k"), ref.alias("v")),
                         F.struct(key.alias("k"), _joined(cell["link_nodes"], "").alias("v")))
        return F.when(is_sub, linked).otherwise(plain)

    def row_entries(r):
        key = _key(_joined(F.try_element_at(r["td"], F.lit(1))["nodes"], ""))
        return _let(key, lambda k: entries_of(k, F.try_element_at(r["td"], F.lit(2))))

    def last_wins(entries):
        n = F.size(entries)
        return F.map_from_entries(F.filter(entries, lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(n - i - 1, F.lit(0))), lambda x: x["k"] == e["k"])))

    def fields(pos):
        rows = F.filter(_table_rows(d, pos), lambda r: F.size(r["td"]) >= 2)
        return _let(F.flatten(F.transform(rows, row_entries)), last_wins)

    return F.when(tf.isNotNull(), _let(tf["pos"], fields)).otherwise(F.create_map().cast("map<string,string>"))


# Leading office or honorific removed from a display name (one only).
NAME_PREFIX = r"(?iU)^(?:Diputad[oa]|Senadora?|C\.|Lic\.|Dr\.|Dra\.|Ing\.|Mtro\.|Mtra\.)" + WS + "+"


def profile_name(d: Column) -> Column:
    title = F.array_join(d["title"], " ")
    return F.coalesce(strip(F.regexp_replace(title, NAME_PREFIX, "")), F.lit(""))


def data_tables(d: Column) -> Column:
    """Data tables in document order: index, label, and records keyed by the latest header."""
    datos = F.filter(d["tables"], lambda t: F.array_contains(t["classes"], "datosL2"))
    tables = F.filter(d["tables"], lambda t: F.array_contains(t["classes"], "TFtable2"))

    def label_of(t):
        prev = F.try_element_at(F.filter(datos, lambda x: x["pos"] < t["pos"]), F.lit(-1))
        return F.coalesce(F.upper(squash_ws(_joined(prev["nodes"], ""))), F.lit(""))

    def columns(header):
        # With repeated header names the last column of that name wins.
        n = F.size(header)
        named = F.transform(header, lambda name, i: F.struct((i + 1).alias("i"), name.alias("name")))
        return F.filter(named, lambda k: ~F.exists(F.slice(header, k["i"] + 1, n - k["i"]), lambda x: x == k["name"]))

    def record(keys, vals):
        positions = F.transform(vals, lambda v, i: F.struct((i + 1).alias("i"), F.concat(F.lit("col_"), i.cast("string")).alias("name")))
        return _let(F.coalesce(keys, positions), lambda read: F.map_from_arrays(
            F.transform(read, lambda k: k["name"]),
            F.transform(read, lambda k: F.coalesce(F.try_element_at(vals, k["i"]), F.lit("")))))

    def records_of(rows):
        # Texts are joined once a row; the columns to read are chosen once a header.
        headers = F.transform(F.filter(rows, lambda r: F.size(r["th"]) > 0), lambda r: F.struct(
            r["pos"].alias("pos"),
            _let(F.transform(r["th"], lambda nodes: _joined(nodes, "")), columns).alias("keys")))

        def read(headers):
            data = F.filter(rows, lambda r: (F.size(r["th"]) == 0) & (F.size(r["td"]) > 0))
            found = F.transform(data, lambda r: _let(
                F.transform(r["td"], lambda c: _joined(c["nodes"], " ")),
                lambda vals: record(F.try_element_at(F.filter(headers, lambda h: h["pos"] < r["pos"]), F.lit(-1))["keys"], vals)))
            return F.filter(found, lambda m: F.exists(F.map_values(m), lambda v: v != ""))

        return _let(headers, read)

    def records(t):
        return _let(_table_rows(d, t["pos"]), records_of)

    return F.transform(tables, lambda t, i: F.struct(i.alias("table_index"), label_of(t).alias("label"),
                                                     records(t).alias("records")))


def squash_ws(c: Column) -> Column:
    """Collapse whitespace runs to one space, without stripping."""
    return F.regexp_replace(c, WS + "+", " ")


# Section routing: the first rule whose label text matches wins.
SECTION_RULES = [
    ("comisiones", ["COMISION"]),
    ("licencias_reincorporaciones", ["LICENCIA", "REINCORPORAC"]),
    ("trayectoria_administrativa", ["ADMINISTRATIVA"]),
    ("trayectoria_legislativa", ["LEGISLATIVA"]),
    ("trayectoria_politica", ["POL"]),
    ("trayectoria_academica", ["ACAD"]),
    ("trayectoria_empresarial", ["EMPRESARIAL", "INICIATIVA PRIVADA"]),
    ("organos_de_gobierno", ["ORGANO", "ÓRGANO"]),
    ("otros_rubros", ["OTROS", "RUBRO"]),
    ("observaciones", ["OBSERVACION"]),
]


def route(label: Column, table_index: Column) -> Column:
    section = F.lit(None).cast("string")
    for name, needles in reversed(SECTION_RULES):
        cond = None
        for n in needles:
            cond = label.contains(n) if cond is None else (cond | label.contains(n))
        if name == "comisiones":
            cond = cond | ((table_index == 0) & (label == ""))
        section = F.when(cond, F.lit(name)).otherwise(section)
    return section


def routed_tables(d: Column) -> Column:
    return F.transform(data_tables(d), lambda t: F.struct(
        t["table_index"].alias("table_index"), t["label"].alias("label"),
        route(t["label"], t["table_index"]).alias("section"), t["records"].alias("records")))


def section_lists(routed: Column) -> dict[str, Column]:
    """JSON list of the last table routed to each section, '[]' when none."""
    out = {}
    for name, _ in SECTION_RULES:
        last = F.try_element_at(F.filter(routed, lambda t: t["section"] == name), F.lit(-1))
        out[name] = F.coalesce(F.to_json(last["records"]), F.lit("[]"))
    return out


def assemble_profiles(digests: DataFrame, vocab: Vocabularies | None = None) -> DataFrame:
    """One raw profile record per profile page, in the 32-column layout of a raw snapshot.

    A failed fetch keeps only its id, term number and ``error = 'fetch_failed'``.
    """
    pages = digests.where(F.col("kind") == "profile").select(
        *[c for c in PAGE_COLUMNS if c in digests.columns],
        profile_fields(F.col("digest")).alias("fields"),
        profile_name(F.col("digest")).alias("name"),
        routed_tables(F.col("digest")).alias("routed"),
        F.col("digest").isNull().alias("failed"))
    lists = section_lists(F.col("routed"))
    ok = ~F.col("failed")
    nombre = F.col("name")
    birth = F.coalesce(F.col("fields")["nacimiento"], F.lit(""))
    values = {
        "diputado_id": F.coalesce(person_id(nombre, birth), F.lit("")),
        "referencia": F.col("referencia"),
        "legislatura_num": F.col("legislatura_num").cast("string"),
        "profile_url": F.col("url"),
        "nombre": nombre,
        "error": F.lit(""),
        **lists,
    }
    cols = []
    for c in RAW_COLUMNS:
        if c in ("referencia", "legislatura_num"):
            v = values[c]
        elif c == "error":
            v = F.when(ok, F.lit("")).otherwise(F.lit(FAILED_FETCH))
        else:
            v = F.when(ok, values.get(c, F.coalesce(F.col("fields")[c], F.lit("")))).otherwise(F.lit(""))
        cols.append(v.alias(c))
    extra = [F.col("page_id"), F.col("fetched_at"),
             F.size(F.filter("routed", lambda t: t["section"].isNull())).alias("n_unrouted")]
    return pages.select(*cols, *extra)


def latest_fetches(stored: DataFrame) -> DataFrame:
    """Profile pages that may be the latest fetch of a (term, profile id), chosen before any page is read."""
    profiles = stored.where(F.col("kind") == "profile")
    latest = (profiles.groupBy("legislatura_num", "referencia")
              .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")).select("page_id"))
    return profiles.join(latest, "page_id", "left_semi")


def latest_profiles(assembled: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One record per (term, profile id): the latest fetch (greatest fetched_at, then page_id).

    ``columns`` names the columns to carry (default: the raw layout and page columns). Carrying
    only what a report needs lets the optimizer skip assembling the rest of each page.
    """
    if columns is None:
        cols = RAW_COLUMNS + ["page_id", "fetched_at", "n_unrouted"]
    else:
        cols = ["legislatura_num", "referencia"] + [c for c in columns if c not in ("legislatura_num", "referencia")]
    return (assembled.groupBy("legislatura_num", "referencia")
            .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id")).alias("r"))
            .select("r.*"))


def failed_profile(legislatura_num: Column, referencia: Column) -> list[Column]:
    """The 32 raw columns of a profile that could not be fetched."""
    out = []
    for c in RAW_COLUMNS:
        if c == "referencia":
            out.append(referencia.alias(c))
        elif c == "legislatura_num":
            out.append(legislatura_num.cast("string").alias(c))
        elif c == "error":
            out.append(F.lit(FAILED_FETCH).alias(c))
        else:
            out.append(F.lit("").alias(c))
    return out


__all__ = ["page_digests", "extract_party_links", "extract_member_refs", "dedupe_refs", "held_refs",
           "pending_refs", "profile_fields", "profile_name", "data_tables", "routed_tables",
           "assemble_profiles", "latest_profiles", "failed_profile", "LIST_COLUMNS"]
