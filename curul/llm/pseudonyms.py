"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Values are found by their form, checked, and replaced by a keyed permutation of all values of the
same form: a Feistel network whose round function is SHA-256 of the key and the other half. The
same value gets the same pseudonym in every document, so links between documents stay, and no two
values share one.

- Card numbers (13 to 19 digits with a valid check digit): all digits permuted, check digit renewed.
- Phone numbers (8 to 15 digits after a + or from a leading 0, however grouped, or 3-3-4): all digits but the first.
- Bank account numbers (IBAN of its country's length with valid check digits): the digits after them, check digits renewed.
- Social security numbers (3-2-4): all digits.
- IPv4 addresses: the 32-bit address.
- Dates from 1900 to 2099 (year-month-day, or day-month-year with ``.``, ``/`` or ``-``): the day.
- E-mail addresses: letters and digits before the @, as small letters and digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\w.+-])[A-Za-z0-9_.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)"
DATE = r"(?<![\w./-])(?:\d{4}-\d{1,2}-\d{1,2}|\d{1,2}(?<dot>[./-])\d{1,2}\k<dot>\d{4})(?![./-]?\w)"
CARD = r"(?<![\w.+-])(?:\d{13,19}|\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{1,4}(?:\k<gap>\d{1,3})?|\d{4}(?<space>[ -])\d{6}\k<space>\d{5})(?!\w)"
#: Numbers in pairs end with their fourth or fifth pair; others take all digits that follow, up to 15.
PHONE = (r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)|(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[-. ])\d{3}[-. ]\d{4}(?!\w)"
         r"|\+\d{1,3}[ .-]\d(?:[ .-]\d{2}){4}(?!\w)|(?<![\w.+-])0\d(?:[ .-]\d{2}){4}(?!\w)"
         r"|\+\d(?:[ ./()-]{0,2}\d){7,14}(?!\w)|(?<![\w.+-])0\d(?:[ ./()-]{0,2}\d){6,13}(?!\w)")
SOCIAL = r"(?<![\w.+-])\d{3}-\d{2}-\d{4}(?![-.]?\w)"
#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = r"(?<!\w)(?:" + "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, countries in IBAN_LENGTHS.items()) + r")(?!\w)"
PRIVATE = "|".join((EMAIL, IBAN, ADDRESS, DATE, CARD, SOCIAL, PHONE))

#: 1900-01-01 to 2099-12-31 are 17 * 4297 days.
DAYS = (17, 4297)
ROUNDS = 8


def _permute(x: str, y: str, a: str, b: str, kind: str) -> str:
    """SQL for the permuted pair of ``x`` below ``a`` and ``y`` below ``b``, as a struct (x, y)."""
    def mask(half: str) -> str:
        return f"cast(conv(substr(sha2(concat_ws(':', secret, {kind}, r, {half}), 256), 1, 14), 16, 10) as bigint)"

    start = f"named_struct('x', cast({x} as bigint), 'y', cast({y} as bigint))"
    return (f"aggregate(sequence(1, {ROUNDS}), {start}, (s, r) -> if(r % 2 = 1, "
            f"named_struct('x', (s.x + {mask('s.y')}) % {a}, 'y', s.y), named_struct('x', s.x, 'y', (s.y + {mask('s.x')}) % {b})))")


def _permute_symbols(text: str, base: int, kind: str) -> str:
    """SQL for a permuted string of digits of ``base``, in sections of 18 that fit two integers."""
    half, rest = "(length(z) div 2)", "(length(z) - length(z) div 2)"
    pair = _permute(f"coalesce(conv(substr(z, 1, {half}), {base}, 10), 0)", f"conv(substr(z, {half} + 1), {base}, 10)",
                    f"cast(pow({base}, {half}) as bigint)", f"cast(pow({base}, {rest}) as bigint)", f"concat({kind}, length(z), ':', k)")
    joined = (f"element_at(transform(array({pair}), v -> lower(concat(lpad(conv(v.x, 10, {base}), {half}, '0'), "
              f"lpad(conv(v.y, 10, {base}), {rest}, '0')))), 1)")
    return (f"array_join(flatten(transform(sequence(0, greatest(length({text}) - 1, 0) div 18), "
            f"k -> transform(array(substr({text}, k * 18 + 1, 18)), z -> if(z = '', '', {joined})))), '')")


def _refill(form: str, symbols: str, kept: str) -> str:
    """SQL for ``form`` with its characters of the class ``kept`` replaced, in turn, by ``symbols``."""
    return (f"array_join(transform(sequence(1, length({form})), i -> if(substr({form}, i, 1) rlike '[{kept}]', "
            f"substr({symbols}, length(regexp_replace(substr({form}, 1, i), '[^{kept}]', '')), 1), substr({form}, i, 1))), '')")


def _with(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is evaluated once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _iban_remainder(account: str, start: str) -> str:
    """SQL for ``account`` followed by ``start`` (country and check digits) modulo 97, letters counting from A = 10."""
    return _with("w", f"concat({account}, {start})", "aggregate(sequence(1, length(w)), 0, (m, i) -> if(substr(w, i, 1) between '0' and '9', "
                 "m * 10 + ascii(substr(w, i, 1)) - 48, m * 100 + ascii(substr(w, i, 1)) - 55) % 97)")


def _pseudonym() -> str:
    """SQL for the pseudonym of a found value ``h``; null if it is none of the kinds."""
    card = _with("c", _permute_symbols("substr(d, 1, length(d) - 1)", 10, "'card'"), _refill(
        "h", "concat(c, element_at(filter(sequence(0, 9), n -> luhn_check(concat(c, n))), 1))", "0-9"))
    phone = _with("c", f"concat(substr(d, 1, 1), {_permute_symbols('substr(d, 2)', 10, chr(39) + 'phone' + chr(39))})", _refill("h", "c", "0-9"))
    account = _with("u", "replace(h, ' ', '')", _with("c", _permute_symbols("substr(d, 3)", 10, "concat('iban', substr(h, 1, 2))"), _with(
        "p", _refill("substr(u, 5)", "c", "0-9"), _with(
            "g", f"lpad(98 - {_iban_remainder('p', "concat(substr(h, 1, 2), '00')")}, 2, '0')", _refill("h", "concat(g, c)", "0-9")))))
    valid_account = f"{_iban_remainder("substr(replace(h, ' ', ''), 5)", 'substr(h, 1, 4)')} = 1"
    social = _with("c", _permute_symbols("d", 10, "'social'"), _refill("h", "c", "0-9"))
    octets = "transform(split(h, '[.]'), q -> cast(q as bigint))"
    address = _with("q", octets, _with("v", _permute("q[0] * 256 + q[1]", "q[2] * 256 + q[3]", "65536", "65536", "'address'"),
                                       "concat_ws('.', v.x div 256, v.x % 256, v.y div 256, v.y % 256)"))
    mark = "regexp_extract(h, '[./-]', 0)"
    parts = "split(h, '[./-]')"
    day = "try_to_date(concat_ws('-', if(h rlike '^[0-9]{4}', q, reverse(q))), 'yyyy-M-d')"
    number = "datediff(t, date'1900-01-01')"
    moved = _with("v", _permute(f"{number} div {DAYS[1]}", f"{number} % {DAYS[1]}", str(DAYS[0]), str(DAYS[1]), "'date'"),
                  f"date_add(date'1900-01-01', cast(v.x * {DAYS[1]} + v.y as int))")
    date = _with("q", parts, _with("t", day, f"if(year(t) between 1900 and 2099, {_with('m', moved, '''if(h rlike '^[0-9]{4}',
        date_format(m, 'yyyy-MM-dd'), date_format(m, concat('dd', ''' + mark + ''', 'MM', ''' + mark + ''', 'yyyy')))''')}, null)"))
    name = "lower(substring_index(h, '@', 1))"
    email = _with("e", name, _with("c", _permute_symbols("regexp_replace(e, '[^a-z0-9]', '')", 36, "'email'"),
                                   f"concat({_refill('e', 'c', 'a-z0-9')}, substr(h, instr(h, '@')))"))
    return _with("d", "regexp_replace(h, '[^0-9]', '')", f"""case
        when h like '%@%' then {email}
        when h rlike '^[A-Z]' then if({valid_account}, {account}, null)
        when h rlike '^([0-9]{{1,3}}[.]){{3}}[0-9]{{1,3}}$' and forall({octets}, q -> q < 256) then {address}
        when h rlike '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}|[0-9]{{1,2}}([./-])[0-9]{{1,2}}\\\\2[0-9]{{4}})$' then {date}
        when length(d) between 13 and 19 and h not like '+%' and luhn_check(d) then {card}
        when h rlike '^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$' then
            if(h rlike '^(?!000|666|9)[0-9]{{3}}-(?!00)[0-9]{{2}}-(?!0000)', {social}, null)
        when h like '+%' or (h like '0%' and length(d) between 8 and 15) or h rlike '[0-9]{{3}}[)]? ?[-. ]?[0-9]{{3}}[-. ][0-9]{{4}}$' then {phone}
        end""")


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``n_replaced``.

    ``key`` is secret: who has it can link pseudonyms to values. All rows and columns stay. Null and
    empty texts, and numbers that pass no check, stay as they are; repeated rows are treated alike,
    and an existing column ``n_replaced`` is replaced.
    """
    found = F.regexp_extract_all("text", F.lit(PRIVATE), F.lit(0))
    rest = F.split("text", PRIVATE, -1)
    kept = [c for c in docs.columns if c != "n_replaced"]
    # Most texts hold neither digits nor @, and need no search.
    worth = F.col("text").rlike("[0-9@]")
    searched = docs.select(*kept, F.struct(F.lit(key).alias("secret"), F.when(worth, found).alias("found")).alias("pii_found"))
    new = F.expr(f"transform(pii_found.found, h -> {_pseudonym().replace('secret', 'pii_found.secret')})")
    changed = searched.withColumn("pii_new", new)
    value = F.expr("transform(pii_found.found, (h, i) -> coalesce(pii_new[i], h))")
    text = F.array_join(F.flatten(F.zip_with(rest, value, lambda r, v: F.array(r, F.coalesce(v, F.lit(""))))), "")
    some = F.size("pii_found.found") > 0
    return changed.select(
        *(F.when(some, text).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in kept),
        F.when(some, F.size(F.filter("pii_new", lambda v: v.isNotNull()))).otherwise(0).cast("bigint").alias("n_replaced"))
