"""Format-preserving pseudonyms for personal data in texts.

Card numbers (with a valid check digit), phone and social-security numbers, IP addresses,
dates, mail addresses and access keys are found and replaced by values of the same format.
Each replacement is a keyed permutation of its format (a Feistel network with SHA-512 as
round function), so that equal values stay equal across all documents and different ones
stay different, while nobody without the secret can tell the original.

The whole work is column expressions over one row: no shuffle, no Python in the tasks.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
DIGITS, LOWER, UPPER, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"
CARD = r"\d{13,19}|\d{4}(?<gap>[ -])(?:\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{6}\k<gap>\d{4,5})"
PHONE = (r"\+[1-9](?:(?:[ ./-]?\(|\)[ ./-]?|[ ./-])?\d){7,14}"
         r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}"
         r"|\d{3}-\d{3}-\d{4}|\d{3}-\d{2}-\d{4}")
ADDRESS = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
DATE = (r"(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]\d(?<dot>[./])[01]\d\k<dot>(?:19|20)\d\d"
        r"|[01]\d/[0-3]\d/(?:19|20)\d\d")
#: Country codes of phone numbers; none begins another one.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}|\d{1,2}(?!\d))"
#: The group repeats 126 times at most, as a domain has no more labels; without a limit, a long
#: run of labels would exhaust the stack of the regular-expression engine.
MAIL = r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,126}[A-Za-z]{2,}"
KEY = (r"AKIA[0-9A-Z]{16}|[0-9a-f]{32,}"
       r"|(?i:password|passwd|secret|token|api_?key) ?[=:] ?[\"']?[A-Za-z0-9_/+.-]{7,}[A-Za-z0-9_/+-]")
NUMBER_ENDS = r"(?![\w@]|[.-]\d)"
FOUND = (rf"(?<![\w.%+-]){MAIL}|(?<![\w.+-])(?:{ADDRESS}|{DATE}|{CARD}"
         rf"|{PHONE}){NUMBER_ENDS}|(?<!\w)(?:{KEY})(?!\w)")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _digits(secret: Column, *given: Column) -> Column:
    """128 keyed hexadecimal digits that depend on everything given."""
    return F.sha2(F.concat_ws("|", secret, *[g.cast("string") for g in given]).cast("binary"), 512)


def _noise(secret: Column, kind: str, round_: Column, half: Column, length: Column) -> Column:
    """Keyed noise for ``length`` characters, 60 to each element."""
    return _let(_digits(secret, F.lit(kind), round_, half), lambda seed: F.transform(
        F.sequence(F.lit(0), F.floor(length / 60).cast("int")), lambda k: _digits(secret, seed, k)))


def _byte(noise: Column, at: Column) -> Column:
    return F.conv(F.substring(F.get(noise, F.floor(at / 60).cast("int")), at % 60 * 2 + 1, F.lit(4)), 16, 10).cast("int")


def permute_text(value: Column, secret: Column, kind: str, alphabets: tuple[str, ...]) -> Column:
    """Permute a string: each character moves within the alphabet it belongs to; characters of
    none stay.  One half is shifted by noise from the other, in turn."""
    def shifted(half: Column, drawn: Column) -> Column:
        return _let(drawn, lambda noise: moved_by(half, noise))

    def moved_by(half: Column, noise: Column) -> Column:
        def shift(c: Column, i: Column) -> Column:
            moved = c
            for letters in alphabets:
                place = F.instr(F.lit(letters), c)
                moved = F.when(F.lit(letters).contains(c) & (c != ""), F.substring(
                    F.lit(letters), (place - 1 + _byte(noise, i)) % len(letters) + 1, F.lit(1))).otherwise(moved)
            return moved
        return F.array_join(F.transform(F.split(half, ""), shift), "")

    def step(halves: Column, r: Column) -> Column:
        left, right = halves["left"], halves["right"]
        return F.when(r % 2 == 0, F.struct(shifted(left, _noise(secret, kind, r, right, F.length(left))).alias("left"), right.alias("right"))
                      ).otherwise(F.struct(left.alias("left"), shifted(right, _noise(secret, kind, r, left, F.length(right))).alias("right")))

    cut = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), cut).alias("left"),
                     F.substring(value, cut + 1, F.length(value)).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda h: F.concat(h["left"], h["right"]))


def permute_number(value: Column, secret: Column, kind: str, rows: int, columns: int) -> Column:
    """Permute a whole number from 0 to ``rows * columns`` - 1."""
    def drawn(r: Column, half: Column) -> Column:
        return F.conv(F.substring(_digits(secret, F.lit(kind), r, half), 1, 12), 16, 10).cast("long")

    def step(x: Column, r: Column) -> Column:
        return F.when(r % 2 == 0, F.struct(((x["a"] + drawn(r, x["b"])) % rows).alias("a"), x["b"].alias("b"))
                      ).otherwise(F.struct(x["a"].alias("a"), ((x["b"] + drawn(r, x["a"])) % columns).alias("b")))

    start = F.struct(F.floor(value / columns).cast("long").alias("a"), (value % columns).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda x: x["a"] * columns + x["b"])


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose last digit is the check digit."""
    def share(c: Column, i: Column) -> Column:
        d = F.coalesce(c.try_cast("int"), F.lit(0))
        return F.when(i % 2 == 1, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), share), F.lit(0), lambda a, x: a + x)


def _spread(drawn: Column, form: Column) -> Column:
    """Put the digits ``drawn`` in the places of the digits of ``form``."""
    return _let(drawn, lambda digits: _placed(digits, form))


def _placed(digits: Column, form: Column) -> Column:
    def place(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(form, F.lit(1), i), r"\D", ""))
        return F.when(c.rlike(r"^\d$"), F.substring(digits, before + 1, F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.split(form, ""), place), "")


def _card(value: Column, secret: Column) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    body = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), secret, "card", (DIGITS,))
    renewed = _let(body, lambda b: F.concat(b, ((10 - _check_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return F.when(_check_sum(digits) % 10 == 0, _spread(renewed, value)).otherwise(value)


def _address(value: Column, secret: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda a, o: a * 256 + o)
    renewed = _let(permute_number(number, secret, "address", 1 << 16, 1 << 16), lambda n: F.concat_ws(
        ".", *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]))
    return F.when(F.array_max(octets) <= 255, renewed).otherwise(value)


def _date(value: Column, secret: Column) -> Column:
    """Dates from 1900-01-01 on for 73,000 days are permuted; impossible dates stay.

    Dates with slashes have the day first where that is possible.  The others, with the month
    first, move among themselves, so that none meets a date that is read the other way.
    """
    first = F.lit("1900-01-01").cast("date")

    def day_of(form: str) -> Column:
        return F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first)

    def moved(day: Column) -> Column:
        return permute_number(day, secret, "date", 250, 292)

    def written(day: Column, form: str) -> Column:
        return F.date_format(F.date_add(first, day.cast("int")), form)

    def onward(day: Column, _: Column) -> Column:
        return F.when(F.dayofmonth(F.date_add(first, day.cast("int"))) > 12, day).otherwise(moved(day))

    month_first = day_of("MM/dd/yyyy")
    out = F.when(value.rlike(r"^\d\d/") & month_first.between(0, 72_999), written(
        F.aggregate(F.sequence(F.lit(1), F.lit(64)), moved(month_first), onward), "MM/dd/yyyy")).otherwise(value)
    for shape, form in ((r"^\d{4}-", "yyyy-MM-dd"), (r"^\d\d/", "dd/MM/yyyy"), (r"^\d\d\.", "dd.MM.yyyy")):
        day = day_of(form)
        out = F.when(value.rlike(shape) & day.between(0, 72_999), written(moved(day), form)).otherwise(out)
    return out


def pseudonym(value: Column, secret: Column) -> Column:
    """The pseudonym of one found value, by its format; values that fail validation stay."""
    at = F.instr(value, "@")
    mail = F.concat(permute_text(F.substring(value, F.lit(1), at - 1), secret, "mail", (LOWER, UPPER, DIGITS)),
                    F.substring(value, at, F.length(value)))
    lead, tail = F.regexp_extract(value, r"^(?:.*[=: \"'])?", 0), F.regexp_extract(value, r"[^=: \"']*$", 0)
    keyed = F.concat(lead, F.when(tail.rlike("^[0-9a-f]+$"), permute_text(tail, secret, "hex", (HEX,))).when(
        tail.startswith("AKIA"), F.concat(F.lit("AKIA"), permute_text(F.substring(tail, F.lit(5), F.length(tail)), secret, "key", (UPPER, DIGITS)))
    ).otherwise(permute_text(tail, secret, "key", (LOWER, UPPER, DIGITS))))
    country = F.regexp_extract(value, COUNTRY, 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    number = F.concat(country, _spread(permute_text(F.regexp_replace(rest, r"\D", ""), secret, "phone", (DIGITS,)), rest))
    return (F.when(at > 0, mail).when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, secret))
            .when(value.rlike(f"^(?:{DATE})$"), _date(value, secret))
            .when(value.rlike(f"^(?:{CARD})$"), _card(value, secret))
            .when(value.rlike(f"^(?:{PHONE})$"), number).otherwise(keyed))


def pseudonymise(docs: DataFrame, secret: str | None = None, column: str = "text") -> DataFrame:
    """Replace personal data in ``column`` and add ``n_replaced``, how many values changed.

    Texts keep their length, except for addresses.  Use the same ``secret`` to link values across
    runs; without one, a new random secret is drawn and forgotten.  Null texts stay null with 0
    replacements; every other column stays as it is (an existing ``n_replaced`` is replaced).
    """
    # The secret travels as data: as a literal it would stand in the plan, for all to read.
    key = docs.sparkSession.createDataFrame([(secret or secrets.token_hex(32),)], "key string").scalar()
    text = F.col(f"`{column}`")
    pair = F.struct(F.split(text, FOUND, -1).alias("between"),
                    F.regexp_extract_all(text, F.lit(FOUND), F.lit(0)).alias("found"))
    kept = [c for c in docs.columns if c != "n_replaced"]
    found = docs.select(*[F.col(f"`{c}`") for c in kept], pair.alias("__pair"), key.alias("__key"))
    renewed = F.transform(F.col("__pair.found"), lambda v: pseudonym(v, F.col("__key")))
    found = found.withColumn("__new", F.when(F.size("__pair.found") > 0, renewed))
    joined = F.array_join(F.zip_with("__pair.between", "__new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("__pair.found", "__new", lambda a, b: a != b), lambda x: x))
    return found.select(*[F.coalesce(joined, text).alias(c) if c == column else F.col(f"`{c}`") for c in kept],
                        F.when(F.col("__new").isNotNull(), changed).otherwise(0).alias("n_replaced"))
