"""Personal numbers and dates replaced by pseudonyms of the same format.

A keyed Feistel network permutes the values of each format: card numbers stay valid card
numbers, dates stay dates, and two different values never get one pseudonym. Equal values get
the same one in every document, so records about one person stay linked without naming them,
and who holds the key can undo it. Values that fail their format's check (card checksum,
calendar, number ranges) aren't personal data and stay as they are. Mail addresses, which have
no fixed set of values to permute, get a keyed digest as their name.

All of it is built-in expressions: texts are neither shuffled nor handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm.frames import read, with_text

ROUNDS = 10

# What may be personal, each alternative delimited so that parts of longer numbers don't match.
# Letters of scripts that part words by spaces; others may touch an address without belonging to it.
LETTERS = r"\p{IsLatin}\p{IsGreek}\p{IsCyrillic}\p{M}"
MAIL = rf"(?<![\w{LETTERS}.%+-])[\w{LETTERS}.%+-]++@(?:[0-9{LETTERS}-]++\.)++[{LETTERS}]{{2,}}+"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
# A time may follow: 2001-02-03T10:00.
ISO_DATE = r"(?<![\w.-])\d{4}-\d{2}-\d{2}(?:(?=[Tt]\d{2})|(?![\w-]))"
DAY_FIRST = r"(?<![\w./])\d{2}(?:\.\d{2}\.|/\d{2}/)\d{4}(?![\w/])"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
# After a plus, separators may be missing; a country code without one ends at a separator or bracket.
PHONE = (
    r"(?:(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
    r"|(?:(?<![\w+.-])\d{1,3}(?:[ .-]|(?=\())|(?<![\w-]))(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4})(?![\w-])"
)
# A whole row of digit groups, up to where another format begins: which of them are a card number
# depends on the checksum, so ``_cards_apart`` decides it.
GROUP = r"\d++(?!\w|-(?!\d))"
CARD = rf"(?<![\w.-])(?=\d(?:[ -]?\d){{12}}){GROUP}(?:[ -](?!{'|'.join([MAIL, ADDRESS, ISO_DATE, DAY_FIRST, SOCIAL, PHONE])}){GROUP})*+"
# How card numbers are written. None of 16 digits begins like a year.
CARD_GROUPS = (
    r"^[ -]?(?:\d{13,19}|(?!19|20)\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5}"
    r"|\d{4}[ -]\d{4}[ -]\d{5}|\d{4}[ -]\d{5}[ -]\d{6}|\d{8}[ -]\d{8}|\d{6}[ -]\d{13})$"
)
# The first that matches decides; patterns are tried in this order at every place.
FORMATS = {"mail": MAIL, "address": ADDRESS, "iso": ISO_DATE, "day_first": DAY_FIRST, "social": SOCIAL, "phone": PHONE, "card": CARD}

# 1900-01-01 to 2099-12-31 has 17 * 4297 days.
FIRST_DAY, DATE_SIDES = "1900-01-01", (17, 4297)


def _permuted(value: Column, left: Column | int, right: Column | int, key: Column, name: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to ``left * right - 1``."""
    left, right = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (left, right))

    def noise(i: Column, half: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, F.lit(name), i.cast("string"), half.cast("string")).cast("binary"), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)

    def turn(state: Column, i: Column) -> Column:
        a, b = state["a"], state["b"]
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(a + noise(i, b, left), left)).otherwise(a).alias("a"),
            F.when(even, b).otherwise(F.pmod(b + noise(i, a, right), right)).alias("b"),
        )

    halves = F.struct(F.floor(value / right).cast("long").alias("a"), F.pmod(value, right).alias("b"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), halves, turn, lambda s: s["a"] * right + s["b"])


def _permuted_digits(digits: Column, key: Column, name: str) -> Column:
    """A digit string of at most 18 places, permuted among those of its length."""
    n = F.length(digits)

    def power(k: Column) -> Column:
        return F.rpad(F.lit("1"), (k + 1).cast("int"), F.lit("0")).cast("long")

    value = _permuted(_whole(digits), power(F.floor(n / 2)), power(n - F.floor(n / 2)), key, name)
    return F.lpad(value.cast("string"), n, F.lit("0"))


def _whole(digits: Column) -> Column:
    return digits.try_cast("long")


def _refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced, one by one, by those of ``digits``."""

    def put(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(state["out"], F.when(is_digit, F.substring(digits, state["n"], F.lit(1))).otherwise(char)).alias("out"),
            (state["n"] + is_digit.cast("int")).alias("n"),
        )

    return F.aggregate(F.split(text, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("n")), put, lambda s: s["out"])


def _new_date(text: Column, form: str, key: Column) -> Column:
    day = F.datediff(F.try_to_timestamp(text, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), _permuted(day, *DATE_SIDES, key, "date").cast("int"))
    return F.when(day.between(0, DATE_SIDES[0] * DATE_SIDES[1] - 1), F.date_format(moved, form))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _cards_apart(found: Column) -> Column:
    """A matched string in parts: each card number among other digit groups is a part of its own.

    Numbers beside a card, such as its expiry date or security code, are in the parts between.
    """

    def parts(groups: Column) -> Column:
        def joined(start: Column, n: Column) -> Column:
            return F.array_join(F.slice(groups, start, n), "")

        def card_at(start: Column) -> Column:
            def is_card(n: Column) -> Column:
                text = joined(start, n)
                return text.rlike(CARD_GROUPS) & F.call_function("luhn_check", _digits(text))

            return F.struct(start.alias("start"), F.get(F.filter(F.array(*[F.lit(n) for n in range(1, 6)]), is_card), F.lit(0)).alias("n"))

        def cut(state: Column, card: Column) -> Column:
            start, n, at = card["start"], card["n"], state["at"]
            more = F.concat(state["parts"], F.array(joined(at, start - at), joined(start, n)))
            return F.when(start >= at, F.struct(more.alias("parts"), (start + n).alias("at"))).otherwise(state)

        cards = F.filter(F.transform(F.sequence(F.lit(1), F.size(groups)), card_at), lambda c: c["n"].isNotNull())
        none = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(1).alias("at"))
        return F.aggregate(cards, none, cut, lambda s: F.concat(s["parts"], F.array(joined(s["at"], F.size(groups)))))

    # The groups are bound to a lambda's variable, so that they are split once and not for every group.
    groups = F.regexp_extract_all(found, F.lit("[ -]?[0-9]+"), F.lit(0))
    several = found.rlike("^[0-9]+[ -][0-9 -]+$") & (F.length(found) > 13)
    return F.when(several, F.transform(F.array(groups), parts)[0]).otherwise(F.array(found))


def pseudonym(found: Column, key: Column) -> Column:
    """The pseudonym of one matched string, or the string itself when it fails its check."""
    digits = _digits(found)
    n = F.length(digits)

    def form(name: str) -> Column:
        return found.rlike(f"^(?:{FORMATS[name]})$")

    mail = F.concat(F.substring(F.sha2(F.concat_ws("|", key, F.lower(found)).cast("binary"), 256), 1, 16), F.lit("@mail.invalid"))

    parts = F.transform(F.split(found, r"\."), lambda p: p.try_cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p)
    moved = _permuted(value, 65_536, 65_536, key, "address")
    octets = F.array_join(F.transform(F.array(*[F.lit(24 - 8 * i) for i in range(4)]), lambda s: F.floor(moved / F.pow(F.lit(2), s)).cast("long") % 256), ".")
    address = F.when(F.forall(parts, lambda p: p <= 255), octets)

    # Area 000, 666 and 9xx, group 00 and serial 0000 are never given out; the area is kept.
    group, serial = _whole(F.substring(digits, 4, 2)), _whole(F.substring(digits, 6, 4))
    pair = _permuted((group - 1) * 9999 + serial - 1, 99, 9999, key, "social")
    social = F.when(
        ~digits.rlike("^(000|666|9)") & (group > 0) & (serial > 0),
        F.format_string("%s-%02d-%04d", F.substring(digits, 1, 3), F.floor(pair / 9999).cast("long") + 1, pair % 9999 + 1),
    )

    # Country and area stay, the subscriber's seven digits change.
    subscriber = _permuted_digits(F.right(digits, F.lit(7)), key, "phone")
    phone = _refilled(found, F.concat(F.left(digits, n - 7), subscriber))

    body = _permuted_digits(F.left(digits, n - 1), key, "card")
    check = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: F.call_function("luhn_check", F.concat(body, d)))
    card = F.when(F.call_function("luhn_check", digits), _refilled(found, F.concat(body, F.element_at(check, 1))))

    new = (
        F.when(form("mail"), mail)
        .when(form("address"), address)
        .when(form("iso"), _new_date(found, "yyyy-MM-dd", key))
        .when(form("day_first") & found.contains("."), _new_date(found, "dd.MM.yyyy", key))
        .when(form("day_first"), _new_date(found, "dd/MM/yyyy", key))
        .when(form("social"), social)
        .when(form("phone"), phone)
        .when(n.between(13, 19), card)
    )
    return F.coalesce(new, found)


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """All columns of ``docs`` as the struct ``document``, the new ``text``, and ``replaced``.

    ``text`` is null only where the document's is; ``replaced`` counts the values that were
    given a pseudonym. One row per row of ``docs``. The key is read from a table of one row, so that
    it stands in no plan and no log of one.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    secret = docs.sparkSession.createDataFrame([(key,)], "key string")
    pattern = F.lit("|".join(FORMATS.values()))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col("text").alias("old"))
    packed = packed.crossJoin(F.broadcast(secret))
    # Every format has a digit or an at sign; most texts have neither.
    worth = F.col("old").rlike("[0-9@]")
    matches = F.when(worth, F.regexp_extract_all("old", pattern, F.lit(0))).otherwise(F.array().cast("array<string>"))
    found = packed.withColumn("found", F.transform(matches, _cards_apart))
    named = found.withColumn("new", F.transform("found", lambda parts: F.transform(parts, lambda m: pseudonym(m, F.col("key")))))
    # The text between the matches, each part followed by the pseudonyms of its match.
    between = F.split("old", pattern, F.lit(-1))
    joined = F.array_join(F.zip_with(between, "new", lambda gap, m: F.concat(gap, F.coalesce(F.array_join(m, ""), F.lit("")))), "")
    changed = F.aggregate(F.zip_with(F.flatten("found"), F.flatten("new"), lambda a, b: (a != b).cast("int")), F.lit(0), lambda n, c: n + c)
    return named.select(
        "document",
        F.when(F.size("found") > 0, joined).otherwise(F.col("old")).alias("text"),
        F.coalesce(changed, F.lit(0)).alias("replaced"),
    )


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in its texts and all other columns as they are."""
    return with_text(pseudonymised(docs, key), "document", F.col("text"))


def pseudonyms_report(spark: SparkSession, root: str, key: str) -> DataFrame:
    """``doc_id, text, replaced``: every document with its personal numbers, dates and mail addresses replaced."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return pseudonymised(docs, key).select("document.doc_id", "text", "replaced")
