"""Column expressions for the hand-typed text found in campaign forms and link lists.

Everything here returns a ``Column`` built from Spark's own functions, so it runs inside
whole-stage codegen and never leaves the JVM.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII controls, space, NEL, no-break space,
# ogham space, the U+2000 block spaces, line and paragraph separators, narrow no-break space,
# medium mathematical space and the ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression character class (Java and RE2 both read \x{..}).
WS_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
NON_WS_CLASS = "[^" + WS_CLASS[1:]


def _unicode_digits() -> tuple[str, str]:
    """Every decimal digit Unicode knows, paired with its ASCII digit (rule-built, not listed)."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp < 128:
            continue
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _unicode_digits()


def utrim(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` alone keeps tabs and U+3000)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE))


def remove_whitespace(col: Column | str) -> Column:
    """Delete every Unicode white-space character, e.g. the spaces inside a bank card number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, WS_CLASS, "")


def ascii_digits(col: Column) -> Column:
    """Map full-width and other Unicode decimal digits to ASCII so the text casts to a number."""
    return F.translate(col, _DIGITS_FROM, _DIGITS_TO)


def clean_count(col: Column | str) -> Column:
    """Typed-in counts as the payout sheet reads them.

    Keep ASCII digits, '.' and '-'; what remains must be an optional '-' and digits, else 0.
    So '1,234' is 1234, '1万' is 1, '1.2万' and '12.0' are 0, null is 0, overflow is 0.
    """
    c = F.col(col) if isinstance(col, str) else col
    kept = F.regexp_replace(c, r"[^0-9.\-]", "")
    as_long = F.when(kept.rlike(r"^-?[0-9]+$"), kept.try_cast("bigint"))
    return F.coalesce(as_long, F.lit(0).cast("bigint"))


def count_with_unit(col: Column | str) -> Column:
    """Typed-in counts with their unit: '1.2万', '1.2w' and '12,000' are 12000, '3千' and '3k' are 3000.

    Text that is no number with at most one such unit is read as by :func:`clean_count`.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.lower(F.regexp_replace(ascii_digits(c), WS_CLASS[:-1] + ",，+]", ""))
    number = F.regexp_extract(text, r"^([0-9]+(?:\.[0-9]+)?)[万w千k]?$", 1).try_cast("decimal(28,6)")
    unit = F.when(text.rlike("[万w]$"), 10_000).when(text.rlike("[千k]$"), 1_000).otherwise(1)
    return F.coalesce(F.floor(number * unit).try_cast("bigint"), clean_count(c))


def first_url(col: Column | str) -> Column:
    """First http(s):// link in a line, up to the next white space; null when there is none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, "(https?://" + NON_WS_CLASS + "*)", 1), F.lit(""))


def page_key(col: Column | str) -> Column:
    """A URL without its query string and trailing slashes: the identity of a stored page."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.substring_index(c, "?", 1), "/+$", "")


def url_tail(col: Column | str) -> Column:
    """Last path segment of a URL once the query and trailing slashes are gone."""
    return F.substring_index(page_key(col), "/", -1)


def explore_note_id(col: Column | str) -> Column:
    """The 24-character lower-case hex note id after '/explore/', or null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, "/explore/([0-9a-f]{24})", 1), F.lit(""))


def profile_user_id(col: Column | str) -> Column:
    """The 24 characters of [a-z0-9] right after 'user/profile/', or null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, "user/profile/([a-z0-9]{24})", 1), F.lit(""))


def contains_any(col: Column, keywords: list[str]) -> Column:
    """Case-sensitive literal substring test against a list of keywords; false on null text."""
    if not keywords:
        return F.lit(False)
    words = F.array(*[F.lit(k) for k in keywords])
    return F.coalesce(F.exists(words, lambda k: F.contains(col, k)), F.lit(False))


# ---- the same rules as DuckDB SQL text, for reference queries in tests -----------------------

# The white-space set as a DuckDB expression (a concatenation of chr() calls).
WS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
# The white-space set as an RE2 character class for DuckDB's regular expressions.
WS_CLASS_SQL = WS_CLASS


def trim_sql(col: str) -> str:
    return f"trim({col}, {WS_SQL})"


def clean_count_sql(col: str) -> str:
    kept = f"regexp_replace({col}, '[^0-9.\\-]', '', 'g')"
    return f"coalesce(CASE WHEN regexp_full_match({kept}, '-?[0-9]+') THEN try_cast({kept} AS BIGINT) END, 0)"


def explore_note_id_sql(col: str) -> str:
    return f"nullif(regexp_extract({col}, '/explore/([0-9a-f]{{24}})', 1), '')"
