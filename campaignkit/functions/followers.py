"""Free-text follower counts turned into numbers in units of 10,000 (万, "wan").

Two readers exist. ``with_follower_wan`` is the careful one used by the audit and the payout
sheet: it returns the value together with warning codes for a person to review.
``simple_wan`` is the older, quieter converter that only looks for a number before 万.
Both are built from Spark's own functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit.functions.text import WS_CLASS, ascii_digits, utrim

# Warning codes in the order the rules apply, with the review message each one stands for.
ISSUE_MESSAGES = {
    "null_value": "无法识别：空值",
    "empty": "无法识别：空字符串",
    "bad_letter": "无法识别：含非w字母({raw})",
    "long_digits": "原始连续数字过长(>=9位)，请确认是否应为“个数”",
    "no_number": "无法识别：无有效数字({raw})",
    "small_integer": "无单位且为小整数(<100)，默认按“万”，请确认",
    "very_large": "数值极大（>10万），请确认",
}

_UNIT = "[wW万]"
_DIGIT = r"\p{Nd}"


def with_follower_wan(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add ``out`` = ``struct<wan: double, issues: array<string>>`` read from the text in ``raw``.

    Rules, in order: null -> null_value; blank after trimming -> empty; ASCII spaces are
    removed; an ASCII letter other than w/W -> bad_letter; ``digits,digits[unit]`` reads the
    comma as a decimal point, other commas are dropped; the unit is w, W or 万 anywhere;
    without a unit a run of 9+ digits adds long_digits; the first ``digits[.digits]`` is the
    number (none -> no_number); with a unit or a '.', it is already in wan, else 100 or more
    is divided by 10,000 and less is kept with small_integer; above 10 adds very_large;
    round half-up to 4 places.

    The steps are separate projections so each regular expression runs once per row.
    """
    t, s, n, v = f"_{out}_trim", f"_{out}_text", f"_{out}_num", f"_{out}_value"
    staged = df.withColumn(t, utrim(F.col(raw)))
    # Literal replacements and substring tests where no pattern is needed; regular
    # expressions only for the digit rules.
    spaceless = F.replace(F.col(t), F.lit(" "), F.lit(""))
    decimal_comma = spaceless.rlike(f"^{_DIGIT}+,{_DIGIT}+{_UNIT}?$")
    staged = staged.withColumn(
        s,
        F.when(spaceless.rlike("[A-VX-Za-vx-z]"), F.lit(None).cast("string"))
        .when(decimal_comma, F.replace(spaceless, F.lit(","), F.lit(".")))
        .otherwise(F.replace(spaceless, F.lit(","), F.lit(""))),
    ).withColumn(n, F.regexp_extract(F.col(s), f"({_DIGIT}+(?:\\.{_DIGIT}+)?)", 1))
    ascii_number = F.when(F.col(n).rlike(r"^[0-9.]*$"), F.col(n)).otherwise(ascii_digits(F.col(n)))
    staged = staged.withColumn(v, ascii_number.try_cast("double"))
    text, number, trimmed, value = F.col(s), F.col(n), F.col(t), F.col(v)
    has_unit = F.contains(text, F.lit("w")) | F.contains(text, F.lit("W")) | F.contains(text, F.lit("万"))
    long_digits = (~has_unit) & trimmed.rlike(f"{_DIGIT}{{9,}}")
    already_wan = has_unit | F.contains(text, F.lit("."))
    small = (~already_wan) & (value < 100)
    wan = F.when(already_wan | small, value).otherwise(value / 10000.0)
    terminal = (
        F.when(F.col(raw).isNull(), F.lit("null_value"))
        .when(trimmed == "", F.lit("empty"))
        .when(text.isNull(), F.lit("bad_letter"))
        .when(number == "", F.lit("no_number"))
    )
    soft = F.array_compact(
        F.array(
            F.when(long_digits, F.lit("long_digits")),
            F.when(small, F.lit("small_integer")),
            F.when(wan > 10, F.lit("very_large")),
        )
    )
    result = F.struct(
        F.when(terminal.isNull(), F.round(wan, 4)).alias("wan"),
        F.when(terminal.isNotNull(), F.array(terminal)).otherwise(soft).alias("issues"),
    )
    return staged.withColumn(out, result).drop(t, s, n, v)


def issue_text(issues: Column, raw: Column) -> Column:
    """The review messages for a list of codes, joined by '; ' as the audit sheet shows them."""
    mapping = F.create_map(*[x for k, v in ISSUE_MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    raw_text = F.coalesce(utrim(raw), F.lit(""))
    msgs = F.transform(
        issues, lambda code: F.replace(F.element_at(mapping, code), F.lit("{raw}"), raw_text)
    )
    return F.coalesce(F.array_join(msgs, "; "), F.lit(""))


def simple_wan(raw: Column | str) -> Column:
    """The simpler converter: the number before 万, else the cleaned number scaled when large.

    Null or blank gives 0.0. ``digits[.digits]`` followed by optional white space and 万 wins;
    otherwise keep ASCII digits, '.' and '-', read a decimal number (else 0.0) and divide by
    10,000 when it is at least 10,000. The letters w and W are not units here.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    t = utrim(c)
    before_unit = F.regexp_extract(t, f"([0-9]+(?:\\.[0-9]+)?){WS_CLASS}*万", 1)
    cleaned = F.regexp_replace(t, r"[^0-9.\-]", "")
    numeric = F.when(
        cleaned.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"), cleaned.try_cast("double")
    )
    scaled = F.when(numeric >= 10000, numeric / 10000.0).otherwise(numeric)
    value = F.when(before_unit != "", before_unit.try_cast("double")).otherwise(scaled)
    return F.coalesce(F.when((t.isNotNull()) & (t != ""), value), F.lit(0.0))


def follower_sql(raw: str, p: str) -> str:
    """DuckDB select-list items computing ``{p}wan`` and ``{p}issues`` from ``raw`` (same rules)."""
    from campaignkit.functions.text import WS_SQL, _DIGITS_FROM, _DIGITS_TO

    d = "\\p{Nd}"
    return f"""
    trim({raw}, {WS_SQL}) AS {p}t,
    replace({p}t, ' ', '') AS {p}s,
    CASE WHEN regexp_matches({p}s, '[A-VX-Za-vx-z]') THEN NULL
         WHEN regexp_full_match({p}s, '{d}+,{d}+[wW万]?') THEN replace({p}s, ',', '.')
         ELSE replace({p}s, ',', '') END AS {p}x,
    regexp_extract({p}x, '({d}+(?:\\.{d}+)?)', 1) AS {p}n,
    regexp_matches({p}x, '[wW万]') AS {p}unit,
    try_cast(translate({p}n, '{_DIGITS_FROM}', '{_DIGITS_TO}') AS DOUBLE) AS {p}v,
    ({p}unit OR contains({p}x, '.')) AS {p}already,
    (NOT {p}already AND {p}v < 100) AS {p}small,
    CASE WHEN {p}already OR {p}small THEN {p}v ELSE {p}v / 10000.0 END AS {p}w,
    CASE WHEN {raw} IS NULL THEN 'null_value' WHEN {p}t = '' THEN 'empty'
         WHEN {p}x IS NULL THEN 'bad_letter' WHEN {p}n = '' THEN 'no_number' END AS {p}term,
    CASE WHEN {p}term IS NULL THEN round({p}w, 4) END AS {p}wan,
    CASE WHEN {p}term IS NOT NULL THEN [{p}term]
         ELSE list_filter([
            CASE WHEN NOT {p}unit AND regexp_matches({p}t, '{d}{{9,}}') THEN 'long_digits' END,
            CASE WHEN {p}small THEN 'small_integer' END,
            CASE WHEN {p}w > 10 THEN 'very_large' END], lambda x: x IS NOT NULL) END AS {p}issues"""


def simple_wan_sql(raw: str) -> str:
    """DuckDB expression for the simpler converter."""
    from campaignkit.functions.text import WS_CLASS_SQL, WS_SQL

    t = f"trim({raw}, {WS_SQL})"
    unit = f"regexp_extract({t}, '([0-9]+(?:\\.[0-9]+)?){WS_CLASS_SQL}*万', 1)"
    cleaned = f"regexp_replace({t}, '[^0-9.\\-]', '', 'g')"
    numeric = f"CASE WHEN regexp_full_match({cleaned}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN try_cast({cleaned} AS DOUBLE) END"
    scaled = f"CASE WHEN {numeric} >= 10000 THEN {numeric} / 10000.0 ELSE {numeric} END"
    return (
        f"coalesce(CASE WHEN {t} IS NOT NULL AND {t} <> '' THEN "
        f"(CASE WHEN {unit} <> '' THEN try_cast({unit} AS DOUBLE) ELSE {scaled} END) END, 0.0)"
    )
