"""Column expressions that clean scraped racing text.

Every function takes and returns a ``Column`` built from Spark's own functions, so
the work stays inside whole-stage code generation. The rules follow how the
stored pages were written: measures are text, placings mix numbers with
non-runner codes, and margins mix fractions with abbreviations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction part.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A number that may also carry an exponent, as card odds sometimes do.
FLOAT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ALL_DIGITS = r"^[0-9]+$"
SIGNED_INTEGER = r"^[+-]?[0-9]+$"
# Unicode-aware white space at either end of a text.
EDGE_SPACE = r"(?U)^\s+|\s+$"
# One trailing parenthesised group, such as a horse code, with the blanks around it.
TRAILING_GROUP = r"(?U)\s*\([^)]*\)\s*$"
# Every parenthesised group (shortest match) with the blanks before it.
ANY_GROUP = r"(?U)\s*\(.*?\)"
# An apprentice claim at the end of a jockey name, such as "(-5)".
CLAIM_SUFFIX = r"(?U)\s*\(-([0-9]+)\)$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space, Unicode included, from both ends; NULL stays NULL."""
    return F.regexp_replace(col(c), EDGE_SPACE, "")


def plain_number(c: Column | str) -> Column:
    """The trimmed text read as a plain decimal number, else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def float_number(c: Column | str) -> Column:
    """The trimmed text read as a number (exponent allowed), else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(FLOAT_NUMBER), s.try_cast("double"))


def digits_int(c: Column | str) -> Column:
    """The trimmed text as an integer when it is all digits, else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(ALL_DIGITS), s.try_cast("int"))


def integer_value(c: Column | str) -> Column:
    """The trimmed text as an integer when it is one (sign allowed), else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(SIGNED_INTEGER), s.try_cast("int"))


def horse_key(c: Column | str) -> Column:
    """Top-3 style name: trimmed, one trailing ``(CODE)`` removed, upper-cased."""
    return F.upper(F.regexp_replace(strip_ws(c), TRAILING_GROUP, ""))


def winplace_name(c: Column | str) -> Column:
    """Win/place style name: every ``(...)`` removed, trimmed, case kept; NULL is ''."""
    return F.coalesce(strip_ws(F.regexp_replace(col(c), ANY_GROUP, "")), F.lit(""))


def horse_code(c: Column | str) -> Column:
    """Text inside the last trailing ``(...)`` of a horse name, else NULL."""
    s = strip_ws(c)
    return F.nullif(F.regexp_extract(s, r"(?U)\(([^()]*)\)\s*$", 1), F.lit(""))


def horse_name_without_code(c: Column | str) -> Column:
    """Horse name with one trailing ``(...)`` removed and trimmed, case kept."""
    return strip_ws(F.regexp_replace(strip_ws(c), TRAILING_GROUP, ""))


def pla_num(c: Column | str = "pla") -> Column:
    """Numeric placing: a plain number, else NULL (dead heats and codes are NULL)."""
    return plain_number(c)


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _fraction(c: Column) -> Column:
    """``a/b`` as a number; anything malformed gives 0."""
    parts = F.split(c, "/")
    num = plain_number(F.get(parts, 0))
    den = plain_number(F.get(parts, 1))
    ok = (F.size(parts) == 2) & num.isNotNull() & den.isNotNull() & (den != 0)
    return F.when(ok, num / den).otherwise(F.lit(0.0))


def lbw_num(c: Column | str = "lbw") -> Column:
    """Lengths behind the winner as a number.

    NULL stays NULL; '' and '-' are 0. With a '-', the text before the first one
    is the whole part (0 if not a number) and the rest is a fraction added to it,
    or, without '/', the rest alone as a number. Without a '-', the text is read
    as a fraction (malformed gives 0) or a number. Abbreviations such as 'SH'
    give NULL.
    """
    s = strip_ws(c)
    dash = F.instr(s, "-")
    left = F.substring_index(s, "-", 1)
    rest = F.substring(s, dash + 1, 1 << 30)
    whole = F.coalesce(plain_number(left), F.lit(0.0))
    with_dash = F.when(F.instr(rest, "/") > 0, whole + _fraction(strip_ws(rest))).otherwise(plain_number(rest))
    without_dash = F.when(F.instr(s, "/") > 0, _fraction(s)).otherwise(plain_number(s))
    return (
        F.when(s.isNull(), F.lit(None).cast("double"))
        .when((s == "") | (s == "-"), F.lit(0.0))
        .when(dash > 0, with_dash)
        .otherwise(without_dash)
    )


def running_tokens(c: Column | str = "running_position") -> Column:
    """Running positions split on commas and white space, empty tokens dropped."""
    return F.filter(F.split(col(c), r"(?U)[,\s]+"), lambda x: x != "")


def running_call(c: Column | str, i: int) -> Column:
    """The i-th (0-based) running-position token as an integer, else NULL."""
    tok = F.get(running_tokens(c), i)
    return F.when(tok.rlike(ALL_DIGITS), tok.try_cast("int"))


def event_time(date: Column | str = "race_date", race_no: Column | str = "race_no") -> Column:
    """Race date plus race number seconds; a NULL number counts as 0."""
    return F.timestamp_add("SECOND", F.coalesce(col(race_no), F.lit(0)), col(date).cast("timestamp_ntz"))


def race_key(date: Column | str = "race_date", course: Column | str = "course",
             race_no: Column | str = "race_no") -> Column:
    """``yyyy-MM-dd#course#race_no``, NULL when any part is NULL."""
    return F.concat(F.date_format(col(date), "yyyy-MM-dd"), F.lit("#"), col(course), F.lit("#"),
                    col(race_no).cast("string"))


def season(date: Column | str = "race_date") -> Column:
    """Racing season, 1 September to 31 August, named by its starting year."""
    d = col(date)
    return (F.year(d) - F.when(F.month(d) < 9, 1).otherwise(0)).cast("int")


def jockey_without_claim(c: Column | str = "jockey") -> Column:
    """Jockey name with a trailing ``(-N)`` claim removed and trimmed."""
    return strip_ws(F.regexp_replace(col(c), CLAIM_SUFFIX, ""))


def claim_pounds(c: Column | str = "jockey") -> Column:
    """The claim N of a trailing ``(-N)``, else NULL."""
    x = col(c)
    return F.when(x.rlike(CLAIM_SUFFIX), F.regexp_extract(x, CLAIM_SUFFIX, 1).try_cast("int"))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional days between two timestamps."""
    return F.timestamp_diff("MICROSECOND", col(earlier), col(later)) / F.lit(86_400_000_000.0)
