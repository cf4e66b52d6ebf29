"""Column-level cleaning of raw XBRL fact values.

Each rule exists twice: as a helper returning a native Spark ``Column`` (for
custom products and interactive use) and as a builder returning the same rule
as SQL expression text (``*_sql``), which the extractors use to build each
aggregate in one call.  Either way cleaning stays inside whole-stage code
generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder tokens that filings print instead of leaving a cell empty.
DASHES = ("－",)
DASHES_AND_HYPHEN = ("－", "-")
DASHES_HYPHEN_NA = ("－", "-", "#N/A")

# An ASCII number after commas are removed: optional sign, digits, optional fraction.
_ASCII_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_SLASH_DATE = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (including the ideographic space)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def null_placeholders(c: Column | str, tokens: Iterable[str] = DASHES) -> Column:
    """Null a value whose stripped form is one of ``tokens``; other values stay unstripped."""
    c = _col(c)
    return F.when(strip(c).isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def clean_number(c: Column | str, dtype: str = "decimal(20,0)") -> Column:
    """Drop ASCII commas and convert an ASCII numeral to ``dtype``.

    Rounds half up; anything else (dashes, full-width digits, text, overflow) is null.
    """
    s = F.regexp_replace(_col(c), ",", "")
    if dtype in ("bigint", "int"):
        # Round half up through a decimal first; integer casts would truncate.
        return F.when(s.rlike(_ASCII_NUMBER), s.try_cast("decimal(38,0)").try_cast(dtype))
    return F.when(s.rlike(_ASCII_NUMBER), s.try_cast(dtype))


def clean_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` or ``yyyy/M/d`` text to a date; anything else (or an impossible day) is null."""
    c = _col(c)
    return (
        F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(_SLASH_DATE), F.try_to_date(c, "yyyy/M/d"))
    )


def security_code(c: Column | str) -> Column:
    """First run of five digits in the value; the value unchanged when there is none."""
    c = _col(c)
    return F.coalesce(F.nullif(F.regexp_extract(c, r"(?U)(\d{5})", 1), F.lit("")), c)


def extract_int(c: Column | str, pattern: str) -> Column:
    """Group 1 of ``pattern`` as an int, or null when the pattern does not match."""
    return F.nullif(F.regexp_extract(_col(c), pattern, 1), F.lit("")).try_cast("int")


def extract_text(c: Column | str, pattern: str) -> Column:
    """Group 1 of ``pattern``, or null when the pattern does not match."""
    return F.nullif(F.regexp_extract(_col(c), pattern, 1), F.lit(""))


def first_value(cond: Column, value: str = "value", order: str = "ordinal") -> Column:
    """Value of the earliest row (by ``order``) satisfying ``cond`` -- even when that value is null."""
    return F.min_by(F.col(value), F.when(cond, F.col(order)))


def first_non_null(cond: Column, value: str = "value", order: str = "ordinal") -> Column:
    """Value of the earliest row satisfying ``cond`` whose value is not null."""
    return F.min_by(F.col(value), F.when(cond & F.col(value).isNotNull(), F.col(order)))


def first_position(cond: Column, order: str = "ordinal") -> Column:
    """Position of the earliest row satisfying ``cond``."""
    return F.min(F.when(cond, F.col(order)))


# ---------------------------------------------------------------------------
# The same rules as SQL expression text.  An extractor builds each of its
# aggregates as one expression, which Spark parses in a single call instead
# of one JVM round trip per function.
# ---------------------------------------------------------------------------


def lit_sql(text: str) -> str:
    """``text`` as a Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, {lit_sql(r'(?U)^\s+|\s+$')}, '')"


def null_placeholders_sql(x: str, tokens: Iterable[str] = DASHES) -> str:
    listed = ", ".join(lit_sql(t) for t in tokens)
    return f"(CASE WHEN {strip_sql(x)} IN ({listed}) THEN NULL ELSE {x} END)"


def clean_number_sql(x: str, dtype: str = "decimal(20,0)") -> str:
    s = f"replace({x}, ',', '')"
    cast = f"try_cast({s} AS {dtype})"
    if dtype in ("bigint", "int"):
        cast = f"try_cast(try_cast({s} AS decimal(38,0)) AS {dtype})"
    return f"(CASE WHEN {s} RLIKE {lit_sql(_ASCII_NUMBER)} THEN {cast} END)"


def clean_date_sql(x: str) -> str:
    return (
        f"(CASE WHEN {x} RLIKE {lit_sql(_ISO_DATE)} THEN try_to_date({x}, 'yyyy-MM-dd')"
        f" WHEN {x} RLIKE {lit_sql(_SLASH_DATE)} THEN try_to_date({x}, 'yyyy/M/d') END)"
    )


def security_code_sql(x: str) -> str:
    return f"coalesce(nullif(regexp_extract({x}, {lit_sql(r'(?U)(\d{5})')}, 1), ''), {x})"


def first_value_sql(cond: str) -> str:
    """Value of the earliest row meeting SQL condition ``cond``, even when null."""
    return f"min_by(value, CASE WHEN {cond} THEN ordinal END)"


def first_non_null_sql(cond: str) -> str:
    return f"min_by(value, CASE WHEN ({cond}) AND value IS NOT NULL THEN ordinal END)"


def first_position_sql(cond: str) -> str:
    return f"min(CASE WHEN {cond} THEN ordinal END)"


def element_is(name: str) -> str:
    """SQL condition: the fact's element is ``name``."""
    return f"element = {lit_sql(name)}"


def sql(text: str, alias: str) -> Column:
    """One SQL expression as an aliased column."""
    return F.expr(text).alias(alias)
