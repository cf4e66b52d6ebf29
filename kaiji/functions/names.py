"""Company-name normalization: the match key used to link names to filers.

The key absorbs legal forms, character widths, old character forms, standing
proxies and decorations, so that spellings of one company compare equal.
All steps but one are native column expressions; decoding HTML character
references uses Python's ``html.unescape`` in an Arrow-batched UDF, and only
for the names that contain ``&``.
"""

from __future__ import annotations

import html
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kaiji.session import ship_by_value

ship_by_value(__name__)

# Marks of a joint-stock company written as one character or in brackets.
KABU_MARKS = ("㈱", "（株）", "(株)")
# Old or variant characters and their modern forms.
OLD_CHARS = {"－": "-", "氣": "気", "條": "条", "ヱ": "エ"}
# Names containing these are shareholding associations, medical corporations
# or trust banks (custodians); they are never linked to a filer.
EXCLUDED_WORDS = ("持株会", "医療法人", "信託銀行")
STANDING_PROXY = "常任代理人"
# Legal forms removed from the key.  The mutual company form (相互会社) stays.
LEGAL_FORMS = ("株式会社", "合同会社", "有限会社", "合資会社", "合名会社")


def _fullwidth_ascii_table() -> tuple[str, str]:
    """Full-width ASCII letters, digits and symbols (U+FF01..U+FF5E) to ASCII."""
    src = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
    dst = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F))
    return src, dst


def _halfwidth_kana_tables() -> tuple[list[tuple[str, str]], str, str]:
    """Half-width katakana (U+FF61..U+FF9F) to full width.

    Returns the two-character voiced and semi-voiced pairs that compose into
    one full-width letter, and the single-character translation.  Standalone
    sound marks become the spacing marks ゛ and ゜.
    """
    singles = [chr(c) for c in range(0xFF61, 0xFFA0)]
    marks = {"ﾞ": "゛", "ﾟ": "゜"}
    src, dst = [], []
    for ch in singles:
        full = marks.get(ch) or unicodedata.normalize("NFKC", ch)
        if len(full) == 1:
            src.append(ch)
            dst.append(full)
    pairs = []
    for base in singles:
        for mark in marks:
            composed = unicodedata.normalize("NFKC", base + mark)
            if len(composed) == 1:
                pairs.append((base + mark, composed))
    return pairs, "".join(src), "".join(dst)


_FW_SRC, _FW_DST = _fullwidth_ascii_table()
_KANA_PAIRS, _KANA_SRC, _KANA_DST = _halfwidth_kana_tables()


def _regex_alternation(words) -> str:
    return "|".join(words)


@F.pandas_udf(T.StringType())
def _unescape_html(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else html.unescape(s))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _before_unescape(c: Column) -> Column:
    """Step 1: a missing name is empty; strip; drop the joint-stock marks."""
    c = _strip(F.coalesce(c, F.lit("")))
    return F.regexp_replace(c, _regex_alternation(m.replace("(", r"\(").replace(")", r"\)") for m in KABU_MARKS), "")


def _after_unescape(c: Column) -> Column:
    """Steps 3 to 9 of the key, as one native expression."""
    c = F.translate(c, "".join(OLD_CHARS), "".join(OLD_CHARS.values()))
    excluded = c.rlike(_regex_alternation(EXCLUDED_WORDS))
    # Standing proxy: the holder is represented by the proxy named after the keyword.
    proxy = _strip(F.regexp_extract(c, r"(?U)" + STANDING_PROXY + r"\s*：?([^)）]*)", 1))
    c = F.when(c.contains(STANDING_PROXY), proxy).otherwise(c)
    # Bracketed remarks (shortest, same-width pairs), preferred-share tags, share classes.
    c = F.regexp_replace(c, r"(?d)\(.*?\)|（.*?）", "")
    c = F.regexp_replace(c, "優先株式", "")
    c = F.regexp_replace(c, r"(?d)第.種", "")
    # Widths: full-width ASCII to half width, half-width katakana to full width.
    c = F.translate(c, _FW_SRC, _FW_DST)
    for pair, composed in _KANA_PAIRS:
        c = F.replace(c, F.lit(pair), F.lit(composed))
    c = F.translate(c, _KANA_SRC, _KANA_DST)
    c = F.regexp_replace(c, _regex_alternation(LEGAL_FORMS), "")
    c = F.lower(F.regexp_replace(c, r"(?U)[・\s,.]", ""))
    return F.when(excluded, F.lit("")).otherwise(_strip(c))


def normalize_names(names: DataFrame, name_col: str, out_col: str = "normalizedName") -> DataFrame:
    """Add ``out_col``, the match key of ``name_col``, to every row of ``names``.

    Call it on distinct names: the key depends on the name alone.  Names
    without ``&`` never cross into Python.
    """
    tmp = "__kaiji_pre"
    pre = names.withColumn(tmp, _before_unescape(F.col(name_col)))
    with_amp = pre.filter(F.col(tmp).contains("&")).withColumn(tmp, _unescape_html(F.col(tmp)))
    without_amp = pre.filter(~F.col(tmp).contains("&"))
    both = with_amp.unionByName(without_amp)
    return both.withColumn(out_col, _after_unescape(F.col(tmp))).drop(tmp)
