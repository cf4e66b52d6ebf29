"""The Spark name key equals a plain Python rendering of the same nine steps, on every name in the tables."""

import html
import os
import re
import unicodedata

from kaiji.functions.names import normalize_names
from kaiji.sources import tables as T


def _halfwidth_kana(s: str) -> str:
    out, i = [], 0
    while i < len(s):
        ch = s[i]
        if "｡" <= ch <= "ﾟ":
            nxt = s[i + 1] if i + 1 < len(s) else ""
            if nxt in ("ﾞ", "ﾟ"):
                composed = unicodedata.normalize("NFKC", ch + nxt)
                if len(composed) == 1:
                    out.append(composed)
                    i += 2
                    continue
            out.append({"ﾞ": "゛", "ﾟ": "゜"}.get(ch) or unicodedata.normalize("NFKC", ch))
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def python_key(name):
    if not isinstance(name, str):
        return ""
    s = name.strip()
    for mark in ("㈱", "（株）", "(株)"):
        s = s.replace(mark, "")
    s = html.unescape(s)
    s = s.replace("－", "-").replace("氣", "気").replace("條", "条").replace("ヱ", "エ")
    if any(w in s for w in ("持株会", "医療法人", "信託銀行")):
        return ""
    if "常任代理人" in s:
        after = s.split("常任代理人", 1)[1].lstrip()
        if after.startswith("："):
            after = after[1:]
        s = re.match(r"[^)）]*", after).group(0).strip()
    s = re.sub(r"\(.*?\)|（.*?）", "", s)
    s = s.replace("優先株式", "")
    s = re.sub(r"第.種", "", s)
    s = "".join(chr(ord(c) - 0xFEE0) if "！" <= c <= "～" else c for c in s)
    s = _halfwidth_kana(s)
    s = re.sub("株式会社|合同会社|有限会社|合資会社|合名会社", "", s)
    return re.sub(r"[・\s,.]", "", s).lower().strip()


def test_keys_equal_python_rendering(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    names = (
        T.read_table(spark, folder, T.MAJOR_HOLDERS).selectExpr("MajorShareholderName AS name")
        .union(T.read_table(spark, folder, T.STRATEGIC_HOLDINGS).selectExpr("NameOfSecurities AS name"))
        .union(T.read_table(spark, folder, T.CATALOG).selectExpr("filerName AS name"))
        .union(T.read_table(spark, folder, T.ALIASES).selectExpr("correct_name AS name"))
        .distinct()
    )
    got = {r["name"]: r["normalizedName"] for r in normalize_names(names, "name").collect()}
    assert len(got) > 100
    wrong = {n: (k, python_key(n)) for n, k in got.items() if k != python_key(n)}
    assert not wrong, list(wrong.items())[:10]
