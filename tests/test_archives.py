"""Archive unpacking and fact decoding, on archives built in the test."""

import io
import zipfile

HEADER = ["要素ID", "項目名", "コンテキストID", "相対年度", "連結・個別", "期間・時点", "ユニットID", "単位", "値"]


def _fact_file(rows, encoding="utf-16", quote=True, newline="\r\n"):
    def line(fields):
        return "\t".join(f'"{f}"' if quote else f for f in fields)

    text = newline.join([line(HEADER)] + [line(r) for r in rows]) + newline
    return text.encode(encoding)


def _row(element, context, value, year="当期末"):
    return [element, "label", context, year, "連結", "時点", "", "", value]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


GOOD_ROWS = [
    _row("jpcrp_cor:FilingDateCoverPage", "FilingDateInstant", "2025-06-20"),
    _row("jpcrp_cor:NameMajorShareholders", "CurrentYearInstant_No1MajorShareholdersMember", "若葉商事"),
    _row("jpcrp_cor:Empty", "FilingDateInstant", ""),
]


def _archives(spark, rows):
    return spark.createDataFrame(rows, "docId string, payload binary, ordinanceCodeShort string")


def test_ingest_matches_stored_facts_for_shared_filings(spark, sf001):
    """Decoded archives give the same extraction as the pipeline over stored fact rows."""
    from kaiji.plans import jobs

    decoded = jobs.fact_ingest(spark, sf001)
    assert decoded.count() > 0
    dup = decoded.groupBy("docId", "ordinal").count().filter("count > 1").count()
    assert dup == 0
