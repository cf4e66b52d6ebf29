"""Fact lines as they stand, tables kept from run to run, and filings listed late."""

import subprocess
import sys

import pytest

from kaiji.operators import catalog
from kaiji.plans import jobs
from kaiji.sources import tables as T
from kaiji.sources.store import ProductStore

HEADER = "要素ID\t項目名\tコンテキストID\t相対年度\t値"


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_long_texts_are_read_in_a_fresh_process():
    code = (
        "import io, zipfile; from kaiji.sources import archives; b = io.BytesIO(); z = zipfile.ZipFile(b, 'w');"
        f"z.writestr('XBRL_TO_CSV/jpcrp_a.csv', {HEADER!r} + '\\na\\t\\tc\\t\\t' + 'x' * 140000 + '\\n'); z.close();"
        "print([len(r[-2]) for r in archives._sample_rows('D', b.getvalue())])"
    )
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, cwd=__file__.rpartition("/tests/")[0])
    assert done.stdout.split() == ["[140000]"]


def test_building_an_archive_job_runs_nothing_and_moves_payloads_once_at_most(spark, sf0001):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.sparkContext.setJobGroup("plan-only", "")
    unpacked = jobs.archive_unpack(spark, sf0001)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan-only")
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
    plan = unpacked._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" not in plan


def test_a_second_run_replaces_rows_by_key_and_writes_only_its_own(spark, scratch):
    store = ProductStore(spark, scratch)
    store.upsert("P", spark.createDataFrame([(1, None, "a"), (2, "x", "b")], "k int, j string, v string"), ["k", "j"])
    now = store.upsert("P", spark.createDataFrame([(1, None, "new"), (3, "x", "c")], "k int, j string, v string"), ["k", "j"])
    assert sorted(tuple(r) for r in now.select("k", "v").collect()) == [(1, "new"), (2, "b"), (3, "c")]
    assert spark.read.parquet(store._complete("P")[2].path).count() == 2
    with pytest.raises(ValueError):
        store.upsert("P", spark.createDataFrame([(9, "x", "a"), (9, "x", "b")], "k int, j string, v string"), ["k", "j"])
    assert store.read("P").count() == 3


def test_appending_the_same_listings_twice_changes_nothing(spark, sf0001, scratch):
    stored = T.read_table(spark, sf0001, T.CATALOG)
    once = jobs.catalog_append(spark, sf0001, scratch)
    key = ["dateFile", "seqNumber", "docID"]
    assert once.count() - stored.count() == once.select(*key).distinct().count() - stored.select(*key).distinct().count() > 0
    assert _rows(jobs.catalog_append(spark, sf0001, scratch)) == _rows(once)


def test_shareholders_are_linked_once(spark, sf0001, scratch):
    first = jobs.enrich_major_shareholders(spark, sf0001, scratch)
    table = ProductStore(spark, scratch).read(jobs.ENRICHED_HOLDERS)
    assert first.count() == jobs.pending_enrichment(spark, sf0001).count() > 0
    assert table.count() == first.count() + T.read_table(spark, sf0001, T.ENRICHED_HOLDERS).count()
    assert jobs.enrich_major_shareholders(spark, sf0001, scratch).isEmpty()


def test_holdings_are_resolved_once(spark, sf0001, scratch):
    first = jobs.enrich_specified_investments(spark, sf0001, scratch)
    again = jobs.enrich_specified_investments(spark, sf0001, scratch)
    assert _rows(first) == _rows(again)
    assert ProductStore(spark, scratch).versions(jobs.ENRICHED_INVESTMENTS) == [1]


def test_review_jobs_agree_with_the_enriched_rows(spark, sf001):
    """Summary, unmatched names and the sample, worked out again in plain Python."""
    rows = jobs.enrich_major_shareholders(spark, sf001).collect()
    matched = [r for r in rows if r.matchedFilerCode is not None]
    summary = jobs.match_summary(spark, sf001).first().asDict()
    assert sorted(v for v in summary.values() if isinstance(v, int))[-1] == len(rows)
    assert {len(matched), len(rows) - len(matched)} <= set(summary.values())
    sample = jobs.matched_sample(spark, sf001).collect()
    order = sorted(matched, key=lambda r: (r.docId, r.seqNumber, r.shareholderId))[:5]
    assert [(r.docId, r.seqNumber, r.shareholderId) for r in sample] == [(r.docId, r.seqNumber, r.shareholderId) for r in order]


@pytest.mark.parametrize("job, rows, code, date", [("officer_history", "officers", "SecuritiesCode", "SubmissionDate"), ("buyback_history", "buyback_status", "secCode", "dateFile")])
def test_histories_show_the_company_with_the_most_rows_newest_first(spark, sf001, job, rows, code, date):
    stored = getattr(jobs, rows)(spark, sf001).collect()
    history = getattr(jobs, job)(spark, sf001).collect()
    counts = {}
    for r in stored:
        if r[code] is not None:
            counts[r[code]] = counts.get(r[code], 0) + 1
    assert len({r[code] for r in history}) == 1 and len(history) == max(counts.values()) == counts[history[0][code]]
    dates = [r[date] for r in history if r[date] is not None]
    assert dates == sorted(dates, reverse=True)


def test_unmatched_names_and_repeated_forms(spark, sf0001):
    rows = jobs.enrich_major_shareholders(spark, sf0001).collect()
    counts = {}
    for r in rows:
        if r.matchedFilerCode is None and r.MajorShareholderName is not None:
            counts[r.MajorShareholderName] = counts.get(r.MajorShareholderName, 0) + 1
    top = [tuple(r) for r in jobs.top_unmatched_names(spark, sf0001, 5).collect()]
    assert [n for _, n in top] == sorted(counts.values(), reverse=True)[:5]
    assert all(counts[name] == n for name, n in top)
    forms = T.read_table(spark, sf0001, T.FORM_MASTER)
    with pytest.raises(Exception, match="form master key .* repeats"):
        catalog.load_form_master(forms.unionByName(forms.limit(1))).collect()
