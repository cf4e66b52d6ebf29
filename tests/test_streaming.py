"""Checkpointed incremental jobs: re-runs and restarts leave the same rows."""

import os

from kaiji.plans import jobs
from kaiji.sources import tables as T


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_incremental_extraction_over_two_landings(spark, sf001, scratch):

    warehouse = os.path.join(scratch, "warehouse")
    for name in (T.CATALOG, T.FORM_MASTER):
        T.read_table(spark, sf001, name).write.parquet(T.table_path(warehouse, name))
    landed = T.read_table(spark, sf001, T.ARCHIVES)
    ids = sorted(r["docId"] for r in landed.select("docId").collect())
    half = ids[len(ids) // 2]
    landing = T.table_path(warehouse, T.ARCHIVES)
    landed.filter(landed.docId < half).write.mode("append").parquet(landing)
    state = os.path.join(scratch, "state")
    partial = _rows(jobs.incremental_extraction(spark, warehouse, state))
    landed.filter(landed.docId >= half).write.mode("append").parquet(landing)
    full = _rows(jobs.incremental_extraction(spark, warehouse, state))
    assert len(partial) < len(full)
    assert full == _rows(jobs.incremental_extraction(spark, sf001, os.path.join(scratch, "one-shot")))
