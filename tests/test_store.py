"""The versioned product store."""

from kaiji.sources import store as store_module
from kaiji.sources.store import ProductStore

SCHEMA = "k int, v string"


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_upsert_replaces_by_key(spark, scratch):
    store = ProductStore(spark, scratch)
    store.upsert("T", spark.createDataFrame([(1, "old"), (2, "old")], SCHEMA), ["k"])
    now = store.upsert("T", spark.createDataFrame([(2, "new"), (3, "new")], SCHEMA), ["k"])
    assert _rows(now) == [(1, "old"), (2, "new"), (3, "new")] and now.columns == ["k", "v"]


def test_reading_merges_a_bounded_number_of_versions(spark, scratch, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    store = ProductStore(spark, scratch)
    for run in range(8):
        now = store.upsert("T", spark.createDataFrame([(0, str(run)), (run + 1, str(run))], SCHEMA), ["k"])
        assert _rows(now) == [(0, str(run))] + [(n + 1, str(n)) for n in range(run + 1)]
        assert now._jdf.queryExecution().analyzed().toString().count("Relation") <= 2 * 3
    assert any(not v.added for v in store._complete("T").values())


def test_upsert_twice_equals_once(spark, scratch):
    store = ProductStore(spark, scratch)
    batch = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    once = _rows(store.upsert("T", batch, ["k"]))
    twice = _rows(store.upsert("T", batch, ["k"]))
    assert once == twice == [(1, "a"), (2, "b")]
    assert store.versions("T") == [1, 2]


def test_pinned_version_is_written_once(spark, scratch):
    store = ProductStore(spark, scratch)
    store.upsert("T", spark.createDataFrame([(1, "a")], SCHEMA), ["k"], version=1)
    again = store.upsert("T", spark.createDataFrame([(1, "changed")], SCHEMA), ["k"], version=1)
    assert _rows(again) == [(1, "a")]


def test_append_adds_rows_and_empty_batch_is_noop(spark, scratch):
    store = ProductStore(spark, scratch)
    store.replace("C", spark.createDataFrame([(1, "a")], SCHEMA))
    assert _rows(store.append("C", spark.createDataFrame([(2, "b")], SCHEMA))) == [(1, "a"), (2, "b")]
    assert _rows(store.append("C", spark.createDataFrame([], SCHEMA))) == [(1, "a"), (2, "b")]
    assert store.versions("C") == [1, 2]
