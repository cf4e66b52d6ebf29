"""Catalog jobs without a SQL statement: amendment chains, listings, streams."""

import datetime as dt
import os

from kaiji.operators import catalog

CATALOG = "docID string, dateFile date, seqNumber int, submitDateTime timestamp, opeDateTime timestamp, parentDocID string"


def _brute_roots(parent):
    out = {}
    for d in parent:
        seen, cur, depth = {d}, d, 0
        while parent.get(cur) is not None:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                cur, depth = None, None
                break
            seen.add(cur)
        out[d] = (cur, depth)
    return out


def test_amendment_roots_equal_walking_every_chain(spark):
    day = dt.date(2025, 1, 1)
    # Chains A<-B<-C<-D, a cycle X<->Y with Z amending Y, a dangling parent and a self loop.
    rows = [
        ("A", day, 1, None, None, None),
        ("B", day, 2, None, None, "A"),
        ("C", day, 3, None, None, "B"),
        ("D", day, 4, None, None, "C"),
        ("X", day, 5, None, None, "Y"),
        ("Y", day, 6, None, None, "X"),
        ("Z", day, 7, None, None, "Y"),
        ("Q", day, 8, None, None, "NOT_LISTED"),
        ("S", day, 9, None, None, "S"),
    ] + [(f"L{i}", day, 10 + i, None, None, f"L{i - 1}" if i else "A") for i in range(40)]
    df = spark.createDataFrame(rows, CATALOG)
    parent = {r[0]: (r[5] if r[5] in {x[0] for x in rows} else None) for r in rows}
    got = {r["docID"]: (r["rootDocID"], r["depth"]) for r in catalog.amendment_roots(df).collect()}
    assert got == _brute_roots(parent)
    assert got["L39"] == ("A", 40)


def test_missing_dates_window(spark):
    df = spark.createDataFrame([("A", dt.date(2025, 12, 31), 1, None, None, None)], CATALOG)
    got = [r["missingDate"] for r in catalog.missing_dates(df, "2025-12-31").collect()]
    assert len(got) == 100 and dt.date(2025, 12, 31) not in got and min(got) == dt.date(2025, 9, 22)


def test_rewind_keeps_only_earlier_days(spark, sf001, scratch):
    from kaiji.plans import jobs
    from kaiji.sources import tables as T

    day = dt.date(2025, 6, 1)
    rewound = jobs.catalog_rewind(spark, sf001, day, scratch)
    original = T.read_table(spark, sf001, T.CATALOG)
    assert rewound.count() == original.filter(original.dateFile < day).count()
    assert rewound.filter(rewound.dateFile >= day).count() == 0


def test_amendment_roots_on_the_catalog_equal_walking_chains(spark, data_dir):
    import os

    from kaiji.plans import jobs
    from kaiji.sources import tables as T

    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, name)
        rows = T.read_table(spark, folder, T.CATALOG).select(
            "docID", "submitDateTime", "opeDateTime", "dateFile", "seqNumber", "parentDocID"
        ).collect()
        ids = {r["docID"] for r in rows}
        newest = {}
        for r in rows:
            rank = tuple((v is not None, v) for v in (r["submitDateTime"], r["opeDateTime"], r["dateFile"], r["seqNumber"]))
            if r["docID"] not in newest or rank > newest[r["docID"]][0]:
                newest[r["docID"]] = (rank, r["parentDocID"])
        parent = {d: (p if p in ids else None) for d, (_, p) in newest.items()}
        got = {r["docID"]: (r["rootDocID"], r["depth"]) for r in jobs.amendment_roots(spark, folder).collect()}
        assert got == _brute_roots(parent), name


def test_sample_export_round_trip(spark, sf001, scratch):
    from kaiji.plans import jobs

    sample = jobs.sample_dataset(spark, sf001)
    exported = jobs.sample_export(spark, sf001, out_root=scratch)
    as_text = sample.selectExpr(*[f"CAST({c} AS STRING) AS {c}" if c != "otherColumns" else "to_json(otherColumns) AS otherColumns"
                                  for c in sample.columns])

    def key(r):
        return tuple("" if v is None else v for v in r)

    assert sorted(map(tuple, exported.collect()), key=key) == sorted(map(tuple, as_text.collect()), key=key)
    assert os.path.isdir(os.path.join(scratch, "MajorShareholders_dataset_100docs"))
