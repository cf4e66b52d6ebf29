"""Registers, changes and groups of owners, tender-offer outcomes and match accuracy on small made-up rows."""

import datetime as dt
from decimal import Decimal
from kaiji.operators import products, reports

DAY = dt.date(2025, 1, 1)
LATER = dt.date(2025, 6, 1)
NO_ALIASES = "line int, normalized_name string, correct_name string"


def _filers(spark):
    rows = [("株式会社アルファ", "E1", "10010"), ("ベータ株式会社", "E2", "20020"), ("ガンマ", "E3", None)]
    return spark.createDataFrame(rows, "filerName string, edinetCode string, secCode string")


def _holders(spark, rows):
    ddl = "docId string, seqNumber int, SubmissionDate date, FiscalPeriodEnd date, SecuritiesCode string, MajorShareholderName string, NumberOfSharesHeld decimal(20,0)"
    return spark.createDataFrame([(*r[:6], None if r[6] is None else Decimal(r[6])) for r in rows], ddl)


def test_tender_offers_are_followed_to_their_result(spark):
    def term(doc, offeror, end=None, low=None, opinion=None, tendered=None, target="10010"):
        return (doc, 1, offeror, target, None, None, end, low, None, tendered, opinion)

    terms = spark.createDataFrame(
        [
            term("A", "株式会社買手", DAY, 10), term("B", "買手㈱", LATER, 20), term("C", "買手", opinion="賛同"), term("D", "買手", tendered=15),
            term("E", "別の買手", tendered=1), term("F", None), term("G", "買手", target=None),
        ],
        "docId string, seqNumber int, offererName string, targetSecCode string, offerPrice decimal(20,2), offerPeriodStart date, "
        "offerPeriodEnd date, minSharesToBuy int, maxSharesToBuy int, tenderedShares int, opinion string",
    )
    listed = spark.createDataFrame([(d, 1, dt.date(2025, 1, n + 1)) for n, d in enumerate("BACDEFG")], "docId string, seqNumber int, listedOn date")
    found = {r.offerorKey: r for r in products.tender_offer_outcomes(terms, listed).collect()}
    assert set(found) == {"買手", "別の買手"}
    row = found["買手"]
    assert (row.offerPeriodEnd, row.minSharesToBuy, row.opinion, row.tenderedShares, row.minimumReached, row.filings) == (DAY, 10, "賛同", 15, True, 4)
    assert found["別の買手"].minimumReached is True and found["別の買手"].offerPeriodEnd is None


def test_accuracy_counts_each_disclosed_pair_once(spark):
    resolved = spark.createDataFrame([("a", "E1", "exact"), ("b", None, None)], "holderName string, matchedFilerCode string, matchMethod string")
    disclosed = spark.createDataFrame([("a", "E1"), ("a", "E2"), ("b", "E1")], "holderName string, holderCode string")
    found = {tuple(r) for r in reports.match_accuracy(resolved, disclosed).collect()}
    assert found == {("exact", 2, 1, 0.5), (None, 1, 0, None)}


def test_crossings_do_not_depend_on_the_order_of_arrival(spark, sf001, scratch):
    """The facts of the large-shareholding reports land in two parts that cut filings in two."""
    from kaiji.plans import jobs
    from kaiji.sources import tables as T

    facts = T.read_table(spark, sf001, T.FACTS)
    for name in (T.CATALOG, T.FORM_MASTER):
        T.read_table(spark, sf001, name).write.parquet(f"{scratch}/{name}.parquet")
    for part in (1, 0):
        facts.filter(f"ordinal % 2 = {part}").coalesce(1).write.mode("append").parquet(f"{scratch}/{T.FACTS}.parquet")
        now = sorted(map(repr, jobs.threshold_crossings(spark, scratch, f"{scratch}/state").collect()))
    assert now == sorted(map(repr, jobs.threshold_crossings(spark, sf001).collect())) and now
    assert now == sorted(map(repr, jobs.threshold_crossings(spark, scratch, f"{scratch}/state").collect()))


def test_circles_equal_mutual_reachability(spark):
    """Random links, sparse to dense, with loops, repeated links, a long circle and a chain between two circles."""
    import numpy as np

    from kaiji.operators.components import circles

    rng = np.random.default_rng(5)
    links, base = [], 0
    for degree in (0.6, 1.0, 1.5, 3.0):
        links += [(base + int(a), base + int(b)) for a, b in rng.integers(0, 25, (int(25 * degree), 2))]
        base += 25
    links += [(base + i, base + (i + 1) % 9) for i in range(9)] + [(base + 9, base + 10), (base + 10, base + 9)] + [(base + 3, base + 11), (base + 11, base + 9)]
    size = base + 12
    reach = np.zeros((size, size), bool)
    reach[tuple(zip(*links))] = True
    for between in range(size):
        reach |= reach[:, [between]] & reach[between]
    both = reach & reach.T & ~np.eye(size, dtype=bool)
    expected = {n: min(n, int(np.flatnonzero(both[n])[0])) for n in range(size) if both[n].any()}
    found = circles(spark.createDataFrame(links + links[:5], "a long, b long")).collect()
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected) > 20
    assert circles(spark.createDataFrame([(1, 2), (2, 3), (3, 3)], "a long, b long")).isEmpty()
    assert circles(spark.createDataFrame([], "a long, b long")).isEmpty()
