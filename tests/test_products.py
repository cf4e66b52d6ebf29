"""Hand-written extraction cases, on facts built in the test."""

# All filings, company names and values below are made up for the test.

import datetime as dt
from decimal import Decimal

import pytest

from kaiji.operators import products

FACTS = "docId string, ordinal bigint, element string, context string, relativeYear string, value string"


def _facts(spark, rows):
    return spark.createDataFrame(rows, FACTS)


def _keys(spark, doc="D1"):
    return spark.createDataFrame([(doc, 1)], "docId string, seqNumber int")


def _cover(spark, facts, doc="D1"):
    return products.with_cover(_keys(spark, doc), facts)


SMALLEST = [
    ("D1", 0, "jpcrp_cor:FilingDateCoverPage", "FilingDateInstant", None, "2025-06-20"),
    ("D1", 1, "jpdei_cor:CurrentPeriodEndDateDEI", "FilingDateInstant", None, "2025-03-31"),
    ("D1", 2, "jpdei_cor:SecurityCodeDEI", "FilingDateInstant", None, "10010"),
    ("D1", 3, "jpcrp_cor:NameMajorShareholders", "CurrentYearInstant_No1MajorShareholdersMember", None, "㈱若葉商事"),
    ("D1", 4, "jpcrp_cor:ShareholdingRatio", "CurrentYearInstant_No1MajorShareholdersMember", None, "0.1234"),
    ("D1", 5, "jpcrp_cor:NumberOfSharesHeld", "CurrentYearInstant_No1MajorShareholdersMember", None, "1,200,000"),
    ("D1", 6, "jpcrp_cor:NameMajorShareholders", "CurrentYearInstant_No2MajorShareholdersMember", None, "－"),
]


def test_smallest_annual_report(spark):
    facts = _facts(spark, SMALLEST)
    cov = _cover(spark, facts)
    holders = [tuple(r) for r in products.major_shareholders(facts, cov).collect()]
    assert holders == [
        ("D1", 1, dt.date(2025, 6, 20), dt.date(2025, 3, 31), "10010", 1, "㈱若葉商事", Decimal("0.12340"), Decimal("1200000"))
    ]
    comp = products.shareholder_composition(facts, cov).collect()
    assert len(comp) == 8
    assert all(r["NumberOfShareholders"] is None and r["NumberOfSharesHeldUnits"] is None for r in comp)
    assert {r["Category"]: r["PercentageOfShareholdings"] for r in comp}["Total"] == Decimal("1.00000")
    assert sum(r["PercentageOfShareholdings"] is not None for r in comp) == 1
    assert products.officers(facts, cov).count() == 0
    assert products.specified_investments(facts, cov).count() == 0
    assert products.voting_rights(facts, cov).count() == 0


def test_ascii_hyphen_name_is_kept_and_earliest_named_context_wins(spark):
    facts = _facts(spark, [
        ("D1", 0, "jpcrp_cor:NameMajorShareholders", "A_No1MajorShareholdersMember", None, "-"),
        ("D1", 1, "jpcrp_cor:NameMajorShareholders", "B_No2MajorShareholdersMember", None, "second"),
        ("D1", 2, "jpcrp_cor:NameMajorShareholders", "C_No2MajorShareholdersMember", None, "third"),
        ("D1", 3, "jpcrp_cor:NameMajorShareholders", "D_No3MajorShareholdersMember", None, None),
    ])
    got = {r["shareholderId"]: r["MajorShareholderName"] for r in products.major_shareholders(facts, _cover(spark, facts)).collect()}
    assert got == {1: "-", 2: "second"}


def test_officer_first_value_and_proposal_flag(spark):
    i = "InformationAboutDirectorsAndCorporateAuditors"
    ctx = "FilingDateInstant_jpcrp_cor:Director1Member"
    facts = _facts(spark, [
        ("D1", 0, f"jpcrp_cor:Name{i}", ctx, None, "若葉 太郎"),
        ("D1", 1, f"jpcrp_cor:Name{i}Proposal", ctx, None, "別名"),
        ("D1", 2, f"jpcrp_cor:TermOfOffice{i}", ctx, None, None),
        ("D1", 3, f"jpcrp_cor:TermOfOffice{i}", ctx, None, "5"),
        ("D1", 4, f"jpcrp_cor:DateOfBirth{i}", ctx, None, "1970/1/2"),
        ("D1", 5, f"jpcrp_cor:Title{i}", "NoMember", None, "ignored"),
    ])
    got = products.officers(facts, _cover(spark, facts)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["officerId"], r["Name"], r["TermOfOffice"], r["DateOfBirth"], r["IsNewAppointment"]) == (
        "jpcrp_cor:Director1Member", "若葉 太郎", "5", dt.date(1970, 1, 2), True
    )


def test_specified_investment_rules(spark):
    facts = _facts(spark, [
        ("D1", 0, "jpcrp_cor:FilerNameInJapaneseCoverPage", "FilingDateInstant", None, "青空工業"),
        ("D1", 1, "jpcrp_cor:ShareholdingsTextBlock", "X", None, "当社（最大保有会社）である若葉商事については以下"),
        ("D1", 2, "jpcrp_cor:NameOfSecuritiesSpecifiedInvestment", "C_Row1", "当期末", "甲"),
        ("D1", 3, "jpcrp_cor:NumberOfSharesHeldSpecifiedInvestment", "C_Row1", "前期末", "1,000"),
        ("D1", 4, "jpcrp_cor:NameOfSecuritiesLargestHoldingCompanySpecifiedInvestment", "C_Row1", "当期末", "乙"),
        ("D1", 5, "jpcrp_cor:NameOfSecuritiesSecondLargestHoldingCompanySpecifiedInvestment", "C_Row2", "当期末", "丙"),
        ("D1", 6, "jpcrp_cor:NameOfSecuritiesSpecifiedInvestment", "C_Row3", "前期末", "prior only"),
    ])
    got = {(r["HoldingEntity"], r["rowId"]): r for r in products.specified_investments(facts, _cover(spark, facts)).collect()}
    assert set(got) == {("ReportingCompany", 1), ("LargestHoldingCompany", 1), ("SecondLargestHoldingCompany", 2)}
    assert got[("ReportingCompany", 1)]["HoldingEntityName"] == "青空工業"
    assert got[("ReportingCompany", 1)]["NumberOfSharesHeldPriorYear"] == Decimal("1000")
    assert got[("LargestHoldingCompany", 1)]["HoldingEntityName"] == "若葉商事"
    assert got[("SecondLargestHoldingCompany", 2)]["HoldingEntityName"] is None


@pytest.mark.parametrize("dash", ["－", " - "])
def test_a_dash_is_no_name_of_a_holding_entity(spark, dash):
    facts = _facts(spark, [
        ("D1", 0, "jpcrp_cor:FilerNameInJapaneseCoverPage", "FilingDateInstant", None, dash),
        ("D1", 1, "jpcrp_cor:FilerNameInJapaneseCoverPage", "FilingDateInstant", None, "青空工業"),
        ("D1", 2, "jpcrp_cor:ShareholdingsTextBlock", "X", None, dash),
        ("D1", 3, "jpcrp_cor:NameOfSecuritiesSpecifiedInvestment", "C_Row1", "当期末", "甲"),
        ("D1", 4, "jpcrp_cor:NameOfSecuritiesLargestHoldingCompanySpecifiedInvestment", "C_Row1", "当期末", "乙"),
    ])
    got = products.specified_investments(facts, _cover(spark, facts)).collect()
    assert [r["HoldingEntityName"] for r in got] == [None, None]


def test_voting_rights_unknown_context_gives_null_row(spark):
    facts = _facts(spark, [("D1", 0, "jpcrp_cor:NumberOfSharesIssuedSharesVotingRights", "Other", None, "5")])
    got = products.voting_rights(facts, _cover(spark, facts)).collect()
    assert len(got) == 1 and all(got[0][c] is None for c in got[0].asDict() if c.startswith("Number") or c.startswith("Total"))


def test_buyback_reit_prefix_and_placeholders(spark):
    facts = _facts(spark, [
        ("D1", 0, "jpsps-sbr_cor:FilingDateCoverPage", "X", None, "2025/06/20"),
        ("D1", 1, "jpcrp-sbr_cor:AcquisitionsByResolutionOfBoardOfDirectorsMeetingTextBlock", "X", None, "crp text"),
        ("D1", 2, "jpsps-sbr_cor:AcquisitionsOfTreasurySharesTextBlock", "X", None, "#N/A"),
        ("D1", 3, "jpsps-sbr_cor:HoldingOfTreasurySharesTextBlock", "X", None, " text "),
    ])
    keys = spark.createDataFrame([("D1", 1, "sps"), ("D2", 1, "crp")], "docId string, seqNumber int, ordinanceCodeShort string")
    got = {r["docId"]: r for r in products.buyback_status(facts, keys).collect()}
    assert got["D1"]["dateFile"] == dt.date(2025, 6, 20)
    assert got["D1"]["acquisitionStatus"] is None and got["D1"]["holdingStatus"] == " text "
    assert all(v is None for k, v in got["D2"].asDict().items() if k not in ("docId", "seqNumber"))


def test_large_holding_members_merge_and_first_valid_context(spark):
    lvh = "jplvh_cor:"
    facts = _facts(spark, [
        ("D1", 0, lvh + "NameCoverPage", "FilingDateInstant", None, "提出者"),
        ("D1", 1, lvh + "Name", "FilingDateInstant_FilerLargeVolumeHolder1Member", None, "－"),
        ("D1", 2, lvh + "Name", "FilingDateInstant_JointHolder1Member", None, "共同"),
        ("D1", 3, lvh + "HoldingRatioOfShareCertificatesEtc", "FilingDateInstant_JointHolder2Member", None, "0.05"),
        ("D1", 4, lvh + "ActOfMakingImportantProposalEtcNA", "FilingDateInstant_JointHolder2Member", None, "該当なし"),
    ])
    keys = spark.createDataFrame([("D1", 1)], "docId string, seqNumber int")
    got = {r["member"]: r for r in products.large_holdings(facts, keys).collect()}
    assert set(got) == {1, 2}
    assert got[1]["holderName"] == "共同" and got[1]["submitterName"] == "提出者"
    assert got[2]["holdingRatio"] == Decimal("0.05000") and got[2]["importantProposal"] == "該当なし"


@pytest.mark.parametrize("name", ["major_shareholders", "shareholder_composition", "officers",
                                  "specified_investments", "voting_rights"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    from kaiji.plans import jobs
    from kaiji.sources import tables as T

    facts = T.read_table(spark, sf001, T.FACTS)
    shuffled = facts.repartition(13).sortWithinPartitions("value")
    _, cov = jobs._annual(spark, sf001)
    _, cov2 = jobs._annual(spark, sf001, shuffled)
    extractor = getattr(products, name)
    a = sorted(map(tuple, extractor(facts, cov).collect()), key=repr)
    b = sorted(map(tuple, extractor(shuffled, cov2).collect()), key=repr)
    assert a == b and a


def test_extractor_plans_stay_in_the_jvm(spark, sf001):
    """No Python evaluation node in any extractor's physical plan."""
    from kaiji.plans import jobs
    from kaiji.sources import tables as T

    facts = T.read_table(spark, sf001, T.FACTS)
    _, cov = jobs._annual(spark, sf001)
    keys = jobs.document_keys(spark, sf001, "BuybackStatusReport")
    plans = [
        products.major_shareholders(facts, cov),
        products.shareholder_composition(facts, cov),
        products.officers(facts, cov),
        products.specified_investments(facts, cov),
        products.voting_rights(facts, cov),
        products.buyback_status(facts, keys),
        products.large_holdings(facts, keys.select("docId", "seqNumber")),
        products.tender_offer(facts, keys),
        cov,
    ]
    for df in plans:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF")), plan


def test_tender_offer_terms_for_both_ordinances(spark):
    facts = _facts(spark, [
        ("T1", 0, "jpcrp_cor:FilerNameInJapaneseCoverPage", "X", None, "買付者"),
        ("T1", 1, "jptoo_cor:NameOfTargetCompany", "X", None, "対象会社"),
        ("T1", 2, "jptoo_cor:PurchasePrice", "X", None, "1,234.5"),
        ("T1", 3, "jptoo_cor:FilingDateCoverPage", "X", None, "2025-01-02"),
        ("T2", 0, "jpcrp_cor:FilerNameInJapaneseCoverPage", "X", None, "自社"),
        ("T2", 1, "jpdei_cor:SecurityCodeDEI", "X", None, "10010"),
        ("T2", 2, "jptoi_cor:PurchasePrice", "X", None, "－"),
    ])
    keys = spark.createDataFrame([("T1", 1, "too"), ("T2", 1, "toi")], "docId string, seqNumber int, ordinanceCodeShort string")
    got = {r["docId"]: r for r in products.tender_offer(facts, keys).collect()}
    assert (got["T1"]["offererName"], got["T1"]["targetName"], got["T1"]["targetSecCode"]) == ("買付者", "対象会社", None)
    assert got["T1"]["offerPrice"] == Decimal("1234.50") and got["T1"]["dateFile"] == dt.date(2025, 1, 2)
    assert (got["T2"]["targetName"], got["T2"]["targetSecCode"], got["T2"]["offerPrice"]) == ("自社", "10010", None)


def test_large_holding_first_fact_per_context_then_next_context(spark):
    lvh = "jplvh_cor:"
    facts = _facts(spark, [
        ("D1", 0, lvh + "TotalNumberOfStocksEtcHeld", "FilingDateInstant_FilerLargeVolumeHolder1Member", None, "－"),
        ("D1", 1, lvh + "TotalNumberOfStocksEtcHeld", "FilingDateInstant_FilerLargeVolumeHolder1Member", None, "7"),
        ("D1", 2, lvh + "TotalNumberOfStocksEtcHeld", "FilingDateInstant_JointHolder1Member", None, "9"),
    ])
    keys = spark.createDataFrame([("D1", 1)], "docId string, seqNumber int")
    got = products.large_holdings(facts, keys).collect()
    assert [(r["member"], r["totalSharesHeld"]) for r in got] == [(1, Decimal("9"))]
