"""Extraction of typed data products from XBRL facts.

Facts are entity-attribute-value rows ``(docId, ordinal, element, context,
relativeYear, value)``; ``ordinal`` is the row's position in its filing's fact
file, and "the first fact" always means the lowest ordinal.  Repeating groups
(holders, officers, holdings) have no rows of their own: their identity is
encoded in the context string.  So every extractor has one shape: filter the
facts to the elements it needs (pushed into the Parquet scan), derive an
entity key from the context, pivot with conditional first-value aggregates,
cast, then attach the filing's keys and cover attributes.

Aggregating per ``(docId, entity)`` before joining to the catalog spreads even
a filing with thousands of holders over many tasks, and the map-side partial
aggregation shrinks the facts before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kaiji import schemas
from kaiji.functions.columns import (
    DASHES,
    DASHES_AND_HYPHEN,
    DASHES_HYPHEN_NA,
    clean_date_sql,
    clean_number_sql,
    element_is,
    extract_int,
    extract_text,
    first_non_null_sql,
    first_position_sql,
    first_value_sql,
    lit_sql,
    null_placeholders_sql,
    security_code_sql,
    sql,
)
from kaiji.functions.names import normalize_names

CRP = "jpcrp_cor:"
DEI = "jpdei_cor:"
LVH = "jplvh_cor:"

# Cover elements shared by the annual-report products.
FILING_DATE = CRP + "FilingDateCoverPage"
PERIOD_END = DEI + "CurrentPeriodEndDateDEI"
SECURITY_CODE = DEI + "SecurityCodeDEI"


# The facts every annual-report product needs for its cover columns.
COVER = "Cover"


def _elements(names) -> str:
    """SQL condition: the fact's element is one of ``names``."""
    return f"element IN ({', '.join(map(lit_sql, names))})"


def reads(product: str) -> Column:
    """Which facts the extractor of ``product`` reads."""
    return F.expr(READS[product])


# ---------------------------------------------------------------------------
# Filing selection shared by all extractors
# ---------------------------------------------------------------------------


def filings_with_facts(keys: DataFrame, facts: DataFrame) -> DataFrame:
    """Keep the filings of ``keys`` that have at least one fact row.

    Distinct ids are taken before the join, so only one row per filing and
    scan task crosses the shuffle.
    """
    present = facts.select("docId").distinct()
    return keys.join(present, "docId", "left_semi")


def cover(facts: DataFrame) -> DataFrame:
    """Submission date, period end and securities code of each filing that has any of them.

    First facts in any context; a dash stays a value here and then fails as a date.
    """
    return facts.filter(reads(COVER)).groupBy("docId").agg(
        sql(clean_date_sql(first_value_sql(element_is(FILING_DATE))), "SubmissionDate"),
        sql(clean_date_sql(first_value_sql(element_is(PERIOD_END))), "FiscalPeriodEnd"),
        sql(security_code_sql(first_value_sql(element_is(SECURITY_CODE))), "SecuritiesCode"),
    )


def with_cover(keys: DataFrame, facts: DataFrame) -> DataFrame:
    """``keys`` (docId, seqNumber) of filings with facts, plus their cover columns (null when absent)."""
    return keys.join(cover(facts), "docId", "left").select(
        "docId", "seqNumber", "SubmissionDate", "FiscalPeriodEnd", "SecuritiesCode"
    )


# ---------------------------------------------------------------------------
# Major shareholders
# ---------------------------------------------------------------------------

NAME_MAJOR = CRP + "NameMajorShareholders"
RATIO_MAJOR = CRP + "ShareholdingRatio"
SHARES_MAJOR = CRP + "NumberOfSharesHeld"


def major_shareholders(facts: DataFrame, filing_cover: DataFrame) -> DataFrame:
    """Ranked major shareholders of each filing in ``filing_cover``.

    One candidate per context ``No<n>MajorShareholdersMember``; a candidate
    needs a name (a dash is no name); when two contexts give one number, the
    one whose name fact comes first wins.
    """
    cands = facts.filter(reads("MajorShareholders")).withColumn("shareholderId", extract_int("context", r"No(\d+)MajorShareholdersMember"))
    per_context = (
        cands.filter(F.col("shareholderId").isNotNull())
        .groupBy("docId", "context", "shareholderId")
        .agg(
            sql(null_placeholders_sql(first_value_sql(element_is(NAME_MAJOR)), DASHES), "name"),
            sql(first_position_sql(element_is(NAME_MAJOR)), "nameAt"),
            sql(null_placeholders_sql(first_value_sql(element_is(RATIO_MAJOR)), DASHES), "ratio"),
            sql(null_placeholders_sql(first_value_sql(element_is(SHARES_MAJOR)), DASHES), "shares"),
        )
        .filter(F.col("name").isNotNull())
    )
    holders = per_context.groupBy("docId", "shareholderId").agg(
        sql("min_by(struct(name, ratio, shares), nameAt)", "h")
    ).select(
        "docId",
        "shareholderId",
        F.col("h.name").alias("MajorShareholderName"),
        sql(clean_number_sql("h.ratio", "decimal(8,5)"), "VotingRightsRatio"),
        sql(clean_number_sql("h.shares", "decimal(20,0)"), "NumberOfSharesHeld"),
    )
    out = filing_cover.join(holders, "docId", "inner")
    return schemas.conform(out, schemas.MAJOR_SHAREHOLDERS)


# ---------------------------------------------------------------------------
# Shareholder composition
# ---------------------------------------------------------------------------

CATEGORIES = (
    "NationalAndLocalGovernments",
    "FinancialInstitutions",
    "FinancialServiceProviders",
    "OtherCorporations",
    "ForeignInvestorsOtherThanIndividuals",
    "ForeignIndividualInvestors",
    "IndividualsAndOthers",
    "Total",
)
# Percentage elements whose category part is spelled differently.
PERCENTAGE_SPELLING = {
    "ForeignInvestorsOtherThanIndividuals": "ForeignersOtherThanIndividuals",
    "ForeignIndividualInvestors": "ForeignIndividuals",
}


def _composition_elements(category: str) -> tuple[str, str | None, str]:
    holders = CRP + "NumberOfShareholders" + category
    pct = None if category == "Total" else CRP + "PercentageOfShareholdings" + PERCENTAGE_SPELLING.get(category, category)
    units = CRP + "NumberOfSharesHeldNumberOfUnits" + category
    return holders, pct, units


def shareholder_composition(facts: DataFrame, filing_cover: DataFrame) -> DataFrame:
    """Holder count, holding percentage and share units for 8 investor categories; always 8 rows per filing.

    The total's percentage is not read from the filing: it is 1 by definition.
    """
    aggs = []
    for i, cat in enumerate(CATEGORIES):
        holders, pct, units = _composition_elements(cat)
        aggs.append(sql(null_placeholders_sql(first_value_sql(element_is(holders)), DASHES_AND_HYPHEN), f"h{i}"))
        if pct:
            aggs.append(sql(null_placeholders_sql(first_value_sql(element_is(pct)), DASHES_AND_HYPHEN), f"p{i}"))
        aggs.append(sql(null_placeholders_sql(first_value_sql(element_is(units)), DASHES_AND_HYPHEN), f"u{i}"))
    per_filing = facts.filter(reads("ShareholderComposition")).groupBy("docId").agg(*aggs)
    rows = []
    for i, cat in enumerate(CATEGORIES):
        pct = "CAST(1 AS decimal(8,5))" if cat == "Total" else clean_number_sql(f"p{i}", "decimal(8,5)")
        rows.append(
            f"struct({lit_sql(cat)} AS Category, {clean_number_sql(f'h{i}', 'bigint')} AS NumberOfShareholders, "
            f"{pct} AS PercentageOfShareholdings, {clean_number_sql(f'u{i}', 'decimal(20,0)')} AS NumberOfSharesHeldUnits)"
        )
    out = filing_cover.join(per_filing, "docId", "left").select(
        "docId", "seqNumber", "SubmissionDate", "FiscalPeriodEnd", "SecuritiesCode",
        F.expr(f"inline(array({', '.join(rows)}))"),
    )
    return schemas.conform(out, schemas.SHAREHOLDER_COMPOSITION)


# ---------------------------------------------------------------------------
# Officers
# ---------------------------------------------------------------------------

DIRECTORS = "InformationAboutDirectorsAndCorporateAuditors"
REMUNERATION = "RemunerationEtcPaidByGroupToEachDirectorOrOtherOfficer"
# Element substring -> officer attribute, tried in this order.
OFFICER_RULES = (
    ("Name" + DIRECTORS, "Name"),
    ("DateOfBirth" + DIRECTORS, "DateOfBirth"),
    ("OfficialTitleOrPosition" + DIRECTORS, "Title"),
    ("CareerSummary" + DIRECTORS + "TextBlock", "CareerSummary"),
    ("NumberOfSharesHeldOrdinaryShares" + DIRECTORS, "NumberOfSharesHeld"),
    ("TermOfOffice" + DIRECTORS, "TermOfOffice"),
    ("TotalAmountOfRemunerationEtcPaidByGroup" + REMUNERATION, "TotalRemuneration"),
)


def _first_rule(subject: Column, rules) -> Column:
    expr = None
    for needle, label in rules:
        cond = subject.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def officers(facts: DataFrame, filing_cover: DataFrame) -> DataFrame:
    """Directors and auditors, one row per officer member context, with a new-appointment flag.

    A ``Proposal`` element marks a candidate proposed for appointment; dashes stay.
    """
    kept = (
        facts.filter(reads("Officer"))
        .withColumn("officerId", extract_text("context", r"(jpcrp.*Member)"))
        .filter(F.col("officerId").isNotNull())
        .withColumn("label", _first_rule(F.replace(F.col("element"), F.lit("Proposal"), F.lit("")), OFFICER_RULES))
        .filter(F.col("label").isNotNull())
    )
    labels = [label for _, label in OFFICER_RULES]
    aggs = [sql(first_non_null_sql(f"label = {lit_sql(label)}"), label) for label in labels]
    aggs.append(sql("bool_or(element LIKE '%Proposal%')", "IsNewAppointment"))
    per_officer = kept.groupBy("docId", "officerId").agg(*aggs)
    per_officer = per_officer.filter(F.expr(f"coalesce({', '.join(labels)}) IS NOT NULL"))
    typed = per_officer.select(
        "docId",
        "officerId",
        "Name",
        "IsNewAppointment",
        sql(clean_date_sql("DateOfBirth"), "DateOfBirth"),
        "Title",
        sql(clean_number_sql("NumberOfSharesHeld"), "NumberOfSharesHeld"),
        sql(clean_number_sql("TotalRemuneration"), "TotalRemuneration"),
        "TermOfOffice",
        "CareerSummary",
    )
    return schemas.conform(filing_cover.join(typed, "docId", "inner"), schemas.OFFICERS)


# ---------------------------------------------------------------------------
# Specified (strategic) investments
# ---------------------------------------------------------------------------

SPECIFIED = "SpecifiedInvestment"
ENTITY_RULES = (
    ("SecondLargestHoldingCompany", "SecondLargestHoldingCompany"),
    ("LargestHoldingCompany", "LargestHoldingCompany"),
)
ITEM_RULES = (
    ("NameOfSecurities", "NameOfSecurities"),
    ("NumberOfSharesHeld", "NumberOfSharesHeld"),
    ("BookValue", "BookValue"),
    ("PurposeOfShareholding", "HoldingPurpose"),
    ("WhetherIssuerOfAforementionedSharesHoldsReportingCompanysShares", "CrossShareholdingStatus"),
)
CURRENT_END = "当期末"
PRIOR_END = "前期末"
FILER_NAME = CRP + "FilerNameInJapaneseCoverPage"
SHAREHOLDINGS_TEXT = CRP + "ShareholdingsTextBlock"
LARGEST_HOLDER_PATTERN = r"(?d)（最大保有会社）である(.+?)については"
_SPECIFIED_ITEMS = f"contains(element, {lit_sql(SPECIFIED)}) AND relativeYear IN ({lit_sql(CURRENT_END)}, {lit_sql(PRIOR_END)})"
_HOLDER_NAMES = _elements((FILER_NAME, SHAREHOLDINGS_TEXT))


def specified_investments(facts: DataFrame, filing_cover: DataFrame) -> DataFrame:
    """Strategic shareholdings per holding entity and row, current and prior year side by side.

    Rows without a current-period security name are dropped.  The holding
    entity's name is the filer's own name for the reporting company, the
    name mined from the shareholdings text for the largest holding company,
    and null for the second largest.  A dash is no name.
    """
    items = (
        facts.filter(_SPECIFIED_ITEMS)
        .withColumn("rowId", extract_int("context", r"_Row(\d+)"))
        .filter(F.col("rowId").isNotNull())
        .withColumn("HoldingEntity", F.coalesce(_first_rule(F.col("element"), ENTITY_RULES), F.lit("ReportingCompany")))
        .withColumn("item", _first_rule(F.col("element"), ITEM_RULES))
        .filter(F.col("item").isNotNull())
    )
    cur = f"relativeYear = {lit_sql(CURRENT_END)}"
    pri = f"relativeYear = {lit_sql(PRIOR_END)}"

    def cell(period: str, item: str, alias: str):
        return sql(first_non_null_sql(f"{period} AND item = {lit_sql(item)}"), alias)

    per_row = items.groupBy("docId", "HoldingEntity", "rowId").agg(
        cell(cur, "NameOfSecurities", "NameOfSecurities"),
        cell(cur, "NumberOfSharesHeld", "sharesCur"),
        cell(cur, "BookValue", "bookCur"),
        cell(pri, "NumberOfSharesHeld", "sharesPri"),
        cell(pri, "BookValue", "bookPri"),
        cell(cur, "HoldingPurpose", "HoldingPurpose"),
        cell(cur, "CrossShareholdingStatus", "CrossShareholdingStatus"),
    ).filter(F.col("NameOfSecurities").isNotNull())

    names = (
        facts.filter(_HOLDER_NAMES)
        .groupBy("docId")
        .agg(sql(null_placeholders_sql(first_value_sql(element_is(FILER_NAME)), DASHES_AND_HYPHEN), "filerName"),
             sql(null_placeholders_sql(first_value_sql(element_is(SHAREHOLDINGS_TEXT)), DASHES_AND_HYPHEN), "text"))
        .select("docId", "filerName", extract_text("text", LARGEST_HOLDER_PATTERN).alias("largestName"))
    )
    entity = F.col("HoldingEntity")
    typed = per_row.join(names, "docId", "left").select(
        "docId",
        "HoldingEntity",
        F.when(entity == "LargestHoldingCompany", F.col("largestName"))
        .when(entity == "SecondLargestHoldingCompany", F.lit(None).cast("string"))
        .otherwise(F.col("filerName"))
        .alias("HoldingEntityName"),
        "rowId",
        "NameOfSecurities",
        sql(clean_number_sql("sharesCur"), "NumberOfSharesHeldCurrentYear"),
        sql(clean_number_sql("bookCur"), "BookValueCurrentYear"),
        sql(clean_number_sql("sharesPri"), "NumberOfSharesHeldPriorYear"),
        sql(clean_number_sql("bookPri"), "BookValuePriorYear"),
        "HoldingPurpose",
        "CrossShareholdingStatus",
    )
    return schemas.conform(filing_cover.join(typed, "docId", "inner"), schemas.SPECIFIED_INVESTMENTS)


# ---------------------------------------------------------------------------
# Voting rights
# ---------------------------------------------------------------------------

VOTING_ELEMENT = CRP + "NumberOfSharesIssuedSharesVotingRights"
# Exact context -> voting class column.
VOTING_CONTEXTS = (
    ("CurrentYearInstant", "TotalNumberOfIssuedShares"),
    ("CurrentYearInstant_OrdinarySharesSharesWithFullVotingRightsOtherMember", "NumberOfOtherSharesWithFullVotingRights"),
    (
        "CurrentYearInstant_OrdinarySharesTreasurySharesSharesWithFullVotingRightsTreasurySharesEtcMember",
        "NumberOfTreasurySharesWithFullVotingRights",
    ),
    ("CurrentYearInstant_OrdinarySharesSharesLessThanOneUnitMember", "NumberOfSharesLessThanOneUnit"),
)


def voting_rights(facts: DataFrame, filing_cover: DataFrame) -> DataFrame:
    """Issued shares split into four voting classes; a row only for filings that report the element."""
    per_filing = facts.filter(reads("VotingRights")).groupBy("docId").agg(
        *[sql(clean_number_sql(first_value_sql(f"context = {lit_sql(ctx)}")), col) for ctx, col in VOTING_CONTEXTS]
    )
    return schemas.conform(filing_cover.join(per_filing, "docId", "inner"), schemas.VOTING_RIGHTS)


# ---------------------------------------------------------------------------
# Treasury-share buyback status
# ---------------------------------------------------------------------------

ORDINANCE_DEI = DEI + "CabinetOfficeOrdinanceDEI"
DOCUMENT_TYPE_DEI = DEI + "DocumentTypeDEI"
# Acquisition text element per taxonomy prefix (company and REIT forms).
ACQUISITION_TEXT = {
    "crp": "AcquisitionsByResolutionOfBoardOfDirectorsMeetingTextBlock",
    "sps": "AcquisitionsOfTreasurySharesTextBlock",
}
DISPOSAL_TEXT = "DisposalsOfTreasurySharesTextBlock"
HOLDING_TEXT = "HoldingOfTreasurySharesTextBlock"


def _sbr(prefix: str, name: str) -> str:
    return f"jp{prefix}-sbr_cor:{name}"


# Column -> element per taxonomy prefix, and the elements both forms share.
BUYBACK_FIELDS = {
    "dateFile": {p: _sbr(p, "FilingDateCoverPage") for p in ACQUISITION_TEXT},
    "acquisitionStatus": {p: _sbr(p, e) for p, e in ACQUISITION_TEXT.items()},
    "disposalStatus": {p: _sbr(p, DISPOSAL_TEXT) for p in ACQUISITION_TEXT},
    "holdingStatus": {p: _sbr(p, HOLDING_TEXT) for p in ACQUISITION_TEXT},
}
BUYBACK_SHARED = {"secCode": SECURITY_CODE, "ordinanceCode": ORDINANCE_DEI, "formCode": DOCUMENT_TYPE_DEI}


def buyback_status(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Acquisition, disposal and holding texts of each buyback report; exactly one row per filing.

    ``keys`` holds ``(docId, seqNumber, ordinanceCodeShort)``; the prefix picks
    the company (``crp``) or REIT (``sps``) element names.  Ordinance and form
    codes are read from the facts, not from the catalog.
    """
    aggs = [sql(null_placeholders_sql(first_value_sql(element_is(e)), DASHES_HYPHEN_NA), k) for k, e in BUYBACK_SHARED.items()]
    for name, per in BUYBACK_FIELDS.items():
        for prefix, element in per.items():
            aggs.append(sql(null_placeholders_sql(first_value_sql(element_is(element)), DASHES_HYPHEN_NA), f"{name}_{prefix}"))
    per_filing = facts.filter(reads("BuybackStatusReport")).groupBy("docId").agg(*aggs)

    def pick(name: str) -> str:
        whens = " ".join(f"WHEN {lit_sql(p)} THEN {name}_{p}" for p in ACQUISITION_TEXT)
        return f"(CASE ordinanceCodeShort {whens} END)"

    out = keys.join(per_filing, "docId", "left").select(
        "docId",
        "seqNumber",
        sql(clean_date_sql(pick("dateFile")), "dateFile"),
        sql(security_code_sql("secCode"), "secCode"),
        "ordinanceCode",
        "formCode",
        sql(pick("acquisitionStatus"), "acquisitionStatus"),
        sql(pick("disposalStatus"), "disposalStatus"),
        sql(pick("holdingStatus"), "holdingStatus"),
    )
    return schemas.conform(out, schemas.BUYBACK_STATUS)


# ---------------------------------------------------------------------------
# Large shareholding reports
# ---------------------------------------------------------------------------

# Filing-level attributes: first fact in any context, taken as found.
SUBMITTER_FIELDS = (
    ("submitterName", LVH + "NameCoverPage"),
    ("submitterCode", DEI + "EDINETCodeDEI"),
    ("dateFile", LVH + "FilingDateCoverPage"),
    ("obligationDate", LVH + "DateWhenFilingRequirementAroseCoverPage"),
    ("isAmendment", DEI + "AmendmentFlagDEI"),
    ("submissionCount", DEI + "NumberOfSubmissionDEI"),
    ("issuerSecurityCode", LVH + "SecurityCodeOfIssuer"),
    ("issuerName", LVH + "NameOfIssuer"),
)
# Holder-level attributes: per holder, the first usable value over its contexts.
HOLDER_FIELDS = (
    ("holderCode", LVH + "EDINETCodeDEI"),
    ("holderName", LVH + "Name"),
    ("holdingPurpose", LVH + "PurposeOfHolding"),
    ("hasImportantProposal", LVH + "ActOfMakingImportantProposalEtc"),
    ("noImportantProposal", LVH + "ActOfMakingImportantProposalEtcNA"),
    ("baseDate", LVH + "BaseDate"),
    ("totalOutstandingShares", LVH + "TotalNumberOfOutstandingStocksEtc"),
    ("totalSharesHeld", LVH + "TotalNumberOfStocksEtcHeld"),
    ("holdingRatio", LVH + "HoldingRatioOfShareCertificatesEtc"),
    ("previousHoldingRatio", LVH + "HoldingRatioOfShareCertificatesEtcPerLastReport"),
    ("ownFunds", LVH + "AmountOfOwnFund"),
    ("totalBorrowings", LVH + "TotalAmountOfBorrowings"),
    ("otherFunds", LVH + "TotalAmountFromOtherSources"),
    ("totalAcquisitionFunds", LVH + "TotalAmountOfFundingForAcquisition"),
)
MEMBER_PATTERN = r"(?:FilerLargeVolumeHolder|JointHolder)(\d+)Member"
_OF_A_HOLDER = "contains(context, 'Holder')"
_OF_THE_SUBMITTER = _elements(e for _, e in SUBMITTER_FIELDS)


def large_holdings(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per holder number of each large-shareholding report in ``keys`` (docId, seqNumber).

    A filer holder and a joint holder with the same number are one member.
    For each holder attribute, the holder's contexts are visited in order of
    first appearance in the file; in each, the first fact of the element is
    taken, and the first such value that is not null or a dash wins.
    """
    holder_elements = [e for _, e in HOLDER_FIELDS]
    # Context order is the first position of the context among all of its facts.
    ctx = (
        facts.filter(_OF_A_HOLDER)
        .withColumn("member", extract_int("context", MEMBER_PATTERN))
        .filter(F.col("member").isNotNull())
        .groupBy("docId", "member", "context")
        .agg(
            sql("min(ordinal)", "ctxAt"),
            *[sql(first_value_sql(element_is(e)), f"v{i}") for i, e in enumerate(holder_elements)],
        )
    )
    per_member = ctx.groupBy("docId", "member").agg(
        *[
            sql(f"min_by(v{i}, CASE WHEN {null_placeholders_sql(f'v{i}', DASHES_AND_HYPHEN)} IS NOT NULL THEN ctxAt END)", name)
            for i, (name, _) in enumerate(HOLDER_FIELDS)
        ]
    )
    filing = facts.filter(_OF_THE_SUBMITTER).groupBy("docId").agg(
        *[sql(first_value_sql(element_is(e)), name) for name, e in SUBMITTER_FIELDS]
    )
    decimals = ("totalOutstandingShares", "totalSharesHeld", "ownFunds", "totalBorrowings", "otherFunds",
                "totalAcquisitionFunds")
    out = keys.join(per_member, "docId", "inner").join(filing, "docId", "left").select(
        "docId",
        "seqNumber",
        "member",
        "submitterName",
        "submitterCode",
        sql(clean_date_sql("dateFile"), "dateFile"),
        sql(clean_date_sql("obligationDate"), "obligationDate"),
        sql("try_cast(lower(isAmendment) AS boolean)", "isAmendment"),
        sql(clean_number_sql("submissionCount", "int"), "submissionCount"),
        "issuerSecurityCode",
        "issuerName",
        "holderCode",
        "holderName",
        "holdingPurpose",
        sql("coalesce(hasImportantProposal, noImportantProposal)", "importantProposal"),
        sql(clean_date_sql("baseDate"), "baseDate"),
        *[sql(clean_number_sql(c), c) for c in decimals[:2]],
        sql(clean_number_sql("holdingRatio", "decimal(8,5)"), "holdingRatio"),
        sql(clean_number_sql("previousHoldingRatio", "decimal(8,5)"), "previousHoldingRatio"),
        *[sql(clean_number_sql(c), c) for c in decimals[2:]],
    )
    return schemas.conform(out, schemas.LARGE_HOLDINGS)


# ---------------------------------------------------------------------------
# Tender offers
# ---------------------------------------------------------------------------

# Tender-offer attribute -> element name without the taxonomy prefix.
TENDER_FIELDS = (
    ("dateFile", "FilingDateCoverPage"),
    ("offeror", "NameOfOfferor"),
    ("targetName", "NameOfTargetCompany"),
    ("targetCode", "SecurityCodeOfTargetCompany"),
    ("offerPrice", "PurchasePrice"),
    ("offerPeriodStart", "TenderOfferPeriodStartDate"),
    ("offerPeriodEnd", "TenderOfferPeriodEndDate"),
    ("minSharesToBuy", "MinimumNumberOfSharesToBePurchased"),
    ("maxSharesToBuy", "MaximumNumberOfSharesToBePurchased"),
    ("tenderedShares", "NumberOfSharesTendered"),
    ("opinion", "OpinionOnTenderOffer"),
    ("reasonForOpinion", "ReasonForOpinionTextBlock"),
)
TENDER_PREFIXES = ("too", "toi")


def tender_offer(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Tender-offer terms of each tender-offer filing in ``keys`` (docId, seqNumber, ordinanceCodeShort).

    Where a filing does not name the offeror, it is the filer (its Japanese
    cover name).  In an issuer's own tender offer (``toi``) the target is the
    filer itself, so its name and code stand in for missing ones.  The price is
    that of the shares, not of share options.  Terms the filing does not carry
    stay null.
    """

    def first(element: str, name: str) -> Column:
        wanted = f"{element_is(element)} AND NOT contains(context, 'ShareOptions')"
        return sql(null_placeholders_sql(first_value_sql(wanted), DASHES_AND_HYPHEN), name)

    aggs = [first(FILER_NAME, "filerName"), first(SECURITY_CODE, "filerCode")]
    aggs += [first(f"jp{p}_cor:{e}", f"{name}_{p}") for p in TENDER_PREFIXES for name, e in TENDER_FIELDS]
    per_filing = facts.filter(reads("TenderOffer")).groupBy("docId").agg(*aggs)
    own = F.col("ordinanceCodeShort") == "toi"
    terms = keys.join(per_filing, "docId", "inner").select(
        "docId", "seqNumber", "filerName", F.when(own, F.col("filerCode")).alias("ownCode"), own.alias("own"),
        *[F.when(own, F.col(f"{name}_toi")).otherwise(F.col(f"{name}_too")).alias(name) for name, _ in TENDER_FIELDS],
    )
    out = terms.select(
        "docId",
        "seqNumber",
        sql("coalesce(offeror, filerName)", "offererName"),
        sql("coalesce(targetName, CASE WHEN own THEN coalesce(offeror, filerName) END)", "targetName"),
        sql(security_code_sql("coalesce(targetCode, ownCode)"), "targetSecCode"),
        sql(clean_number_sql("offerPrice", "decimal(20,2)"), "offerPrice"),
        *[sql(clean_date_sql(c), c) for c in ("dateFile", "offerPeriodStart", "offerPeriodEnd")],
        *[sql(clean_number_sql(c), c) for c in ("minSharesToBuy", "maxSharesToBuy", "tenderedShares")],
        "opinion",
        "reasonForOpinion",
    )
    return schemas.conform(out, schemas.TENDER_OFFER)


def tender_offer_outcomes(terms: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per tender offer, followed from its notification to its result.

    ``terms`` are the rows of ``tender_offer``; ``listed`` gives each filing's
    ``(docId, seqNumber, listedOn)``.  Filings belong to one offer if they share
    the target's code and the offeror's match key.  Price, period and limits
    come from the latest filing with an end date, opinion and tendered shares
    each from the latest filing that has them.
    """
    offer = ["targetSecCode", "offerorKey"]
    conditions = ["offerPrice", "offerPeriodStart", "offerPeriodEnd", "minSharesToBuy", "maxSharesToBuy"]
    keyed = normalize_names(terms.select("offererName").filter("offererName is not null").distinct(), "offererName", "offerorKey")
    rows = terms.join(keyed.filter("offerorKey <> ''"), "offererName").filter("targetSecCode is not null")
    age = F.struct("listedOn", "docId", "seqNumber")

    def latest(value: Column | str, present: str) -> Column:
        return F.max_by(value, F.when(F.col(present).isNotNull(), age))

    enough = F.coalesce(F.col("minSharesToBuy") <= F.col("tenderedShares"), F.lit(True))
    return (
        rows.join(listed, ["docId", "seqNumber"])
        .groupBy(*offer)
        .agg(
            latest(F.struct(*conditions), "offerPeriodEnd").alias("terms"),
            latest("opinion", "opinion").alias("opinion"),
            latest("tenderedShares", "tenderedShares").alias("tenderedShares"),
            F.count_distinct("docId").alias("filings"),
        )
        .select(*offer, "terms.*", "opinion", "tenderedShares", "filings")
        .select(*offer, *conditions, "opinion", "tenderedShares", F.when(F.col("tenderedShares").isNotNull(), enough).alias("minimumReached"), "filings")
    )


# SQL conditions on a fact: the facts that the cover and each product are made from.
READS = {
    COVER: _elements((FILING_DATE, PERIOD_END, SECURITY_CODE)),
    "MajorShareholders": f"contains(context, 'MajorShareholdersMember') AND {_elements((NAME_MAJOR, RATIO_MAJOR, SHARES_MAJOR))}",
    "ShareholderComposition": _elements(e for c in CATEGORIES for e in _composition_elements(c) if e),
    "Officer": f"contains(element, {lit_sql(DIRECTORS)}) OR contains(element, {lit_sql(REMUNERATION)})",
    "SpecifiedInvestment": f"({_SPECIFIED_ITEMS}) OR {_HOLDER_NAMES}",
    "VotingRights": element_is(VOTING_ELEMENT),
    "BuybackStatusReport": _elements([*BUYBACK_SHARED.values(), *(e for per in BUYBACK_FIELDS.values() for e in per.values())]),
    "LargeVolumeHoldingReport": f"{_OF_A_HOLDER} OR {_OF_THE_SUBMITTER}",
    "TenderOffer": _elements([FILER_NAME, SECURITY_CODE, *(f"jp{p}_cor:{e}" for p in TENDER_PREFIXES for _, e in TENDER_FIELDS)]),
}
