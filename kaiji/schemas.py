"""Declared schemas and keys of every stored table and data product.

Codes such as ``030000`` or ``130A0`` are always text; shares and yen are
``decimal(20,0)``; ratios are fractions in ``decimal(8,5)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "binary": T.BinaryType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        p, s = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE[name]


def struct(ddl: str) -> T.StructType:
    """``"a string, b decimal(8,5)"`` to a StructType, without a running session."""
    fields = []
    depth, start = 0, 0
    parts = []
    for i, ch in enumerate(ddl):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(ddl[start:i])
            start = i + 1
    parts.append(ddl[start:])
    for part in parts:
        name, typ = part.strip().split(None, 1)
        fields.append(T.StructField(name, _type(typ.strip()), True))
    return T.StructType(fields)


FORM_MASTER = struct(
    "ordinanceCode string, ordinanceName string, ordinanceCodeShort string, formCode string, "
    "formNumber string, formName string, docTypeCode string, docType string, "
    "disclosureFlag string, remarks string"
)
FORM_MASTER_KEY = ("ordinanceCode", "formCode")

ALIASES = struct("line int, normalized_name string, correct_name string")


COVER = "SubmissionDate date, FiscalPeriodEnd date, SecuritiesCode string"

MAJOR_SHAREHOLDERS = struct(
    f"docId string, seqNumber int, {COVER}, shareholderId int, MajorShareholderName string, "
    "VotingRightsRatio decimal(8,5), NumberOfSharesHeld decimal(20,0)"
)
SHAREHOLDER_COMPOSITION = struct(
    f"docId string, seqNumber int, {COVER}, Category string, NumberOfShareholders bigint, "
    "PercentageOfShareholdings decimal(8,5), NumberOfSharesHeldUnits decimal(20,0)"
)
OFFICERS = struct(
    f"docId string, seqNumber int, {COVER}, officerId string, Name string, IsNewAppointment boolean, "
    "DateOfBirth date, Title string, NumberOfSharesHeld decimal(20,0), TotalRemuneration decimal(20,0), "
    "TermOfOffice string, CareerSummary string"
)
SPECIFIED_INVESTMENTS = struct(
    f"docId string, seqNumber int, {COVER}, HoldingEntity string, HoldingEntityName string, rowId int, "
    "NameOfSecurities string, NumberOfSharesHeldCurrentYear decimal(20,0), BookValueCurrentYear decimal(20,0), "
    "NumberOfSharesHeldPriorYear decimal(20,0), BookValuePriorYear decimal(20,0), HoldingPurpose string, "
    "CrossShareholdingStatus string"
)
VOTING_RIGHTS = struct(
    f"docId string, seqNumber int, {COVER}, TotalNumberOfIssuedShares decimal(20,0), "
    "NumberOfOtherSharesWithFullVotingRights decimal(20,0), NumberOfTreasurySharesWithFullVotingRights decimal(20,0), "
    "NumberOfSharesLessThanOneUnit decimal(20,0)"
)
BUYBACK_STATUS = struct(
    "docId string, seqNumber int, dateFile date, secCode string, ordinanceCode string, formCode string, "
    "acquisitionStatus string, disposalStatus string, holdingStatus string"
)
LARGE_HOLDINGS = struct(
    "docId string, seqNumber int, member int, submitterName string, submitterCode string, dateFile date, "
    "obligationDate date, isAmendment boolean, submissionCount int, issuerSecurityCode string, issuerName string, "
    "holderCode string, holderName string, holdingPurpose string, importantProposal string, baseDate date, "
    "totalOutstandingShares decimal(20,0), totalSharesHeld decimal(20,0), holdingRatio decimal(8,5), "
    "previousHoldingRatio decimal(8,5), ownFunds decimal(20,0), totalBorrowings decimal(20,0), "
    "otherFunds decimal(20,0), totalAcquisitionFunds decimal(20,0)"
)
TENDER_OFFER = struct(
    "docId string, seqNumber int, dateFile date, offererName string, targetName string, targetSecCode string, "
    "offerPrice decimal(20,2), offerPeriodStart date, offerPeriodEnd date, minSharesToBuy decimal(20,0), "
    "maxSharesToBuy decimal(20,0), tenderedShares decimal(20,0), opinion string, reasonForOpinion string"
)

# Product name -> (schema, key).  The names are the data products a route gives.
PRODUCTS: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "MajorShareholders": (MAJOR_SHAREHOLDERS, ("docId", "seqNumber", "shareholderId")),
    "ShareholderComposition": (SHAREHOLDER_COMPOSITION, ("docId", "seqNumber", "Category")),
    "Officer": (OFFICERS, ("docId", "seqNumber", "officerId")),
    "SpecifiedInvestment": (SPECIFIED_INVESTMENTS, ("docId", "seqNumber", "HoldingEntity", "rowId")),
    "VotingRights": (VOTING_RIGHTS, ("docId", "seqNumber")),
    "BuybackStatusReport": (BUYBACK_STATUS, ("docId", "seqNumber")),
    "LargeVolumeHoldingReport": (LARGE_HOLDINGS, ("docId", "seqNumber", "member")),
    "TenderOffer": (TENDER_OFFER, ("docId", "seqNumber")),
}

CATALOG = struct(
    "docID string, dateFile date, seqNumber int, edinetCode string, secCode string, JCN string, filerName string, "
    "fundCode string, ordinanceCode string, formCode string, docTypeCode string, periodStart date, periodEnd date, "
    "submitDateTime timestamp_ntz, docDescription string, issuerEdinetCode string, subjectEdinetCode string, "
    "subsidiaryEdinetCode string, currentReportReason string, parentDocID string, opeDateTime timestamp_ntz, "
    "withdrawalStatus string, docInfoEditStatus string, disclosureStatus string, xbrlFlag boolean, pdfFlag boolean, "
    "attachDocFlag boolean, englishDocFlag boolean, csvFlag boolean, legalStatus string, csvLoadFlag boolean"
)
LISTINGS = struct("fetchId bigint, listDate date, fetchedAt timestamp_ntz, httpStatus int, body string")
STORED_FACTS = struct(
    "docId string, ordinal bigint, element string, label string, context string, relativeYear string, "
    "unitId string, value string"
)
ARCHIVES = struct("docId string, fetchedAt timestamp_ntz, payload binary")
ENRICHED_HOLDERS = struct(
    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MAJOR_SHAREHOLDERS.fields)
    + ", matchedEdinetCode string, matchedSecCode string, matchMethod string"
)

# Declared schemas of the warehouse tables, used on every read (no footer-reading job, no inference).
STORED = {
    "filings": CATALOG,
    "form_master": FORM_MASTER,
    "name_aliases": ALIASES,
    "listing_days": LISTINGS,
    "fact_rows": STORED_FACTS,
    "filing_archives": ARCHIVES,
    "major_holders": MAJOR_SHAREHOLDERS,
    "strategic_holdings": SPECIFIED_INVESTMENTS,
    "enriched_holders": ENRICHED_HOLDERS,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast listed columns, add missing ones as null, drop extras and fix the order."""
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def empty(spark, schema: T.StructType) -> DataFrame:
    """A table without rows."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def literal_frame(spark, rows, ddl: str) -> DataFrame:
    """A small table of literal rows, planned as a local relation inside the JVM.

    Unlike ``createDataFrame`` on Python rows it needs no Python job, and its
    size is known to the optimizer, so joins against it broadcast it.
    """
    schema = struct(ddl)
    if not rows:
        return empty(spark, schema)
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
