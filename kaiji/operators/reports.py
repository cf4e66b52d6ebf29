"""Review reports over products and enrichment results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def most_frequent(df: DataFrame, col: str) -> DataFrame:
    """One-row frame with the non-null value of ``col`` that has the most rows (lowest on ties).

    A top-1 report computed by Spark; the value never comes back to the driver.
    """
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .count()
        .orderBy(F.desc("count"), F.asc(col))
        .limit(1)
        .select(col)
    )


def company_history(df: DataFrame, code_col: str, order: list[Column], code: str | None = None) -> DataFrame:
    """Rows of one company (``code_col`` equal to ``code``), ordered newest first.

    Without ``code`` the company with the most rows is shown.
    """
    if code is None:
        sel = df.join(F.broadcast(most_frequent(df, code_col)), code_col, "left_semi")
    else:
        sel = df.filter(F.col(code_col) == code)
    return sel.select(*df.columns).orderBy(*order)


def shareholder_history(holders: DataFrame, code: str | None = None) -> DataFrame:
    return company_history(
        holders,
        "SecuritiesCode",
        [F.desc_nulls_last("SubmissionDate"), F.desc_nulls_last("FiscalPeriodEnd"), F.asc_nulls_last("shareholderId")],
        code,
    )


def officer_history(officers: DataFrame, code: str | None = None) -> DataFrame:
    return company_history(
        officers, "SecuritiesCode", [F.desc_nulls_last("SubmissionDate"), F.desc_nulls_last("FiscalPeriodEnd")], code
    )


def investment_history(holdings: DataFrame, code: str | None = None) -> DataFrame:
    return company_history(
        holdings,
        "SecuritiesCode",
        [
            F.desc_nulls_last("SubmissionDate"),
            F.desc_nulls_last("FiscalPeriodEnd"),
            F.asc_nulls_last("HoldingEntity"),
            F.asc_nulls_last("rowId"),
        ],
        code,
    )


def buyback_history(reports: DataFrame, code: str | None = None) -> DataFrame:
    return company_history(reports, "secCode", [F.desc_nulls_last("dateFile")], code)


def match_summary(enriched: DataFrame) -> DataFrame:
    """Total, matched and unmatched rows of an enrichment result (zeros when empty)."""
    return enriched.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("matchedFilerCode").alias("matched"),
        F.count_if(F.col("matchedFilerCode").isNull()).alias("unmatched"),
    )


def match_method_counts(enriched: DataFrame, name_col: str = "MajorShareholderName") -> DataFrame:
    """Rows and distinct names per match method (null for unmatched)."""
    return enriched.groupBy("matchMethod").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(name_col).alias("names")
    )


def top_unmatched_names(enriched: DataFrame, name_col: str = "MajorShareholderName", k: int = 50) -> DataFrame:
    """The ``k`` most frequent unmatched names (ties by name), to guide new aliases."""
    return (
        enriched.filter(F.col("matchedFilerCode").isNull() & F.col(name_col).isNotNull())
        .groupBy(name_col)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc(name_col))
        .limit(k)
    )


def match_accuracy(resolved: DataFrame, disclosed: DataFrame) -> DataFrame:
    """Per match method, how many disclosed ``(holderName, holderCode)`` pairs it covers and finds.

    ``resolved`` comes from name resolution on ``holderName``.  Names without a
    match have a row with a null method and no precision.
    """
    right = F.count_if(F.col("matchedFilerCode") == F.col("holderCode"))
    return (
        disclosed.join(resolved, "holderName")
        .groupBy("matchMethod")
        .agg(F.count(F.lit(1)).alias("cases"), right.alias("correct"))
        .withColumn("precision", F.when(F.col("matchMethod").isNotNull(), F.col("correct") / F.col("cases")))
    )


def element_profile(facts: DataFrame) -> DataFrame:
    """Per element: facts, filings carrying it, null values and distinct contexts.

    The two distinct counts are separate aggregations joined on the element,
    each reduced map-side, so one very common element is never one hot task.
    """
    counts = facts.groupBy("element").agg(
        F.count(F.lit(1)).alias("facts"), F.count_if(F.col("value").isNull()).alias("nullValues")
    )
    filings = facts.select("element", "docId").distinct().groupBy("element").agg(F.count(F.lit(1)).alias("filings"))
    contexts = (
        facts.select("element", "context").distinct().groupBy("element").agg(F.count(F.lit(1)).alias("contexts"))
    )
    return counts.join(filings, "element").join(contexts, "element").select(
        "element", "facts", "filings", "nullValues", "contexts"
    )


def cross_shareholdings(enriched_holdings: DataFrame) -> DataFrame:
    """Pairs of listed companies that each hold the other's shares as a strategic investment.

    One row per unordered pair ``a < b``; ``reportsA`` counts the reports in
    which ``a`` holds ``b``, ``reportsB`` the reverse.  Holdings are reduced to
    one row per directed pair before the pair join, which is an equi-join on
    both codes.
    """
    edges = (
        enriched_holdings.filter(
            (F.col("HoldingEntity") == "ReportingCompany")
            & F.col("SecuritiesCode").isNotNull()
            & F.col("matchedSecCode").isNotNull()
            & (F.col("SecuritiesCode") != F.col("matchedSecCode"))
        )
        .groupBy(F.col("SecuritiesCode").alias("holder"), F.col("matchedSecCode").alias("held"))
        .agg(F.count_distinct("docId").alias("reports"))
    )
    forward = edges.filter(F.col("holder") < F.col("held")).select(
        F.col("holder").alias("secCodeA"), F.col("held").alias("secCodeB"), F.col("reports").alias("reportsA")
    )
    backward = edges.filter(F.col("holder") > F.col("held")).select(
        F.col("held").alias("secCodeA"), F.col("holder").alias("secCodeB"), F.col("reports").alias("reportsB")
    )
    return forward.join(backward, ["secCodeA", "secCodeB"], "inner")
