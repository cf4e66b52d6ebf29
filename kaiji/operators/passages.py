"""What a company rewrote in a text block from one annual report to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kaiji.functions.columns import element_is, first_non_null_sql, sql, strip
from kaiji.operators.periods import PERIOD, compared, of_a_company, reports_in_order
from kaiji.operators.products import CRP

BUSINESS_RISKS = CRP + "BusinessRisksTextBlock"


def changed_passages(facts: DataFrame, filing_cover: DataFrame, element: str = BUSINESS_RISKS) -> DataFrame:
    """The sentences that a company's report has more or fewer times than its report for the period before.

    ``before`` and ``after`` count them in the two texts.  A sentence ends with
    ``。``; white space around it does not matter, nor does its place in the
    text.  Reports without the text take no part.
    """
    texts = facts.filter(element_is(element)).groupBy("docId").agg(sql(first_non_null_sql("true"), "text")).filter("text is not null")
    reports = filing_cover.filter(of_a_company()).join(texts.select("docId"), "docId", "left_semi")
    passages = (
        reports_in_order(reports)
        .join(texts, "docId")
        .select(*PERIOD, "previous", "next", F.explode(F.split("text", "(?<=。)")).alias("passage"))
        .withColumn("passage", strip("passage"))
        .filter("passage <> ''")
        .groupBy(*PERIOD, "previous", "next", "passage")
        .agg(F.count("*").alias("times"))
    )
    before, after = F.coalesce("before", F.lit(0)), F.coalesce("after", F.lit(0))
    return (
        compared(passages, "passage", "times")
        .select(*PERIOD, "passage", "previousPeriodEnd", before.alias("before"), after.alias("after"))
        .filter("before <> after")
    )
