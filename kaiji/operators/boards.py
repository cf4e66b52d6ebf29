"""Companies whose boards have people in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kaiji.functions.columns import DASHES_AND_HYPHEN
from kaiji.operators.periods import latest_reports


def board_interlocks(officers: DataFrame) -> DataFrame:
    """``(secCodeA, secCodeB, shared)``: pairs of companies and how many names stand on both boards.

    A board is that of the company's latest report.  Names are compared without
    white space; the same name with two different dates of birth is two people.
    Each board gives one row per name before the rows meet, so a pair comes up
    once per shared name, and Spark can split a very common name's join.
    """
    name = F.regexp_replace("Name", r"(?U)\s", "")
    boards = (
        officers.join(latest_reports(officers), ["SecuritiesCode", "docId", "seqNumber"], "left_semi")
        .select("SecuritiesCode", name.alias("name"), "DateOfBirth")
        .filter(F.col("name").isNotNull() & ~F.col("name").isin("", *DASHES_AND_HYPHEN))
        .groupBy("name", "SecuritiesCode")
        .agg(F.collect_set("DateOfBirth").alias("births"), F.bool_or(F.col("DateOfBirth").isNull()).alias("undated"))
    )
    a = boards.select("name", *[F.col(c).alias(f"{c}A") for c in ("SecuritiesCode", "births", "undated")])
    b = boards.select("name", *[F.col(c).alias(f"{c}B") for c in ("SecuritiesCode", "births", "undated")])
    same_person = F.col("undatedA") | F.col("undatedB") | F.arrays_overlap("birthsA", "birthsB")
    return (
        a.join(b, "name")
        .filter((F.col("SecuritiesCodeA") < F.col("SecuritiesCodeB")) & same_person)
        .groupBy(F.col("SecuritiesCodeA").alias("secCodeA"), F.col("SecuritiesCodeB").alias("secCodeB"))
        .agg(F.count("*").alias("shared"))
    )
