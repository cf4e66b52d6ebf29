"""Filing catalog operators: routing, selection of downloadable filings, dates,
repeated listings and amendment chains.

The catalog (``filings``) has one row per listed filing and listing day; a
filing id listed on several days has several rows.  The form dimension is a
small fixed table; joins to it are left to Catalyst, which broadcasts it from
its measured size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kaiji import schemas

# Routing rules: document type -> (ordinanceCode, formCode) pairs that carry it.
DOCUMENT_TYPES = {
    "AnnualSecuritiesReport": [("010", "030000"), ("010", "030001")],
    "LargeVolumeHoldingReport": [
        ("060", "010000"), ("060", "010002"), ("060", "020002"),
        ("060", "030000"), ("060", "030002"), ("060", "090001"),
    ],
    "BuybackStatusReport": [("010", "170000"), ("010", "170001"), ("030", "253000")],
    "TenderOfferDocuments": [
        ("040", "020000"), ("040", "020001"), ("040", "040000"),
        ("040", "040001"), ("040", "060007"), ("040", "060001"),
        ("050", "020000"), ("050", "020001"), ("050", "040007"), ("050", "040001"),
    ],
}

# Ordinance of tender offers by the issuer itself.
ISSUER_OFFERS = "050"

# Data products and the document type each is extracted from.
PRODUCTS = {
    "MajorShareholders": "AnnualSecuritiesReport",
    "ShareholderComposition": "AnnualSecuritiesReport",
    "Officer": "AnnualSecuritiesReport",
    "SpecifiedInvestment": "AnnualSecuritiesReport",
    "VotingRights": "AnnualSecuritiesReport",
    "LargeVolumeHoldingReport": "LargeVolumeHoldingReport",
    "BuybackStatusReport": "BuybackStatusReport",
    "TenderOffer": "TenderOfferDocuments",
}


def routes(spark: SparkSession, document_types: dict | None = None, products: dict | None = None) -> DataFrame:
    """Routing table ``(ordinanceCode, formCode, documentType, product)``.

    Both dictionaries are data: pass extended ones to route more forms or to
    add a product of one's own.
    """
    document_types = DOCUMENT_TYPES if document_types is None else document_types
    products = PRODUCTS if products is None else products
    rows = [
        (ordinance, form, doc_type, product)
        for product, doc_type in products.items()
        for ordinance, form in document_types.get(doc_type, [])
    ]
    return schemas.literal_frame(spark, rows, "ordinanceCode string, formCode string, documentType string, product string")


def route_pairs(spark: SparkSession, document_type: str, document_types: dict | None = None) -> DataFrame:
    """The ``(ordinanceCode, formCode)`` pairs of one document type."""
    document_types = DOCUMENT_TYPES if document_types is None else document_types
    return schemas.literal_frame(spark, document_types.get(document_type, []), "ordinanceCode string, formCode string")


def route_filings(filings: DataFrame, routing: DataFrame) -> DataFrame:
    """Tag each distinct listing ``(dateFile, seqNumber, docID)`` with its document type and products.

    Unrouted form pairs give no rows; ``csvFlag`` is not checked.
    """
    listings = filings.select("dateFile", "seqNumber", "docID", "ordinanceCode", "formCode").distinct()
    return (
        listings.join(F.broadcast(routing), ["ordinanceCode", "formCode"], "inner")
        .select("dateFile", "seqNumber", "docID", "documentType", "product")
        .distinct()
    )


def downloadable(filings: DataFrame, form_master: DataFrame) -> DataFrame:
    """Listings whose fact file can be fetched (``csvFlag`` true) and whose form is known.

    Adds the form's taxonomy prefix ``ordinanceCodeShort``.
    """
    forms = form_master.select("ordinanceCode", "formCode", "ordinanceCodeShort")
    return filings.filter(F.col("csvFlag")).join(forms, ["ordinanceCode", "formCode"], "inner")


def product_keys(filings: DataFrame, form_master: DataFrame, routing: DataFrame, requested) -> DataFrame:
    """``(docId, seqNumber, documentType, ordinanceCodeShort)`` of downloadable listings carrying a requested product.

    One row per listing and document type; the prefix comes from the
    listing's newest day when a listing id was stored more than once.
    """
    pairs = routing.filter(F.col("product").isin(list(requested))).select(
        "ordinanceCode", "formCode", "documentType"
    ).distinct()
    selected = downloadable(filings, form_master).join(F.broadcast(pairs), ["ordinanceCode", "formCode"], "inner")
    return selected.groupBy(F.col("docID").alias("docId"), "seqNumber", "documentType").agg(
        F.max_by("ordinanceCodeShort", "dateFile").alias("ordinanceCodeShort")
    )


def filings_by_date(filings: DataFrame, form_master: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """One day's downloadable filings with their taxonomy prefix.

    Without ``day``, the busiest listing day of the catalog (earliest on ties)
    is used; it is found by Spark, not on the driver.
    """
    sel = downloadable(filings, form_master)
    if day is None:
        busiest = (
            filings.groupBy("dateFile").count()
            .orderBy(F.desc("count"), F.asc("dateFile")).limit(1).select("dateFile")
        )
        sel = sel.join(F.broadcast(busiest), "dateFile", "left_semi")
    else:
        sel = sel.filter(F.col("dateFile") == F.lit(day).cast("date"))
    return sel.select("docID", "formCode", "ordinanceCodeShort")


def filings_by_codes(filings: DataFrame, form_master: DataFrame, pairs: DataFrame) -> DataFrame:
    """Downloadable filings whose ``(formCode, ordinanceCode)`` is in ``pairs``, newest first.

    Stored copies stay repeated; order within a day is open.
    """
    sel = downloadable(filings, form_master).join(
        F.broadcast(pairs.select("ordinanceCode", "formCode").distinct()), ["ordinanceCode", "formCode"], "left_semi"
    )
    return sel.select(
        "dateFile", "docID", "formCode", "ordinanceCode", "ordinanceCodeShort", "seqNumber"
    ).orderBy(F.desc("dateFile"))


def filings_by_form(filings: DataFrame, form_master: DataFrame, form_code: str) -> DataFrame:
    """Downloadable filings of one form code under any ordinance, newest first."""
    sel = downloadable(filings.filter(F.col("formCode") == form_code), form_master)
    return sel.select("dateFile", "docID", "ordinanceCode", "ordinanceCodeShort", "seqNumber").orderBy(
        F.desc("dateFile")
    )


def filing_details(filings: DataFrame, form_master: DataFrame) -> DataFrame:
    """Form, ordinance and taxonomy prefix of every filing id, from its newest known-form listing."""
    forms = form_master.select("ordinanceCode", "formCode", "ordinanceCodeShort")
    joined = filings.select("docID", "dateFile", "seqNumber", "ordinanceCode", "formCode").join(
        forms, ["ordinanceCode", "formCode"], "inner"
    )
    newest = F.max_by(
        F.struct("formCode", "ordinanceCode", "ordinanceCodeShort"), F.struct("dateFile", "seqNumber")
    )
    return joined.groupBy("docID").agg(newest.alias("d")).select(
        "docID", "d.formCode", "d.ordinanceCode", "d.ordinanceCodeShort"
    )


def latest_filings(
    filings: DataFrame, form_master: DataFrame, routing: DataFrame, product: str, n: int = 100
) -> DataFrame:
    """The newest ``n`` downloadable listings whose route gives ``product`` (a sample for new extractors)."""
    pairs = routing.filter(F.col("product") == product).select("ordinanceCode", "formCode").distinct()
    sel = downloadable(filings, form_master).join(F.broadcast(pairs), ["ordinanceCode", "formCode"], "left_semi")
    return (
        sel.select("dateFile", "docID", "formCode", "ordinanceCode", "ordinanceCodeShort", "seqNumber")
        .orderBy(F.desc("dateFile"), F.asc("docID"), F.asc("seqNumber"))
        .limit(n)
    )


def loaded_dates(filings: DataFrame) -> DataFrame:
    """Distinct listing days already in the catalog, as ``yyyy-MM-dd`` text."""
    return filings.select(F.date_format("dateFile", "yyyy-MM-dd").alias("dateFile")).distinct()


def missing_dates(filings: DataFrame, end: dt.date | str, days: int = 101) -> DataFrame:
    """Days of the look-back window ending at ``end`` (``days`` long, inclusive) with no catalog row.

    A day with any row counts as loaded, even if its listing was partial.
    """
    spark = filings.sparkSession
    end_col = F.lit(str(end)).cast("date")
    window = spark.range(1).select(
        F.explode(F.sequence(F.date_sub(end_col, days - 1), end_col)).alias("missingDate")
    )
    loaded = filings.select(F.col("dateFile").alias("missingDate")).distinct()
    return window.join(loaded, "missingDate", "left_anti")


def repeated_listings(filings: DataFrame) -> DataFrame:
    """Filing ids listed more than once: row count, distinct listings, first and last day."""
    return (
        filings.groupBy("docID")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("dateFile", "seqNumber").alias("listings"),
            F.min("dateFile").alias("firstDate"),
            F.max("dateFile").alias("lastDate"),
        )
        .filter(F.col("rows") > 1)
    )


def latest_listing(filings: DataFrame) -> DataFrame:
    """The newest catalog row of every filing id.

    Newest by submission time, then last edit, then listing day and position
    (nulls last throughout), so the choice is deterministic.
    """
    order = Window.partitionBy("docID").orderBy(
        F.desc_nulls_last("submitDateTime"),
        F.desc_nulls_last("opeDateTime"),
        F.desc_nulls_last("dateFile"),
        F.desc_nulls_last("seqNumber"),
    )
    return filings.withColumn("__rank", F.row_number().over(order)).filter("__rank = 1").drop("__rank")


def distinct_filers(filings: DataFrame) -> DataFrame:
    """Distinct ``(filerName, edinetCode, secCode)`` of filers with a code."""
    return filings.filter(F.col("edinetCode").isNotNull()).select("filerName", "edinetCode", "secCode").distinct()


def load_form_master(form_master: DataFrame) -> DataFrame:
    """The form dimension with declared string types; the job fails if a key repeats.

    The check runs inside the same Spark job (``raise_error``), not as a
    separate pass on the driver.
    """
    keys = list(schemas.FORM_MASTER_KEY)
    typed = schemas.conform(form_master, schemas.FORM_MASTER)
    counted = typed.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    guard = F.when(F.col("__n") > 1, F.raise_error(F.lit("form master key (ordinanceCode, formCode) repeats")))
    return counted.filter(F.coalesce(guard.cast("boolean"), F.lit(True))).drop("__n")


def amendment_roots(filings: DataFrame) -> DataFrame:
    """Link every filing id to the original it amends, following amendment chains to their root.

    The parent of a filing (its newest listing's ``parentDocID``) counts only
    if it is a filing id of the catalog.  Chains are followed by pointer
    doubling: each round joins every unresolved filing to its current
    ancestor's state, halving the remaining distance, so a chain of length L
    needs about log2(L) rounds, each one distributed join.  A round that
    resolves nothing more means the rest sit on cycles; their root and depth
    are null.  Each round's state is checkpointed to cut the lineage.
    """
    from kaiji.session import work_dir

    spark = filings.sparkSession
    work_dir(spark)
    ids = filings.select("docID").distinct()
    parents = latest_listing(filings).select("docID", "parentDocID").join(
        ids.withColumnRenamed("docID", "parentDocID"), "parentDocID", "left_semi"
    )
    nodes = ids.join(parents, "docID", "left")
    # State: the current ancestor ``anc`` reached after ``dist`` steps, and whether it is a root.
    parent_is_root = nodes.select(F.col("docID").alias("anc"), F.col("parentDocID").isNull().alias("ancIsRoot"))
    state = (
        nodes.join(parent_is_root, F.col("parentDocID") == F.col("anc"), "left")
        .select(
            "docID",
            F.coalesce("parentDocID", "docID").alias("anc"),
            F.when(F.col("parentDocID").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
            (F.col("parentDocID").isNull() | F.coalesce("ancIsRoot", F.lit(False))).alias("done"),
        )
        .checkpoint()
    )
    open_count = state.filter(~F.col("done")).count()
    while open_count > 0:
        jump = state.select(
            F.col("docID").alias("anc"),
            F.col("anc").alias("nextAnc"),
            F.col("dist").alias("nextDist"),
            F.col("done").alias("nextDone"),
        )
        finished = state.filter(F.col("done"))
        advanced = state.filter(~F.col("done")).join(jump, "anc", "inner").select(
            "docID",
            F.col("nextAnc").alias("anc"),
            (F.col("dist") + F.col("nextDist")).alias("dist"),
            F.col("nextDone").alias("done"),
        )
        state = finished.unionByName(advanced).checkpoint()
        remaining = state.filter(~F.col("done")).count()
        if remaining >= open_count:
            break
        open_count = remaining
    return state.select(
        "docID",
        F.when(F.col("done"), F.col("anc")).alias("rootDocID"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )
