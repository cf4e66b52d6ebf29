"""Jobs over a filing warehouse folder.

Each job takes a Spark session and the warehouse folder, reads the tables it
needs, and returns a lazy DataFrame.  Extraction jobs also upsert their
product into a versioned product store (by default a fresh one under the
cluster's shared work folder) and return the stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiji import schemas
from kaiji.operators import boards, catalog, ownership, passages, products, reports, resolve
from kaiji.session import fresh_dir, work_dir
from kaiji.sources import archives
from kaiji.sources import tables as T
from kaiji.sources.store import ProductStore, stored

# Defaults of the review jobs.
LOOKBACK_END = dt.date(2025, 12, 31)
LOOKBACK_DAYS = 101
SAMPLE_PRODUCT = "MajorShareholders"
SAMPLE_SIZE = 100
ANNUAL_REPORT_PAIRS = [("010", "030000"), ("010", "030001")]
PROFILED_FORM = "030000"
TOP_UNMATCHED = 50
CAUGHT_UP = dt.date(2024, 7, 1)
ENRICHED_INVESTMENTS = "EnrichedSpecifiedInvestment"
ENRICHED_HOLDERS = "EnrichedMajorShareholders"
HOLDER_KEY = ["docId", "seqNumber", "shareholderId"]


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return T.read_table(spark, folder, name)


def _store(spark: SparkSession, store_root: str | None) -> ProductStore:
    return ProductStore(spark, store_root or fresh_dir(spark, "products"))


# ---------------------------------------------------------------------------
# Catalog
# ---------------------------------------------------------------------------


def loaded_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listing days already in the catalog (``yyyy-MM-dd``)."""
    return catalog.loaded_dates(_read(spark, folder, T.CATALOG))


def missing_dates(spark: SparkSession, folder: str, end=LOOKBACK_END, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Days of the look-back window with no catalog row, to fetch next."""
    return catalog.missing_dates(_read(spark, folder, T.CATALOG), end, days)


def form_master_load(spark: SparkSession, folder: str) -> DataFrame:
    """The form dimension as declared strings; fails on a repeated key."""
    return catalog.load_form_master(_read(spark, folder, T.FORM_MASTER))


def route_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog listings tagged with document type and products."""
    return catalog.route_filings(_read(spark, folder, T.CATALOG), catalog.routes(spark))


def filings_by_date(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """One day's downloadable filings (the busiest day when none is given)."""
    return catalog.filings_by_date(_read(spark, folder, T.CATALOG), _read(spark, folder, T.FORM_MASTER), day)


def filings_by_codes(spark: SparkSession, folder: str, pairs=None) -> DataFrame:
    """Downloadable filings of the requested (ordinance, form) pairs, newest first."""
    pairs = ANNUAL_REPORT_PAIRS if pairs is None else pairs
    pair_df = schemas.literal_frame(spark, list(pairs), "ordinanceCode string, formCode string")
    return catalog.filings_by_codes(_read(spark, folder, T.CATALOG), _read(spark, folder, T.FORM_MASTER), pair_df)


def filings_by_form(spark: SparkSession, folder: str, form_code: str = PROFILED_FORM) -> DataFrame:
    """Downloadable filings of one form code under any ordinance, newest first."""
    return catalog.filings_by_form(_read(spark, folder, T.CATALOG), _read(spark, folder, T.FORM_MASTER), form_code)


def filing_details(spark: SparkSession, folder: str) -> DataFrame:
    """Form, ordinance and prefix of every filing id from its newest known-form listing."""
    return catalog.filing_details(_read(spark, folder, T.CATALOG), _read(spark, folder, T.FORM_MASTER))


def latest_filings(spark: SparkSession, folder: str, product: str = SAMPLE_PRODUCT, n: int = SAMPLE_SIZE) -> DataFrame:
    """The newest ``n`` downloadable filings carrying ``product``."""
    return catalog.latest_filings(
        _read(spark, folder, T.CATALOG), _read(spark, folder, T.FORM_MASTER), catalog.routes(spark), product, n
    )


def repeated_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Filing ids listed more than once."""
    return catalog.repeated_listings(_read(spark, folder, T.CATALOG))


def latest_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The newest catalog row of every filing id."""
    return catalog.latest_listing(_read(spark, folder, T.CATALOG))


def amendment_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Every filing id with the original its amendment chain leads to."""
    return catalog.amendment_roots(_read(spark, folder, T.CATALOG))


def table_scan(spark: SparkSession, folder: str, name: str = T.MAJOR_HOLDERS) -> DataFrame:
    """A stored table, whole."""
    return _read(spark, folder, name)


# ---------------------------------------------------------------------------
# Extraction from stored facts
# ---------------------------------------------------------------------------


def document_keys(spark: SparkSession, folder: str, document_type: str) -> DataFrame:
    """``(docId, seqNumber, ordinanceCodeShort)`` of downloadable filings of one document type."""
    sel = catalog.downloadable(_read(spark, folder, T.CATALOG), _read(spark, folder, T.FORM_MASTER)).join(
        F.broadcast(catalog.route_pairs(spark, document_type)), ["ordinanceCode", "formCode"], "left_semi"
    )
    return sel.groupBy(F.col("docID").alias("docId"), "seqNumber").agg(
        F.max_by("ordinanceCodeShort", "dateFile").alias("ordinanceCodeShort")
    )


def _annual(spark: SparkSession, folder: str, facts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    facts = _read(spark, folder, T.FACTS) if facts is None else facts
    keys = products.filings_with_facts(document_keys(spark, folder, "AnnualSecuritiesReport"), facts)
    return facts, products.with_cover(keys.select("docId", "seqNumber"), facts)


def _stored(spark: SparkSession, product: str, batch: DataFrame, store_root: str | None) -> DataFrame:
    schema, key = schemas.PRODUCTS[product]
    return _store(spark, store_root).upsert(product, batch, key, unique=True)


def filing_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Submission date, period end and securities code of every annual report."""
    return _annual(spark, folder)[1]


def major_shareholders(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Major shareholders of every annual report, upserted into the product store."""
    facts, cov = _annual(spark, folder)
    return _stored(spark, "MajorShareholders", products.major_shareholders(facts, cov), store_root)


def shareholder_composition(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Investor-category composition of every annual report, upserted into the product store."""
    facts, cov = _annual(spark, folder)
    return _stored(spark, "ShareholderComposition", products.shareholder_composition(facts, cov), store_root)


def officers(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Directors and auditors of every annual report, upserted into the product store."""
    facts, cov = _annual(spark, folder)
    return _stored(spark, "Officer", products.officers(facts, cov), store_root)


def specified_investments(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Strategic shareholdings of every annual report, upserted into the product store."""
    facts, cov = _annual(spark, folder)
    return _stored(spark, "SpecifiedInvestment", products.specified_investments(facts, cov), store_root)


def voting_rights(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Voting-rights classes of every annual report that reports them, upserted into the product store."""
    facts, cov = _annual(spark, folder)
    return _stored(spark, "VotingRights", products.voting_rights(facts, cov), store_root)


def buyback_status(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Status texts of every treasury-share buyback report, upserted into the product store."""
    facts = _read(spark, folder, T.FACTS)
    keys = products.filings_with_facts(document_keys(spark, folder, "BuybackStatusReport"), facts)
    return _stored(spark, "BuybackStatusReport", products.buyback_status(facts, keys), store_root)


def large_holdings(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Holders of every large-shareholding report, upserted into the product store."""
    return _stored(spark, "LargeVolumeHoldingReport", _large_holdings(spark, folder), store_root)


def tender_offer(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Terms of every tender-offer filing, upserted into the product store."""
    facts = _read(spark, folder, T.FACTS)
    keys = document_keys(spark, folder, "TenderOfferDocuments")
    return _stored(spark, "TenderOffer", products.tender_offer(facts, keys), store_root)


def element_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per element: facts, filings, null values and contexts."""
    return reports.element_profile(_read(spark, folder, T.FACTS))


# ---------------------------------------------------------------------------
# Histories of one company
# ---------------------------------------------------------------------------


def shareholder_history(spark: SparkSession, folder: str, code: str | None = None) -> DataFrame:
    """One company's stored major shareholders across its reports, newest first (default: the company with the most rows)."""
    return reports.shareholder_history(_read(spark, folder, T.MAJOR_HOLDERS), code)


def investment_history(spark: SparkSession, folder: str, code: str | None = None) -> DataFrame:
    """One company's stored strategic holdings across its reports, newest first (default: the company with the most rows)."""
    return reports.investment_history(_read(spark, folder, T.STRATEGIC_HOLDINGS), code)


def officer_history(spark: SparkSession, folder: str, code: str | None = None) -> DataFrame:
    """One company's directors and auditors across its annual reports, newest first (default: the most rows)."""
    return reports.officer_history(officers(spark, folder), code)


def buyback_history(spark: SparkSession, folder: str, code: str | None = None) -> DataFrame:
    """One company's treasury-share buyback reports, newest first (default: the company with the most reports)."""
    return reports.buyback_history(buyback_status(spark, folder), code)


# ---------------------------------------------------------------------------
# Name resolution
# ---------------------------------------------------------------------------


def alias_load(spark: SparkSession, folder: str) -> DataFrame:
    """The alias dictionary, one target per key (the last line wins)."""
    return resolve.load_aliases(_read(spark, folder, T.ALIASES))


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Match key of every distinct major-shareholder name."""
    from kaiji.functions.names import normalize_names as normalize

    names = _read(spark, folder, T.MAJOR_HOLDERS).select(F.col("MajorShareholderName").alias("originalName"))
    return normalize(names.filter(F.col("originalName").isNotNull()).distinct(), "originalName")


def alias_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup key of every distinct normalized major-shareholder name."""
    return resolve.alias_lookup(normalize_names(spark, folder), _read(spark, folder, T.ALIASES))


def name_master(spark: SparkSession, folder: str) -> DataFrame:
    """Filer key → (edinetCode, secCode) from the catalog."""
    return resolve.name_master(catalog.distinct_filers(_read(spark, folder, T.CATALOG)))


def pending_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Stored major-shareholder rows not yet enriched."""
    enriched = (
        _read(spark, folder, T.ENRICHED_HOLDERS) if T.table_exists(spark, folder, T.ENRICHED_HOLDERS) else None
    )
    return resolve.pending(_read(spark, folder, T.MAJOR_HOLDERS), enriched, HOLDER_KEY)


def _linked(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> DataFrame:
    """Major-shareholder rows (the pending ones by default) with the filer codes their names resolve to."""
    rows = pending_enrichment(spark, folder) if rows is None else rows
    return resolve.enrich(rows, "MajorShareholderName", distinct_filers(spark, folder), _read(spark, folder, T.ALIASES))


def enrich_major_shareholders(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The major shareholders that this run linked to filers and added to the stored enriched table.

    The table starts with the enriched rows of ``folder``; rows already in it
    keep their link, and a second run over the same rows adds none.
    """
    store = _store(spark, store_root)
    if store.read(ENRICHED_HOLDERS) is None:
        earlier = _read(spark, folder, T.ENRICHED_HOLDERS) if T.table_exists(spark, folder, T.ENRICHED_HOLDERS) else schemas.empty(spark, schemas.ENRICHED_HOLDERS)
        store.replace(ENRICHED_HOLDERS, earlier.withColumnRenamed("matchedEdinetCode", "matchedFilerCode"))
    rows = resolve.pending(_read(spark, folder, T.MAJOR_HOLDERS), store.read(ENRICHED_HOLDERS), HOLDER_KEY)
    added = stored(_linked(spark, folder, rows), "linked-shareholders")
    store.upsert(ENRICHED_HOLDERS, added, HOLDER_KEY)
    return added


def enrich_table(
    spark: SparkSession,
    folder: str,
    table: str,
    name_column: str,
    keys: list[str],
    enriched_table: str | None = None,
) -> DataFrame:
    """Resolve the company names in ``name_column`` of any stored table.

    Rows whose ``keys`` already appear in ``enriched_table`` (when given and
    present) are skipped; the rest get ``matchedFilerCode``,
    ``matchedSecCode`` and ``matchMethod``.
    """
    enriched = None
    if enriched_table and T.table_exists(spark, folder, enriched_table):
        enriched = _read(spark, folder, enriched_table)
    rows = resolve.pending(_read(spark, folder, table), enriched, keys)
    return resolve.enrich(rows, name_column, distinct_filers(spark, folder), _read(spark, folder, T.ALIASES))


def enrich_specified_investments(spark: SparkSession, folder: str, store_root: str | None = None, before=None) -> DataFrame:
    """Stored strategic holdings with the filer codes of the securities held.

    The result is kept in the store; a later run resolves only the holdings
    that it lacks.  ``before`` takes the tables as they stood at the start of
    that day: holdings submitted and filings listed earlier.
    """
    _, key = schemas.PRODUCTS["SpecifiedInvestment"]
    holdings, filings = _read(spark, folder, T.STRATEGIC_HOLDINGS), _read(spark, folder, T.CATALOG)
    if before is not None:
        day = F.lit(str(before)).cast("date")
        holdings, filings = holdings.filter(F.col("SubmissionDate") < day), filings.filter(F.col("dateFile") < day)
    store = _store(spark, store_root)
    rows = resolve.pending(holdings, store.read(ENRICHED_INVESTMENTS), list(key))
    found = resolve.enrich(rows, "NameOfSecurities", catalog.distinct_filers(filings), _read(spark, folder, T.ALIASES))
    return store.append(ENRICHED_INVESTMENTS, found)


def enriched_investments(spark: SparkSession, folder: str, store_root: str | None = None, caught_up=CAUGHT_UP) -> DataFrame:
    """The stored strategic holdings linked to filers, first as of the day ``caught_up``, then with all that came since.

    A holding keeps the link of the run that stored it.
    """
    root = store_root or fresh_dir(spark, "products")
    enrich_specified_investments(spark, folder, root, before=caught_up)
    return enrich_specified_investments(spark, folder, root)


def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total, matched and unmatched rows of the major-shareholder enrichment."""
    return reports.match_summary(_linked(spark, folder))


def match_method_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct names per match method of the major-shareholder enrichment."""
    return reports.match_method_counts(_linked(spark, folder))


def top_unmatched_names(spark: SparkSession, folder: str, k: int = TOP_UNMATCHED) -> DataFrame:
    """The most frequent shareholder names the enrichment left unmatched, to guide new aliases."""
    return reports.top_unmatched_names(_linked(spark, folder), k=k)


def cross_shareholdings(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of listed companies that each hold the other's shares as a strategic investment."""
    return reports.cross_shareholdings(enrich_specified_investments(spark, folder))


def ownership_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of listed companies that mutual shareholdings tie together, directly or through others."""
    return ownership.ownership_groups(cross_shareholdings(spark, folder))


def _large_holdings(spark: SparkSession, folder: str) -> DataFrame:
    keys = document_keys(spark, folder, "LargeVolumeHoldingReport").select("docId", "seqNumber")
    return products.large_holdings(_read(spark, folder, T.FACTS), keys)


def ownership_register(spark: SparkSession, folder: str) -> DataFrame:
    """How many shares of each company each listed holder has, from all three kinds of disclosure."""
    return ownership.ownership_register(
        _read(spark, folder, T.MAJOR_HOLDERS),
        _read(spark, folder, T.STRATEGIC_HOLDINGS),
        _large_holdings(spark, folder),
        distinct_filers(spark, folder),
        _read(spark, folder, T.ALIASES),
    )


def shareholder_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which major shareholders came, left, bought or sold between a company's consecutive fiscal periods."""
    return ownership.shareholder_changes(_read(spark, folder, T.MAJOR_HOLDERS), _read(spark, folder, T.ALIASES))


def ultimate_owners(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each listed company every other one owns, directly and through chains of companies."""
    return ownership.ultimate_owners(_read(spark, folder, T.MAJOR_HOLDERS), distinct_filers(spark, folder), _read(spark, folder, T.ALIASES))


def control_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Listed companies that own each other in a directed circle, and how much of each its circle owns."""
    return ownership.control_cycles(_read(spark, folder, T.MAJOR_HOLDERS), distinct_filers(spark, folder), _read(spark, folder, T.ALIASES))


def stake_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of major shareholders' stakes for each year, merged from one sketch per fiscal period."""
    return ownership.stake_distribution(ownership.stake_sketches(_read(spark, folder, T.MAJOR_HOLDERS)))


def filer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every large holder's name and securities code on the day of its report, beside its name today."""
    return ownership.filer_as_of(_large_holdings(spark, folder), _read(spark, folder, T.CATALOG))


def board_interlocks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of listed companies whose boards share directors or auditors."""
    facts, cov = _annual(spark, folder)
    return boards.board_interlocks(products.officers(facts, cov))


def changed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The sentences each company added to its business risks or dropped since its previous annual report."""
    return passages.changed_passages(*_annual(spark, folder))


def threshold_crossings(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Holders whose stake in an issuer crossed 5 %, from reports taken in as they arrive."""
    from kaiji.streaming.incremental import threshold_crossings as run

    return run(spark, folder, state_root)


def match_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often each match method finds the filer code that large holders disclose beside their name."""
    disclosed = stored(
        _large_holdings(spark, folder)
        .select("holderName", "holderCode")
        .filter("holderName is not null and holderCode is not null")
        .distinct(),
        "disclosed-codes",
    )
    resolved = resolve.resolve_names(disclosed, "holderName", distinct_filers(spark, folder), _read(spark, folder, T.ALIASES))
    return reports.match_accuracy(resolved, disclosed)


def tender_offer_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every tender offer with its latest terms, the target's opinion and the result."""
    filings = _read(spark, folder, T.TENDER_FILINGS).withColumnRenamed("docID", "docId")
    listed = filings.groupBy("docId", "seqNumber").agg(F.max("dateFile").alias("listedOn"))
    routed = filings.filter("csvFlag").join(
        F.broadcast(catalog.route_pairs(spark, "TenderOfferDocuments")), ["ordinanceCode", "formCode"], "left_semi"
    )
    prefix = F.when(F.col("ordinanceCode") == catalog.ISSUER_OFFERS, "toi").otherwise("too")
    keys = routed.select("docId", "seqNumber", prefix.alias("ordinanceCodeShort")).distinct()
    return products.tender_offer_outcomes(products.tender_offer(_read(spark, folder, T.TENDER_FACTS), keys), listed)


def resolved_major_shareholders(spark: SparkSession, folder: str) -> DataFrame:
    """Each annual report's major shareholders, and the filer each one resolves to.

    Extracted from the stored facts, then linked by name to the catalog's
    filers through the alias, exact, suffix and fuzzy tiers.
    """
    facts, cov = _annual(spark, folder)
    return resolve.enrich(
        products.major_shareholders(facts, cov),
        "MajorShareholderName",
        distinct_filers(spark, folder),
        _read(spark, folder, T.ALIASES),
    )


# ---------------------------------------------------------------------------
# Archives
# ---------------------------------------------------------------------------


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return archives.archive_prefixes(
        _read(spark, folder, T.ARCHIVES), _read(spark, folder, T.CATALOG), _read(spark, folder, T.FORM_MASTER)
    )


def archive_unpack(spark: SparkSession, folder: str) -> DataFrame:
    """Status and chosen fact member of every landed archive (members are listed, not decoded)."""
    return archives.statuses(archives.unpack(_archives(spark, folder), decode=False))


def decoded_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive unpacked and decoded once, stored under the work folder and read back."""
    return archives.write_decoded(archives.unpack(_archives(spark, folder), decode=True), fresh_dir(spark, "decoded"))


def fact_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered fact rows decoded from every landed archive, stored once for all extractors."""
    return archives.facts(decoded_archives(spark, folder))


def missing_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct routed, downloadable filing ids that have no landed archive."""
    sel = catalog.downloadable(_read(spark, folder, T.CATALOG), _read(spark, folder, T.FORM_MASTER)).join(
        F.broadcast(catalog.routes(spark).select("ordinanceCode", "formCode").distinct()),
        ["ordinanceCode", "formCode"],
        "left_semi",
    )
    ids = sel.select(F.col("docID").alias("docId")).distinct()
    return ids.join(_read(spark, folder, T.ARCHIVES).select("docId"), "docId", "left_anti")


def ingest_rejects(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Every filing whose archive gave no facts, with the reason; written to the rejects table."""
    found = archives.rejects(decoded_archives(spark, folder), missing_archives(spark, folder))
    return _store(spark, store_root).upsert("IngestRejects", found, ["docId"])


# ---------------------------------------------------------------------------
# Listings and incremental jobs
# ---------------------------------------------------------------------------


def listing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows flattened from the raw listing fetches (the latest fetch wins per listing)."""
    from kaiji.sources import listings

    return listings.result_columns(listings.listing_ingest(_read(spark, folder, T.LISTINGS)))


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every listing over the repeated fetches of its day, and when it held."""
    from kaiji.sources import listings

    return listings.result_columns(listings.listing_history(_read(spark, folder, T.LISTINGS)))


def incremental_catalog(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """The stored catalog brought up to date from listing fetches by a checkpointed stream."""
    from kaiji.sources import listings
    from kaiji.streaming.incremental import incremental_catalog as run

    return listings.result_columns(run(spark, folder, state_root))


def incremental_extraction(
    spark: SparkSession, folder: str, state_root: str | None = None, requested: tuple[str, ...] = ("MajorShareholders",)
) -> DataFrame:
    """Products (major shareholders by default) maintained from landed archives by a checkpointed stream."""
    from kaiji.streaming.incremental import incremental_extraction as run

    return run(spark, folder, state_root, tuple(requested))


# ---------------------------------------------------------------------------
# Catalog maintenance, samples and review
# ---------------------------------------------------------------------------

CATALOG_TABLE = "DocumentMetadata"


def catalog_rewind(spark: SparkSession, folder: str, day=None, store_root: str | None = None) -> DataFrame:
    """The catalog without rows on or after ``day``, stored as a new catalog version.

    The removed days then count as missing and are collected again.  Without
    ``day`` the start of the look-back window is used.
    """
    day = day or (LOOKBACK_END - dt.timedelta(days=LOOKBACK_DAYS - 1))
    kept = _read(spark, folder, T.CATALOG).filter(F.col("dateFile") < F.lit(str(day)).cast("date"))
    return _store(spark, store_root).replace(CATALOG_TABLE, kept)


def catalog_append(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The stored catalog with the fetched listings it lacks appended; only those are written."""
    from kaiji.sources import listings

    store = _store(spark, store_root)
    if store.read(CATALOG_TABLE) is None:
        store.replace(CATALOG_TABLE, _read(spark, folder, T.CATALOG))
    key = ["dateFile", "seqNumber", "docID"]
    known = store.read(CATALOG_TABLE).select(*key)
    return store.append(CATALOG_TABLE, listings.listing_ingest(_read(spark, folder, T.LISTINGS)).join(known, key, "left_anti"))


def sample_dataset(spark: SparkSession, folder: str, product: str = SAMPLE_PRODUCT, n: int = SAMPLE_SIZE) -> DataFrame:
    """Every fact-file column of the newest ``n`` filings carrying ``product``, tagged with the form.

    The raw material for writing a new extractor: the filings come from
    ``latest_filings`` and each one's first fact file is read whole.
    """
    chosen = latest_filings(spark, folder, product, n).select(
        F.col("docID").alias("docId"), "formCode", "ordinanceCode"
    ).distinct()
    landed = _read(spark, folder, T.ARCHIVES).join(chosen.select("docId").distinct(), "docId", "left_semi")
    facts = archives.sample_facts(landed)
    return facts.join(chosen, "docId", "inner")


def sample_export(spark: SparkSession, folder: str, product: str = SAMPLE_PRODUCT, n: int = SAMPLE_SIZE,
                  out_root: str | None = None) -> DataFrame:
    """Write ``sample_dataset`` as CSV with a header into ``<out>/<product>_dataset_<n>docs`` and read it back."""
    out = f"{out_root or fresh_dir(spark, 'samples')}/{product}_dataset_{n}docs"
    sample = sample_dataset(spark, folder, product, n)
    # Values are written exactly: no trimming of surrounding white space, and
    # text blocks with line breaks stay quoted.
    csv_options = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    sample.withColumn("otherColumns", F.to_json("otherColumns")).write.options(**csv_options).csv(out)
    return spark.read.options(multiLine=True, **csv_options).csv(out)


def matched_sample(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A few enriched major-shareholder rows with their filer codes, for review."""
    enriched = _linked(spark, folder)
    return (
        enriched.filter(F.col("matchedFilerCode").isNotNull())
        .orderBy(*HOLDER_KEY)
        .limit(n)
        .select(*HOLDER_KEY, "MajorShareholderName", "matchedFilerCode", "matchedSecCode", "matchMethod")
    )


# ---------------------------------------------------------------------------
# Name-resolution steps on their own, for review and tuning
# ---------------------------------------------------------------------------


def distinct_filers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (filerName, edinetCode, secCode) of filers with a code: the input of the name master."""
    return catalog.distinct_filers(_read(spark, folder, T.CATALOG))


def _tier(spark: SparkSession, folder: str, methods: list[str], label: str) -> DataFrame:
    """Lookup keys of the shareholder names that the cascade settled in the given tier."""
    resolved = resolve_names(spark, folder)
    return (
        resolved.filter(F.col("matchMethod").isin(methods))
        .select(
            "lookupKey",
            F.col("matchedFilerCode").alias("edinetCode"),
            F.col("matchedSecCode").alias("secCode"),
            F.lit(label).alias("method"),
        )
        .distinct()
    )


def _holder_keys(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Distinct non-empty lookup keys of the major-shareholder names, and the name master."""
    keys = alias_lookup(spark, folder).select("lookupKey").filter(F.col("lookupKey") != "").distinct()
    return keys, name_master(spark, folder)


def match_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Shareholder lookup keys equal to a filer key (directly or after an alias)."""
    keys, master = _holder_keys(spark, folder)
    return resolve.match_exact(keys, master)


def match_holdings_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Shareholder keys without an exact hit for which exactly one key + holding suffix is a filer key."""
    keys, master = _holder_keys(spark, folder)
    work_dir(spark)
    master = master.checkpoint()
    rest = keys.join(resolve.match_exact(keys, master).select("lookupKey"), "lookupKey", "left_anti")
    return resolve.match_suffix(rest, master)


def match_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Shareholder keys left by the exact and suffix tiers, linked to the most similar filer key."""
    return _tier(spark, folder, ["fuzzy"], "fuzzy")


def resolve_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct major-shareholder name with its key, lookup key, filer codes and tier."""
    return resolve.resolve_names(
        _read(spark, folder, T.MAJOR_HOLDERS), "MajorShareholderName", distinct_filers(spark, folder),
        _read(spark, folder, T.ALIASES),
    )


def keyed_upsert(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The stored enriched major-shareholder table after this run's links were upserted into it by key."""
    root = store_root or fresh_dir(spark, "products")
    enrich_major_shareholders(spark, folder, root)
    return _store(spark, root).read(ENRICHED_HOLDERS)


def custom_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """The generic enrichment hook on another name column: the holding entities of strategic holdings."""
    _, key = schemas.PRODUCTS["SpecifiedInvestment"]
    return enrich_table(spark, folder, T.STRATEGIC_HOLDINGS, "HoldingEntityName", list(key))
