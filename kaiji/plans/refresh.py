"""The regular refresh from landed files: catalog, major shareholders, links to filers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kaiji.operators import catalog, resolve
from kaiji.plans.jobs import CATALOG_TABLE, HOLDER_KEY
from kaiji.sources import landed, listings
from kaiji.sources.store import ProductStore, stored
from kaiji.streaming.incremental import HOLDERS, extract_landed

LINKED = "LinkedMajorShareholders"


def disclosure_refresh(spark: SparkSession, landing: str, filings: DataFrame, store_root: str) -> DataFrame:
    """Bring the stored disclosures up to date with the files in ``landing`` and return the linked shareholders.

    The catalog starts from ``filings`` and takes in the fetched listings; new
    archives are extracted against it, and those that fail are kept with their
    reasons; every holder's name is resolved to a filer.  Names are resolved
    again only when the catalog's filers changed; otherwise only new holders
    are.  All tables stay under ``store_root``, and a run over the same files
    changes none of them.  Bad listings and archives give no rows and do not
    stop the run.
    """
    store = ProductStore(spark, store_root)
    if store.read(CATALOG_TABLE) is None:
        store.replace(CATALOG_TABLE, filings)
    before = catalog.distinct_filers(store.read(CATALOG_TABLE))
    fetched = listings.listing_ingest(landed.read_listings(spark, landing))
    current = store.merge(CATALOG_TABLE, fetched, listings.CATALOG_KEY)
    filers = catalog.distinct_filers(current)
    archives = landed.stream_archives(spark, landing)
    holders = extract_landed(spark, archives, current, landed.read_forms(spark, landing), f"{store_root}/extraction", (HOLDERS,))
    linked = store.read(LINKED)
    if linked is not None and _same_rows(before, filers):
        holders = stored(holders.exceptAll(linked.select(*holders.columns)), "new-shareholders")
        if holders.isEmpty():
            return linked
    found = resolve.enrich(holders, "MajorShareholderName", filers, landed.read_aliases(spark, landing))
    return store.merge(LINKED, found, HOLDER_KEY)


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables of distinct rows are equal."""
    return a.subtract(b).isEmpty() and b.subtract(a).isEmpty()
