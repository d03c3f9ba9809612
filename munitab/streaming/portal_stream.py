"""Portal pages as a stream: keep the download manifest current.

Pages land in any order.  Each micro-batch extracts the links of the URLs for
which it brought a newer page and stores them; no page body is kept.  The
manifest is then derived from the links of every URL's current page, so a
resource page that landed before its index page contributes as soon as the
index page arrives, and a newer fetch of a URL replaces what the older one
contributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from munitab import catalog
from munitab.operators.markup import page_links
from munitab.plans.portal import followed_from_links, manifest
from munitab.session import fresh_path
from munitab.sources.landed import stream_table
from munitab.streaming.page_store import PageStore, run_available


def link_store(folder: str) -> PageStore:
    return PageStore(folder, "url string", "page_id bigint, link_no int, href string")


def portal_links_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        base: str = catalog.PORTAL_BASE, folder: str = catalog.DOWNLOAD_FOLDER,
                        max_files: int | None = None) -> DataFrame:
    """Run (or resume) link extraction over arriving pages; return the current manifest."""
    out_dir = out_dir or fresh_path(spark, "portal-stream")
    store = link_store(f"{out_dir}/links")
    stream = stream_table(spark, tables_dir, "portal_pages", max_files).where("html is not null")

    def add(batch: DataFrame, batch_id: int) -> None:
        store.add(batch.select("url", "page_id", "fetched_at"), batch, batch_id, page_links)

    run_available(stream.writeStream.foreachBatch(add), f"{out_dir}/_checkpoint")
    store.compact(spark)
    return manifest(followed_from_links(store.rows(spark).select("url", "page_id", "link_no", "href"), base), folder)
