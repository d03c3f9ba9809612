"""Waste open-data portal: landed pages -> links -> download manifest.

Landed table ``portal_pages`` holds one row per fetch of a URL.  A dataset
index page links to yearly resource pages (site-relative hrefs); each
resource page links to downloadable files.  The jobs follow those links over
the landed pages instead of over the network and list the files to fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from munitab import catalog
from munitab.functions.columns import concat_url, download_file_name
from munitab.operators.markup import page_links
from munitab.operators.ranking import global_row_number
from munitab.operators.tables import latest_id_per_key
from munitab.session import checkpointing
from munitab.sources.landed import read_table


def latest_pages(pages: DataFrame) -> DataFrame:
    """Current version of each URL: its newest fetch with a body.

    (url, page_id, fetched_at, html, n_fetches); n_fetches counts every fetch
    of the URL, failed ones included.  The choice is made on narrow columns;
    bodies join back by page_id.
    """
    counts = pages.groupBy("url").agg(F.count(F.lit(1)).alias("n_fetches"))
    winners = latest_id_per_key(pages, ["url"], "fetched_at", "page_id",
                                where=F.col("html").isNotNull()).where(F.col("page_id").isNotNull())
    bodies = pages.select("page_id", "html").where(F.col("html").isNotNull())
    return (winners.join(counts, "url").join(bodies, "page_id")
            .select("url", "page_id", "fetched_at", "html", "n_fetches"))


def current_links(latest: DataFrame) -> DataFrame:
    """(url, page_id, link_no, href): every link of each URL's current page."""
    return page_links(latest, keep=("url", "page_id"))


def resource_links(links: DataFrame, base: str = catalog.PORTAL_BASE,
                   pattern: str = catalog.RESOURCE_LINK_PATTERN) -> DataFrame:
    """(index_url, index_page_id, link_no, href, resource_url) from index pages.

    Index pages are current pages whose URL has no '/resource/'; their
    matching site-relative links are resolved against ``base``.
    """
    index = links.where(~F.col("url").contains("/resource/"))
    return (index.where(F.col("href").rlike(pattern))
            .select(F.col("url").alias("index_url"), F.col("page_id").alias("index_page_id"),
                    "link_no", "href", concat_url(base, "href").alias("resource_url")))


def file_links(links: DataFrame, pattern: str = catalog.DATA_FILE_LINK_PATTERN) -> DataFrame:
    """(url, file_no, file_url): data-file links of each page, numbered in page order.

    Numbering is a window per page, and a page holds a bounded set of links.
    """
    files = links.where(F.col("href").rlike(pattern))
    numbered = files.withColumn("file_no", F.row_number().over(
        Window.partitionBy("page_id").orderBy("link_no")).cast("int"))
    return numbered.select("url", "file_no", F.col("href").alias("file_url"))


def followed_from_links(links: DataFrame, base: str = catalog.PORTAL_BASE) -> DataFrame:
    """Each resource link of an index page joined to its target page's file links."""
    res = resource_links(links, base)
    files = file_links(links)
    return (res.join(files, res["resource_url"] == files["url"])
            .select("index_url", "index_page_id", "link_no", "resource_url", "file_no", "file_url"))


def followed_links(latest: DataFrame, base: str = catalog.PORTAL_BASE) -> DataFrame:
    """Follow links over the current version of every landed page.

    Index links and file links are two readings of one table of links, so the
    pages are parsed once and their links, without the bodies, stored first.
    """
    checkpointing(latest.sparkSession)
    links = current_links(latest)
    wanted = (F.col("href").rlike(catalog.RESOURCE_LINK_PATTERN)
              | F.col("href").rlike(catalog.DATA_FILE_LINK_PATTERN))
    return followed_from_links(links.where(wanted).checkpoint(), base)


def first_seen_links(followed: DataFrame) -> DataFrame:
    """(file_url, first_seen): distinct file links ranked by first occurrence.

    Occurrences are ordered by index page id, link number and file number.
    Each URL's first occurrence is an aggregate; ranking the distinct URLs is
    a distributed global sort, never a single-task window.
    """
    first = (followed.groupBy("file_url")
             .agg(F.min(F.struct("index_page_id", "link_no", "file_no")).alias("pos")))
    ranked = global_row_number(first, [F.col("pos"), F.col("file_url")], "first_seen")
    return ranked.select("file_url", F.col("first_seen").cast("int").alias("first_seen"))


def manifest(followed: DataFrame, folder: str = catalog.DOWNLOAD_FOLDER) -> DataFrame:
    """Distinct file URLs with their saved name and destination path."""
    urls = followed.select(F.col("file_url").alias("url")).distinct()
    name = download_file_name("url")
    return urls.select("url", name.alias("file_name"),
                       F.when(name.isNotNull(), F.concat(F.lit(folder), name)).alias("dest_path"))


def path_suffixes(paths: DataFrame, col: str = "file_path") -> DataFrame:
    """Every path and each of its tails after a '/' ('a/b/c' -> 'a/b/c', 'b/c', 'c')."""
    parts = F.split(F.col(col), "/")
    tails = F.transform(F.sequence(F.lit(1), F.size(parts)),
                        lambda i: F.array_join(F.slice(parts, i, F.size(parts) - i + 1), "/"))
    return paths.select(F.explode(tails).alias("tail")).distinct()


def worklist(manifest_rows: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Manifest files with a name that no downloaded path equals or ends with."""
    have = path_suffixes(downloaded.select("file_path"))
    todo = manifest_rows.where(F.col("file_name").isNotNull())
    return (todo.join(have, todo["file_name"] == have["tail"], "left_anti")
            .select("url", "file_name"))


# ------------------------------------------------------------------ jobs

def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_pages(read_table(spark, tables_dir, "portal_pages"))


def portal_latest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _latest(spark, tables_dir)


def html_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of every landed page with a body, in document order."""
    return page_links(read_table(spark, tables_dir, "portal_pages").select("page_id", "html"))


def resource_page_links(spark: SparkSession, tables_dir: str,
                        base: str = catalog.PORTAL_BASE) -> DataFrame:
    return resource_links(current_links(_latest(spark, tables_dir)), base).select(
        "index_url", "link_no", "href", "resource_url")


def follow_links(spark: SparkSession, tables_dir: str, base: str = catalog.PORTAL_BASE) -> DataFrame:
    return followed_links(_latest(spark, tables_dir), base).select(
        "index_url", "link_no", "resource_url", "file_no", "file_url")


def distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_seen_links(followed_links(_latest(spark, tables_dir)))


def download_file_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved file name of every distinct link href of the landed pages."""
    hrefs = html_links(spark, tables_dir).select("href").distinct()
    return hrefs.select("href", download_file_name("href").alias("file_name"))


def download_manifest(spark: SparkSession, tables_dir: str, base: str = catalog.PORTAL_BASE,
                      folder: str = catalog.DOWNLOAD_FOLDER) -> DataFrame:
    return manifest(followed_links(_latest(spark, tables_dir), base), folder)


def download_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest files not yet among the downloaded files, to resume downloading."""
    return worklist(download_manifest(spark, tables_dir),
                    read_table(spark, tables_dir, "waste_files").select("file_path"))


# ------------------------------------------------------------------ reference SQL
# Plain SQL of what a job returns, over the landed tables as views; tests run
# it in DuckDB and compare.

LATEST_PAGES_SQL = """
WITH w AS (
  SELECT url, page_id, fetched_at, html,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM portal_pages WHERE html IS NOT NULL),
n AS (SELECT url, count(*) AS n_fetches FROM portal_pages GROUP BY url)
SELECT w.url, w.page_id, w.fetched_at, w.html, n.n_fetches
FROM w JOIN n USING (url) WHERE w.rn = 1
"""
