"""Jobs over the fetch log of catalogue pages: versions, extraction, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.prices import digits_only
from vitrina.operators import pages as ops
from vitrina.operators.extract import Field, extract_with_selectors
from vitrina.session import export_dir, materialize, scratch_dir
from vitrina.sources.csv_export import export_csv
from vitrina.sources.tables import read_table


def _fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_pages")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_digests(_fetch_log(spark, data_dir))


def latest_page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every url, written as a table clustered by url."""
    current = ops.current_versions(_fetch_log(spark, data_dir)).select(
        "url", "page_id", "status", "fetched_at", "html", F.col("fetches").cast("long"))
    path = scratch_dir(spark, "current-pages")
    current.sortWithinPartitions("url").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def page_titles_static(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.page_titles(_current(spark, data_dir), normalize=False)


def page_title_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.page_titles(_current(spark, data_dir), normalize=True)


def explode_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cards_of(_current(spark, data_dir), "url", "page_id").select(
        "url", "page_id", "card_pos", "card_class")


def card_title_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cards_of(_current(spark, data_dir), "url").select("url", "card_pos", "title")


def card_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cards_of(_current(spark, data_dir), "url").select(
        "url", "card_pos", F.col("price_text"))


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = ops.extracted(ops.cards_of(_current(spark, data_dir), "url", "page_id"))
    return cards.select("url", "page_id", "card_pos", "item", "precio", "bad")


def skip_bad_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of good cards; bad cards go to a side table with their page.

    The cards are stored once, so writing the side table and reading the
    records parse each page a single time.
    """
    cards = materialize(ops.cards_of(_current(spark, data_dir), "url"))
    skipped = cards.filter(~ops.is_good_card()).select("url", "card_pos")
    skipped.write.mode("overwrite").parquet(scratch_dir(spark, "skipped-cards"))
    return (cards.filter(ops.is_good_card())
            .select("url", "card_pos", F.col("title").alias("item"), F.col("price_text").alias("precio")))


def skipped_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of ``skip_bad_cards``: the cards set aside, with their page."""
    cards = ops.cards_of(_current(spark, data_dir), "url")
    return cards.filter(~ops.is_good_card()).select("url", "card_pos")


def require_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.pages_without_cards(_current(spark, data_dir))


def extraction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.extraction_counts(_current(spark, data_dir))


def bad_card_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bad_card_reasons(_current(spark, data_dir))


def next_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.next_links(_current(spark, data_dir))


def mojibake_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mojibake_pages(_current(spark, data_dir))


def dead_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _fetch_log(spark, data_dir)
    return ops.dead_next_links(ops.current_digests(log), log)


def fetch_status_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fetch_status_by_host(_fetch_log(spark, data_dir))


def unfetched_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unfetched_jobs(read_table(spark, data_dir, "crawl_jobs"), _fetch_log(spark, data_dir))


def shared_start_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = read_table(spark, data_dir, "crawl_jobs")
    return (jobs.groupBy("url")
            .agg(F.count(F.lit(1)).alias("jobs"), F.countDistinct("categoria").alias("categorias"),
                 F.min("job_id").alias("first_job"))
            .filter(F.col("jobs") >= 2))


def refetch_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.refetch_price_changes(_fetch_log(spark, data_dir))


def price_drift_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cards whose price changed since the fetch before, by site and
    week, to catch sites that reprice or break."""
    return ops.price_drift(_fetch_log(spark, data_dir))


def site_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current prices of titles sold at several sites: cheapest and dearest."""
    return ops.site_prices(_current(spark, data_dir))


def title_truncation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visible titles are cut, by site, to confirm that the title
    attribute is the full one."""
    return ops.title_truncation(_current(spark, data_dir))


# Selector template of the generic name/value export.
CONTAINER = ".product_pod"
NAME_FIELD = Field(("h3",))
VALUE_FIELD = Field((".price_color",))


def selectors_to_csv(spark: SparkSession, data_dir: str, container: str = CONTAINER,
                     name: Field = NAME_FIELD, value: Field = VALUE_FIELD) -> DataFrame:
    """Name and digits-only value of every container, exported as CSV; returns the rows.

    Works from selectors: each container of every current page gives a row
    with the rendered name text and the digits of the rendered value text;
    a container lacking either element is skipped.  Pages are parsed where
    they are scanned and the current versions kept by a semi-join on page
    ids chosen from the narrow fetch columns, so the HTML is never shuffled.
    The rows are stored once, then exported and returned from the stored
    copy, so the pages are parsed a single time.
    """
    log = _fetch_log(spark, data_dir)
    current_ids = ops.pick_current(log.select("page_id", "url", "fetched_at")).select("page_id")
    found = extract_with_selectors(log.filter(F.col("html").isNotNull()).select("page_id", "html"),
                                   container, {"variable_nombre": name, "value_text": value},
                                   keep=("page_id",))
    rows = materialize(found.join(current_ids, "page_id", "left_semi").filter(F.col("error").isNull()).select(
        "variable_nombre", digits_only("value_text").alias("variable_valor"), F.lit(1.0).alias("status")))
    export_csv(rows, export_dir(spark, "selectors_csv"))
    return rows


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs that need no HTML parsing.

_CURRENT = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn,
                      count(*) OVER (PARTITION BY url) AS fetches
               FROM catalog_pages) WHERE rn = 1"""
_HOST = r"lower(regexp_replace(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''))"

LATEST_PAGE_VERSIONS_SQL = f"SELECT url, page_id, status, fetched_at, html, fetches FROM ({_CURRENT})"
FETCH_STATUS_BY_HOST_SQL = f"""
SELECT {_HOST} AS host, status, count(*) AS fetches, count(DISTINCT url) AS urls,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM catalog_pages GROUP BY 1, 2"""
UNFETCHED_JOBS_SQL = f"""
SELECT j.job_id, j.url,
       CASE WHEN c.page_id IS NULL THEN 'missing' WHEN c.html IS NULL THEN 'failed' ELSE 'error' END AS state,
       c.status
FROM crawl_jobs j LEFT JOIN ({_CURRENT}) c ON j.url = c.url
WHERE c.page_id IS NULL OR c.html IS NULL OR c.status IS NULL OR c.status <> 200"""
SHARED_START_URLS_SQL = """
SELECT url, count(*) AS jobs, count(DISTINCT categoria) AS categorias, min(job_id) AS first_job
FROM crawl_jobs GROUP BY url HAVING count(*) >= 2"""
