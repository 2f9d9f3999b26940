"""Crawl jobs over stored pages: bounded category crawls, loads and chain checks.

Every job here parses the current pages once (``prepared_pages``) and then
works on the compact link table and card structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.prices import parse_price
from vitrina.functions.values import utc_text
from vitrina.operators import crawl as ops
from vitrina.operators.extract import SELECTORS
from vitrina.operators.loading import LoadResult, load_tallied
from vitrina.operators.records import with_strict_price
from vitrina.operators.reports import market_report as rank_categories
from vitrina.operators.requests import crawl_by_requests, stored_answers
from vitrina.operators.requests import crawl_with_selectors as crawl_shops
from vitrina.operators.chains import PageGraph
from vitrina.plans.record_jobs import load_records
from vitrina.session import collection_dir, export_dir, materialize, scratch_dir
from vitrina.sources.collections import Store, append_collection, read_collection
from vitrina.sources.csv_export import export_csv
from vitrina.sources.fetch import fetch_pages
from vitrina.sources.tables import BOOK_DOCS, read_table

MAX_PAGES = 3
STRICT_METADATA = "Capturado via Selenium"
BOOK_LOAD_FIELDS = ["item", "valor", "categoria", "pagina", "grupo", "fecha_captura"]
SCRAPE_LOAD_FIELDS = ["identificador", "valor", "fecha_captura", "grupo"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    jobs = read_table(spark, data_dir, "crawl_jobs")
    links, parsed = ops.prepared_pages(read_table(spark, data_dir, "catalog_pages"))
    return jobs, links, parsed


def crawl_paginated(spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES) -> DataFrame:
    """Pages with cards that each crawl job reaches in at most ``max_pages``."""
    jobs = read_table(spark, data_dir, "crawl_jobs")
    links, _ = ops.prepared_pages(read_table(spark, data_dir, "catalog_pages"), with_cards=False)
    return ops.crawl(jobs, links, max_pages).select(
        "job_id", "pagina", "url", "page_id", "categoria", "grupo")


class Crawl:
    """One parse of the pages and one crawl per distinct start url.

    ``cards`` holds the cards each start url's crawl reaches (column
    ``start``); ``for_jobs`` fans per-start rows out to the jobs.
    """

    def __init__(self, spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES):
        self.jobs, self.links, self.parsed = _inputs(spark, data_dir)
        self.chain = ops.crawl_starts(ops.distinct_starts(self.jobs), self.links, max_pages)
        self.cards = ops.crawl_cards(self.chain, self.parsed)

    def for_jobs(self, per_start: DataFrame) -> DataFrame:
        return ops.for_jobs(self.jobs, per_start)


def _first_bad_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Crawl(spark, data_dir)
    return run.for_jobs(ops.until_first_bad(run.cards))


def stop_at_first_bad_card(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _first_bad_cut(spark, data_dir)
    return kept.select("job_id", "pagina", "card_pos", F.col("title").alias("item"),
                       F.col("price_text").alias("precio"))


def catalog_prices_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles with strictly parsed prices; fails on the first unreadable price."""
    priced = with_strict_price(_first_bad_cut(spark, data_dir), "price_text", "valor")
    return priced.select("job_id", "pagina", "card_pos", F.col("title").alias("identificador"),
                         "valor", F.lit(STRICT_METADATA).alias("metadata"))


def catalog_records(run: Crawl) -> DataFrame:
    """Tagged scrape records: crawl to the first bad card, lenient prices."""
    kept = run.for_jobs(ops.until_first_bad(run.cards))
    return (kept.select("job_id", "pagina", "card_pos", F.col("title").alias("identificador"),
                        F.col("price_text").alias("precio"),
                        parse_price("price_text").alias("valor"),
                        utc_text("fetched_at").alias("fecha_captura"), "grupo")
            .withColumn("loaded", F.col("valor").isNotNull()))


def category_records(run: Crawl) -> DataFrame:
    """Category records: bad cards skipped, tagged with the job and page number."""
    good = ops.good_cards(run.cards).select(
        "start", "pagina", "card_pos", F.col("title").alias("item"), F.col("price_text").alias("precio"),
        parse_price("price_text").alias("valor"), utc_text("fetched_at").alias("fecha_captura"))
    return (run.for_jobs(good)
            .select("job_id", "pagina", "card_pos", "item", "precio", "valor", "categoria", "grupo",
                    "fecha_captura")
            .withColumn("loaded", F.col("valor").isNotNull()))


def load_catalog(run: Crawl, store: Store) -> tuple[DataFrame, LoadResult]:
    """Append accepted scrape records; rejects keep their raw price."""
    records = materialize(catalog_records(run))
    result = load_tallied(records, store, "scrape_docs", SCRAPE_LOAD_FIELDS, rejects_store=store,
                          reject_fields=["job_id", "pagina", "card_pos", "identificador", "precio"])
    return records, result


def load_category(run: Crawl, store: Store) -> tuple[DataFrame, LoadResult]:
    """Append accepted category records; skipped cards are logged with their page."""
    records = materialize(category_records(run))
    skipped = run.for_jobs(run.cards.filter(~(F.col("has_link") & F.col("price_text").isNotNull()))
                           .select("start", "pagina", "url", "page_id", "card_pos"))
    skipped.select("job_id", "pagina", "url", "page_id", "card_pos").write.mode("append") \
        .parquet(f"{store.root}/skipped_cards" if store.root else scratch_dir(run.jobs.sparkSession, "skipped"))
    result = load_tallied(records, store, "book_docs", BOOK_LOAD_FIELDS, rejects_store=store,
                          reject_fields=["job_id", "pagina", "card_pos", "item", "precio"])
    return records, result


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store("parquet", collection_dir(spark, data_dir, "catalog"))
    records, _ = load_catalog(Crawl(spark, data_dir), store)
    return records


def category_load(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store("parquet", collection_dir(spark, data_dir, "category"))
    records, _ = load_category(Crawl(spark, data_dir), store)
    return records


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded and failed counts of a category load; skipped cards in neither."""
    store = Store("parquet", collection_dir(spark, data_dir, "category"))
    _, result = load_category(Crawl(spark, data_dir), store)
    return spark.createDataFrame([(result.succeeded, result.failed)], "succeeded BIGINT, failed BIGINT")


def pages_to_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl and load every category, then rank the loaded records' categories."""
    store = Store("parquet", collection_dir(spark, data_dir, "category"))
    records, _ = load_category(Crawl(spark, data_dir), store)
    return rank_categories(records.filter(F.col("loaded")))


def report_after_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load crawled pages and waiting records into a copy of the book collection,
    then rank the categories of that same collection.

    Each load leaves its succeeded and failed counts in ``book_docs_loads``.
    """
    store = Store("parquet", scratch_dir(spark, "books-after-loads"))
    append_collection(read_table(spark, data_dir, "book_docs"), store, "book_docs")
    load_category(Crawl(spark, data_dir), store)
    load_records(read_table(spark, data_dir, "pending_records"), store)
    return rank_categories(read_collection(spark, store, "book_docs", BOOK_DOCS))


def crawl_by_fetching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl as on the web, the stored pages answering each request."""
    answers = stored_answers(read_table(spark, data_dir, "catalog_pages"))
    pages = crawl_by_requests(read_table(spark, data_dir, "crawl_jobs"), answers, scratch_dir(spark, "fetch-log"), MAX_PAGES)
    return pages.select("job_id", "pagina", "url", "status", "html", "error", "cards")


def crawl_live(jobs: DataFrame, max_pages: int = MAX_PAGES, **options) -> DataFrame:
    """Crawl live sites from each job's ``url``.

    ``options`` go to ``fetch_pages``: user agent, timeout, delay and lanes.
    """
    return crawl_by_requests(jobs, lambda urls: fetch_pages(urls, **options), scratch_dir(jobs.sparkSession, "fetch-log"), max_pages)


def crawl_with_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of shops of any layout, by each job's own selectors.

    The rows are also exported as CSV, and jobs that captured nothing are
    listed in a table with their selectors, which may need mending.
    """
    jobs = read_table(spark, data_dir, "shop_jobs")
    rows = materialize(crawl_shops(jobs, read_table(spark, data_dir, "shop_pages"), MAX_PAGES))
    export_csv(rows, export_dir(spark, "shop_products_csv"))
    (jobs.join(rows.select("job_id").distinct(), "job_id", "left_anti").select("job_id", "url", *SELECTORS)
     .write.parquet(scratch_dir(spark, "jobs-without-records")))
    return rows


def job_crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl job: pages, cards, records, loaded and rejected of its crawl.

    Tallies are taken once per start url and then given to each job.
    """
    run = Crawl(spark, data_dir)
    per_page = run.chain.groupBy("start").agg(F.count(F.lit(1)).alias("pages"),
                                              F.sum("n_cards").alias("cards"))
    good = ops.good_cards(run.cards)
    per_record = good.groupBy("start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(parse_price("price_text").isNotNull()).alias("loaded"))
    tallies = per_page.join(per_record, "start", "left")
    out = (run.jobs.select("job_id", F.col("url").alias("start")).join(tallies, "start", "left")
           .na.fill(0, ["pages", "cards", "records", "loaded"]))
    return out.select("job_id", F.col("pages").cast("long"), F.col("cards").cast("long"),
                      F.col("records").cast("long"), F.col("loaded").cast("long"),
                      (F.col("records") - F.col("loaded")).cast("long").alias("rejected"))


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, PageGraph]:
    jobs = read_table(spark, data_dir, "crawl_jobs").select("job_id", F.col("url").alias("start"))
    links, _ = ops.prepared_pages(read_table(spark, data_dir, "catalog_pages"), with_cards=False)
    return jobs, PageGraph(links)


def chain_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and end of each job's chain, followed without a page limit."""
    jobs, graph = _graph(spark, data_dir)
    return jobs.join(graph.chain_ends(jobs.select("start").distinct()), "start").select("job_id", "chain_pages", "ends")


def chain_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose chain runs into a cycle, where it enters and how long it is."""
    jobs, graph = _graph(spark, data_dir)
    ends = graph.chain_ends(jobs.select("start").distinct()).where("ends = 'cycle'")
    return jobs.join(ends, "start").select("job_id", "cycle_url", "cycle_length")


def reachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages reachable from any job, with least depth and job count."""
    jobs, graph = _graph(spark, data_dir)
    return graph.reached(jobs.groupBy("start").agg(F.countDistinct("job_id").alias("jobs")))
