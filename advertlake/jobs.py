"""Runnable jobs: each takes a session and a folder of raw tables
(``listing_snapshots``, ``description_scrapes``, ``skill_replies``,
``search_pages``, ``advert_html``, ``skill_terms``, one Parquet table each)
and returns the job's result as a DataFrame.

Jobs that read only raw history build every layer they need as one lazy plan
(a first full load). Jobs whose point is writing (loads, maintenance,
streaming) write under the session's shared checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertlake.operators.relational import latest_rows
from advertlake.plans import analyses, history, layers, market, measures, quality, seekers, vocabulary
from advertlake.plans import calendar as cal
from advertlake.plans.build import Raw, Silver, star_from_folder
from advertlake.plans.star import newest_titles
from advertlake.sources.tables import read_table


def _silver(spark: SparkSession, folder: str) -> Silver:
    return Silver.from_raw(Raw.read(spark, folder))


# ---------------------------------------------------------------------------
# Layers and star schema


def silver_listings(spark: SparkSession, folder: str) -> DataFrame:
    return layers.silver_listings(read_table(spark, folder, "listing_snapshots"))


def silver_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return layers.silver_descriptions(layers.bronze_descriptions(read_table(spark, folder, "description_scrapes")))


def silver_skills(spark: SparkSession, folder: str) -> DataFrame:
    return layers.silver_skills(layers.bronze_skills(read_table(spark, folder, "skill_replies")))


def bronze_descriptions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return layers.bronze_descriptions(read_table(spark, folder, "description_scrapes"))


def bronze_skills_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return layers.bronze_skills(read_table(spark, folder, "skill_replies"))


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_folder(spark, folder).dim_category


def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_folder(spark, folder).dim_company


def dim_contract_type(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_folder(spark, folder).dim_contract_type


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_folder(spark, folder).dim_location


def dim_skill(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_folder(spark, folder).dim_skill


def dim_job_description(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_folder(spark, folder).dim_job_description


def bridge_job_skill(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_folder(spark, folder).bridge_job_skill


def fact_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_folder(spark, folder).fact


def date_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return cal.date_hierarchy(star_from_folder(spark, folder).fact, "extraction_date_day")


def report_fact_import(spark: SparkSession, folder: str) -> DataFrame:
    return measures.report_fact(star_from_folder(spark, folder))


def denormalized_listing_view(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.denormalized_view(star_from_folder(spark, folder))


# ---------------------------------------------------------------------------
# Analyses


def high_salary_skills(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.high_salary_skills(star_from_folder(spark, folder))


def readvertised_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.readvertised_jobs(star_from_folder(spark, folder))


def salary_percent_rank(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.salary_percent_rank(star_from_folder(spark, folder))


def job_skill_titles(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.job_skill_titles(star_from_folder(spark, folder))


def advert_runs(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.advert_runs(star_from_folder(spark, folder))


def skill_demand_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.skill_demand_ranking(star_from_folder(spark, folder))


def salary_by_skill(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.salary_by_skill(star_from_folder(spark, folder))


def skill_salary_premium(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.skill_salary_premium(star_from_folder(spark, folder))


def salary_disclosure_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return market.salary_disclosure_by_company(read_table(spark, folder, "listing_snapshots"))


def openings_by_state_and_skill(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.openings_by_state_and_skill(star_from_folder(spark, folder))


def skill_demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.skill_demand_trend(star_from_folder(spark, folder))


def weekly_salary_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.weekly_salary_trend(star_from_folder(spark, folder))


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.skill_cooccurrence(_silver(spark, folder).skills)


def advert_versions(spark: SparkSession, folder: str) -> DataFrame:
    return seekers.advert_versions(silver_listings(spark, folder))


def skills_worth_learning(spark: SparkSession, folder: str) -> DataFrame:
    """The next skill to learn for a data engineer with the usual tools."""
    held = ["python", "sql", "spark", "aws", "docker", "git", "airflow", "etl"]
    return seekers.skills_worth_learning(star_from_folder(spark, folder), held)


def search_open_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Recent openings for Python and SQL whose text speaks of the cloud."""
    return seekers.search_open_jobs(star_from_folder(spark, folder), ["python", "sql"], ["cloud"])


def ranked_advert_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 current openings that fit Kafka pipelines on AWS best."""
    from advertlake.plans import search
    index = _warehouse(spark, "text-index")
    search.index_texts(index, silver_descriptions(spark, folder).select("id", F.col("job_description").alias("text")))
    openings = read_table(spark, folder, "listing_snapshots").select("id", F.to_date("extraction_time_utc").alias("day"))
    return search.ranked_search(index, ["kafka", "aws", "pipelines"], latest_rows(openings, "day"))


def listing_view_as_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return history.listing_view_as_of_day(star_from_folder(spark, folder).fact, silver_listings(spark, folder),
                                          read_table(spark, folder, "description_scrapes"))


def pay_against_peers(spark: SparkSession, folder: str) -> DataFrame:
    return market.pay_against_peers(silver_listings(spark, folder))


def advert_survival(spark: SparkSession, folder: str) -> DataFrame:
    return market.advert_survival(silver_listings(spark, folder))


def latest_listing_per_job(spark: SparkSession, folder: str) -> DataFrame:
    return market.latest_listing_per_job(read_table(spark, folder, "listing_snapshots"))


def salary_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return market.salary_revisions(read_table(spark, folder, "listing_snapshots"))


def daily_advert_churn(spark: SparkSession, folder: str) -> DataFrame:
    return market.daily_advert_churn(read_table(spark, folder, "listing_snapshots"))


def advert_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    return market.advert_lifetime(silver_listings(spark, folder))


def first_seen_delay(spark: SparkSession, folder: str) -> DataFrame:
    return market.first_seen_delay(silver_listings(spark, folder))


def top_hiring_companies(spark: SparkSession, folder: str) -> DataFrame:
    return market.top_hiring_companies(silver_listings(spark, folder))


def approx_distinct_companies_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return market.approx_distinct_companies_by_day(silver_listings(spark, folder))


def approx_salary_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return market.approx_salary_quantiles_by_category(read_table(spark, folder, "listing_snapshots"))


def job_families(spark: SparkSession, folder: str) -> DataFrame:
    """Every advert with the family of its newest title."""
    from advertlake.plans import families
    return families.job_families(newest_titles(silver_listings(spark, folder)))


def skills_by_job_family(spark: SparkSession, folder: str) -> DataFrame:
    from advertlake.plans import families
    return families.skills_by_job_family(job_families(spark, folder), silver_skills(spark, folder))


def reposted_adverts(spark: SparkSession, folder: str) -> DataFrame:
    return market.reposted_adverts(silver_listings(spark, folder))


# ---------------------------------------------------------------------------
# Report measures


def openings_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return measures.openings_by_company(star_from_folder(spark, folder))


def average_salary_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return measures.average_salary_by_category(star_from_folder(spark, folder))


def median_salary_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return measures.median_salary_by_state(star_from_folder(spark, folder))


def salary_shown_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return measures.salary_shown_share_by_category(star_from_folder(spark, folder))


def latest_salary_range_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    return measures.latest_salary_range_by_contract(star_from_folder(spark, folder))


def skill_mentions_by_category(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return measures.skill_mentions_by_category(star, analyses.job_skill_titles(star))


def new_ads_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return measures.new_ads_by_day(star_from_folder(spark, folder))


def max_salary_rank_by_category(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return measures.max_salary_rank_by_category(star, analyses.salary_percent_rank(star))


def date_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    return measures.date_drilldown(star_from_folder(spark, folder))


def creation_date_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    return measures.creation_date_drilldown(star_from_folder(spark, folder))


def report_filter_choices(spark: SparkSession, folder: str) -> DataFrame:
    """What the report offers for technology jobs that ask for Python."""
    return seekers.report_filter_choices(star_from_folder(spark, folder), {"category": ["Technology "]}, ["python"])


def report_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The report in the third quarter of 2024, for adverts created in July that ask for Python."""
    star = star_from_folder(spark, folder)
    filters = {"extraction_year_number": [2024], "extraction_quarter_of_year": [3],
               "ad_creation_year_number": [2024], "ad_creation_month_of_year": [7]}
    return measures.report_measures(star, analyses.job_skill_titles(star), analyses.salary_percent_rank(star), filters, ["python"])


def market_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """The second quarter, the turn to summer and August, from stored day summaries."""
    from advertlake.plans import periods
    star = star_from_folder(spark, folder)
    stretches = [(dt.date(2024, 4, 1), dt.date(2024, 6, 30)), (dt.date(2024, 6, 15), dt.date(2024, 7, 14)), (dt.date(2024, 8, 1), dt.date(2024, 8, 29))]
    return periods.market_by_period(periods.add_new_days(_warehouse(spark, "market-days"), star.fact), star.dim_category, stretches)


def new_ads_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return measures.new_ads_moving_average(star_from_folder(spark, folder))


def new_ads_momentum_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return measures.new_ads_momentum_by_category(star_from_folder(spark, folder))


def skill_filtered_openings(spark: SparkSession, folder: str) -> DataFrame:
    return measures.skill_filtered_openings(star_from_folder(spark, folder))


# ---------------------------------------------------------------------------
# Data checks


def check_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_dimension_keys(star_from_folder(spark, folder))


def check_grain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_grains(star_from_folder(spark, folder), read_table(spark, folder, "listing_snapshots"))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(star_from_folder(spark, folder))


def check_coverage(spark: SparkSession, folder: str) -> DataFrame:
    raw = Raw.read(spark, folder)
    return quality.check_coverage(raw.listings, raw.descriptions, raw.replies)


def check_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_bridge(star_from_folder(spark, folder))


def reconcile_bronze_silver(spark: SparkSession, folder: str) -> DataFrame:
    listings = read_table(spark, folder, "listing_snapshots")
    return quality.reconcile_bronze_silver(listings, layers.silver_listings(listings))


def reconcile_silver_fact(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return quality.reconcile_silver_fact(silver_listings(spark, folder), star.fact)


def run_checks(spark: SparkSession, folder: str) -> DataFrame:
    raw = Raw.read(spark, folder)
    star = star_from_folder(spark, folder)
    return quality.run_checks(star, raw.listings, raw.descriptions, raw.replies,
                              layers.silver_listings(raw.listings))


def advert_ids_from_urls(spark: SparkSession, folder: str) -> DataFrame:
    from advertlake.plans import maintenance
    return maintenance.advert_ids_from_urls(read_table(spark, folder, "advert_html"))


# ---------------------------------------------------------------------------
# Graphs and similarity


def repost_chains(spark: SparkSession, folder: str) -> DataFrame:
    from advertlake.plans import graphs
    return graphs.repost_chains(reposted_adverts(spark, folder))


def skill_centrality(spark: SparkSession, folder: str) -> DataFrame:
    from advertlake.plans import graphs
    pairs = skill_cooccurrence(spark, folder)
    ranks = graphs.weighted_pagerank(pairs, "skill_a", "skill_b", "jobs")
    return ranks.select(F.col("node").alias("skill"), "score")


def near_duplicate_adverts(spark: SparkSession, folder: str) -> DataFrame:
    from advertlake.plans import similarity
    texts = silver_descriptions(spark, folder).select("id", F.col("job_description").alias("text"))
    return similarity.near_duplicates(texts)


# ---------------------------------------------------------------------------
# Models


def salary_estimate_model(spark: SparkSession, folder: str) -> DataFrame:
    from advertlake.plans import models
    current = market.latest_listing_per_job(read_table(spark, folder, "listing_snapshots"),
                                            extra=["salary_is_predicted"])
    return models.salary_estimates(current, silver_skills(spark, folder))


def skill_tagger_model(spark: SparkSession, folder: str) -> DataFrame:
    from advertlake.plans import models
    texts = silver_descriptions(spark, folder).select("id", F.col("job_description").alias("text"))
    return models.skill_tagger_evaluation(texts, silver_skills(spark, folder))


# ---------------------------------------------------------------------------
# Ingestion and enrichment


def stage_listings_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    from advertlake.sources.pages import stage_listings
    return stage_listings(read_table(spark, folder, "search_pages")).listings


def clean_listings_from_objects(spark: SparkSession, folder: str) -> DataFrame:
    from advertlake.sources.pages import clean_listings
    return clean_listings(read_table(spark, folder, "search_pages"))


def search_reply_fields(spark: SparkSession, folder: str) -> DataFrame:
    from advertlake.sources.pages import reply_fields
    return reply_fields(read_table(spark, folder, "search_pages"))


def extract_description_text(spark: SparkSession, folder: str) -> DataFrame:
    from advertlake.sources import html
    return html.extract_description_text(read_table(spark, folder, "advert_html"))


def stage_descriptions_from_html(spark: SparkSession, folder: str) -> DataFrame:
    from advertlake.sources import html
    return html.stage_descriptions(read_table(spark, folder, "advert_html"),
                                   read_table(spark, folder, "description_scrapes"))


def _current_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return layers.bronze_descriptions(read_table(spark, folder, "description_scrapes"))


def extract_skills_by_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    from advertlake.plans import enrich
    texts = _current_descriptions(spark, folder).select("id", F.col("full_description").alias("text"))
    return enrich.vocabulary_replies(texts, read_table(spark, folder, "skill_terms"))


def standard_skill_names(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.standard_skill_names(silver_skills(spark, folder), read_table(spark, folder, "skill_terms"))


def skill_reply_audit(spark: SparkSession, folder: str) -> DataFrame:
    texts = _current_descriptions(spark, folder).select("id", F.col("full_description").alias("text"))
    return vocabulary.skill_reply_audit(texts, silver_skills(spark, folder), read_table(spark, folder, "skill_terms"))


def fill_missing_skills(spark: SparkSession, folder: str) -> DataFrame:
    texts = _current_descriptions(spark, folder).select("id", F.col("full_description").alias("text"))
    return vocabulary.missing_skills(read_table(spark, folder, "listing_snapshots"), silver_skills(spark, folder), texts,
                                     read_table(spark, folder, "skill_terms"))


def stage_skill_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Skill replies of the current descriptions, from the vocabulary extractor
    standing in for a language model."""
    from advertlake.plans import enrich
    extractor = enrich.vocabulary_extractor(read_table(spark, folder, "skill_terms"))
    return enrich.stage_skill_replies(_current_descriptions(spark, folder), extractor)


# ---------------------------------------------------------------------------
# Warehouse loads. Each run works in a fresh folder under the session's
# shared checkpoint folder and returns what it wrote, read back.


def _warehouse(spark: SparkSession, label: str):
    from advertlake.session import run_dir
    from advertlake.sources.tables import Warehouse
    return Warehouse(spark, run_dir(spark, label))


def rebuild_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned and star table written anew from raw history: rows and keys per table."""
    from advertlake.plans import loads
    raw = Raw.read(spark, folder)
    return loads.rebuild_warehouse(_warehouse(spark, "rebuild"), raw.listings, raw.descriptions, raw.replies)


def refresh_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The report's tables with snapshots from 26 April 2024 on."""
    from advertlake.plans import report
    return report.refresh_report_tables(_warehouse(spark, "report"), star_from_folder(spark, folder), dt.date(2024, 4, 26))


# ---------------------------------------------------------------------------
# Maintenance


def cluster_listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Listing history stored along a curve over company, place and day: of its files, how many a
    lookup of the largest recruiter, of one place or of one week reads."""
    from advertlake.plans import clustering
    rows = silver_listings(spark, folder).withColumn("day", F.to_date("extraction_time_utc"))
    stored = _warehouse(spark, "clustered").overwrite(clustering.clustered(rows, ["company", "state", "day"], files=64), "listings")
    largest = {name: rows.where(F.col(name).isNotNull()).groupBy(name).count().orderBy(F.desc("count"), name).first() for name in ("company", "state")}
    lookups = {name: (row[0], row[0]) for name, row in largest.items() if row}
    return clustering.files_to_read(stored, lookups | {"day": (dt.date(2024, 6, 3), dt.date(2024, 6, 9))})


def quarantine_bad_listings(spark: SparkSession, folder: str) -> DataFrame:
    from advertlake.plans import maintenance
    wh = _warehouse(spark, "quarantine")
    return maintenance.quarantine_bad_listings(read_table(spark, folder, "listing_snapshots"), wh)


__all__ = [name for name, value in list(globals().items())
           if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == __name__]

