"""Market studies on listing history: current state of every advert, churn,
salary revisions, lifetimes, late arrivals, top recruiters, re-posts,
skill co-occurrence and approximate summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertlake.functions.parsing import normalise_title, parse_category, parse_company
from advertlake.operators.relational import exact_median, first_per_key, global_percent_rank, latest_rows

DAY = "day"


def latest_listing_per_job(listings: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each advert's most recent raw row plus its number of sightings.

    Ties on the latest time go to the smallest salary_max, then the smallest
    title (NULLs last), then the remaining columns in order (NULL first), so
    the pick is deterministic. One aggregation: the pick and the count share it.
    """
    cols = ["title", "company", "category", "location", "created", "salary_min", "salary_max",
            "contract_type", "contract_time", "extraction_time_utc", *(extra or [])]
    packed = F.struct(
        F.col("extraction_time_utc").isNull().alias("n0"), (-F.unix_micros("extraction_time_utc")).alias("v0"),
        F.col("salary_max").isNull().alias("n1"), F.col("salary_max").alias("v1"),
        F.col("title").isNull().alias("n2"), F.col("title").alias("v2"),
        F.struct(*cols).alias("row"))
    agg = listings.groupBy("id").agg(F.min(packed).alias("p"), F.count(F.lit(1)).alias("sightings"))
    return agg.select("id", *[F.col("p.row")[c].alias(c) for c in cols], "sightings")


def salary_revisions(listings: DataFrame) -> DataFrame:
    """Every change of an advert's (salary_min, salary_max) between consecutive
    sighting days (NULL compared as a value)."""
    rows = listings.select("id", F.to_date("extraction_time_utc").alias(DAY), "extraction_time_utc",
                           "salary_min", "salary_max")
    daily = first_per_key(rows, ["id", DAY], [("extraction_time_utc", True, True), ("salary_max", False, True)])
    w = Window.partitionBy("id").orderBy(DAY)
    prev = daily.select("id", DAY, "salary_min", "salary_max",
                        F.lag(DAY).over(w).alias("previous_day"),
                        F.lag("salary_min").over(w).alias("old_salary_min"),
                        F.lag("salary_max").over(w).alias("old_salary_max"))
    changed = prev.where(F.col("previous_day").isNotNull() & ~(
        F.col("old_salary_min").eqNullSafe(F.col("salary_min")) & F.col("old_salary_max").eqNullSafe(F.col("salary_max"))))
    return changed.select("id", DAY, "previous_day", "old_salary_min", "old_salary_max",
                          F.col("salary_min").alias("new_salary_min"), F.col("salary_max").alias("new_salary_max"))


def daily_advert_churn(listings: DataFrame) -> DataFrame:
    """Per load day: adverts live, newly appeared and disappeared since the
    previous load day (days without rows are skipped, not empty).

    Each advert's own previous and next sighting day come from one window per
    advert; they are compared with the previous and next load day, which come
    from the per-day table (one row per day, broadcast).
    """
    seen = listings.select("id", F.to_date("extraction_time_utc").alias(DAY)).distinct()
    days = seen.select(DAY).distinct()
    dw = Window.orderBy(DAY)
    day_links = days.select(DAY, F.lag(DAY).over(dw).alias("prev_load"), F.lead(DAY).over(dw).alias("next_load"))
    w = Window.partitionBy("id").orderBy(DAY)
    own = seen.select("id", DAY, F.lag(DAY).over(w).alias("own_prev"), F.lead(DAY).over(w).alias("own_next"))
    linked = own.join(F.broadcast(day_links), DAY)
    appeared = F.col("own_prev").isNull() | ~F.col("own_prev").eqNullSafe(F.col("prev_load"))
    vanished_next = F.col("next_load").isNotNull() & ~F.col("own_next").eqNullSafe(F.col("next_load"))
    per_day = linked.groupBy(DAY).agg(F.count(F.lit(1)).alias("live"),
                                      F.count(F.when(appeared, 1)).alias("appeared"))
    gone = (linked.where(vanished_next).groupBy(F.col("next_load").alias(DAY))
                  .agg(F.count(F.lit(1)).alias("disappeared")))
    return (per_day.join(gone, DAY, "left")
                   .select(DAY, "live", "appeared", F.coalesce("disappeared", F.lit(0)).cast("long").alias("disappeared")))


def advert_spans(silver: DataFrame) -> DataFrame:
    """Per id: first and last extraction day and the latest row's category
    (ties: smallest by code point, NULL last)."""
    day = F.to_date("extraction_time_utc")
    latest = F.struct((-F.unix_micros("extraction_time_utc")).alias("t"),
                      F.col("category").isNull().alias("n"), F.col("category").alias("category"))
    return silver.groupBy("id").agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"),
                                    F.min(latest)["category"].alias("category"))


def advert_lifetime(silver: DataFrame) -> DataFrame:
    """Lifetime of closed adverts per category: count, mean, exact median, max
    of days between first and last sighting (inclusive). Adverts seen on the
    latest day of the input are still open and left out."""
    spans = advert_spans(silver)
    latest = silver.agg(F.max(F.to_date("extraction_time_utc")).alias("last_day"))
    closed = spans.join(F.broadcast(latest), "last_day", "left_anti")
    life = closed.withColumn("lifetime_days", (F.datediff("last_day", "first_day") + 1).cast("int"))
    return life.groupBy("category").agg(
        F.count(F.lit(1)).alias("closed_jobs"),
        F.avg("lifetime_days").alias("mean_days"),
        exact_median("lifetime_days").alias("median_days"),
        F.max("lifetime_days").alias("max_days"))


def first_seen_delay(silver: DataFrame) -> DataFrame:
    """Days between each advert's stated creation and its first sighting."""
    day = F.to_date("extraction_time_utc")
    created = F.to_date("ad_creation_time_utc")
    first = silver.groupBy("id").agg(F.min(F.struct(
        day.alias("d"), created.isNull().alias("n"), created.alias("c"))).alias("p"))
    out = first.select("id", F.col("p.c").alias("created_day"), F.col("p.d").alias("first_seen_day"))
    return (out.where(F.col("created_day").isNotNull())
               .withColumn("delay_days", F.datediff("first_seen_day", "created_day").cast("int")))


def top_hiring_companies(silver: DataFrame, top: int = 10) -> DataFrame:
    """Per month, the ``top`` companies by adverts first seen that month.

    The per-month top-k is a ranking window with a limit, which Spark runs as
    a partial top-k before the shuffle (window group limit)."""
    day = F.to_date("extraction_time_utc")
    usable = F.col("company").isNotNull() & (F.col("company") != "")
    first = silver.groupBy("id").agg(F.min(F.struct(
        day.alias("d"), (~usable).alias("n"), F.when(usable, F.col("company")).alias("c"))).alias("p"))
    owners = first.select(F.date_trunc("month", F.col("p.d")).cast("date").alias("month_start"),
                          F.col("p.c").alias("company")).where(F.col("company").isNotNull())
    counts = owners.groupBy("month_start", "company").agg(F.count(F.lit(1)).alias("new_adverts"))
    w = Window.partitionBy("month_start").orderBy(F.desc("new_adverts"), "company")
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("month_start", F.col("rank").cast("int"), "company", "new_adverts")


def approx_distinct_companies_by_day(silver: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated distinct non-empty companies per extraction day.

    A HyperLogLog++ sketch per day (map-side merge, constant memory per day).
    Days whose estimate falls below ``exact_below`` are counted exactly: their
    distinct sets are small by the sketch's own error bound.
    """
    rows = silver.select(F.to_date("extraction_time_utc").alias(DAY), "company") \
                 .where(F.col("company").isNotNull() & (F.col("company") != ""))
    approx = rows.groupBy(DAY).agg(F.approx_count_distinct("company", rsd).alias("approx"))
    small = approx.where(F.col("approx") < exact_below).select(DAY)
    exact = rows.join(small, DAY, "left_semi").groupBy(DAY).agg(F.countDistinct("company").alias("exact"))
    all_days = silver.select(F.to_date("extraction_time_utc").alias(DAY)).distinct()
    return (all_days.join(approx, DAY, "left").join(exact, DAY, "left")
                    .select(DAY, F.coalesce("exact", "approx", F.lit(0)).cast("long").alias("companies")))


def approx_salary_quantiles_by_category(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of current salary_max per
    category (quantile sketches merged map-side)."""
    current = latest_listing_per_job(listings).where(F.col("salary_max") > 0) \
        .select(parse_category("category").alias("category"), "salary_max")
    agg = current.groupBy("category").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.percentile_approx("salary_max", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return agg.select("category", "jobs", F.col("q")[0].cast("int").alias("p10"),
                      F.col("q")[1].cast("int").alias("p50"), F.col("q")[2].cast("int").alias("p90"))


# ---------------------------------------------------------------------------
# Re-posted adverts


REPOST_MAX_GAP = 30


def repost_candidates(silver: DataFrame) -> DataFrame:
    """Per id: first and last day, and company, normalised title and place of
    its latest row (ties: smallest title)."""
    day = F.to_date("extraction_time_utc")
    latest = F.struct((-F.unix_micros("extraction_time_utc")).alias("t"),
                      F.col("title").isNull().alias("n"), F.col("title").alias("title"),
                      "company", "country", "state", "region", "city")
    per = silver.groupBy("id").agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"),
                                   F.min(latest).alias("p"))
    return per.select("id", "first_day", "last_day", F.col("p.company").alias("company"),
                      normalise_title(F.col("p.title")).alias("norm_title"),
                      *[F.col(f"p.{c}").alias(c) for c in ["country", "state", "region", "city"]])


def reposted_adverts(silver: DataFrame, max_gap: int = REPOST_MAX_GAP) -> DataFrame:
    """Ordered pairs (earlier, later) with the same company, normalised title
    and place, the later first seen 1 to ``max_gap`` days after the earlier
    was last seen.

    A range join made an equi-join: time is cut into ``max_gap``-day buckets;
    the earlier advert sits in the bucket of its last day, the later one
    probes the (at most two) buckets its window [first - max_gap, first - 1]
    covers. Candidate pairs are thus limited to adverts ending within the
    window, never all pairs of a busy (company, title, place) group.
    """
    base = repost_candidates(silver).where(F.col("company").isNotNull() & (F.col("company") != ""))
    attrs = ["company", "norm_title", "country", "state", "region", "city"]

    def bucket(c):
        return F.floor(F.unix_date(c) / max_gap)

    earlier = base.select(F.col("id").alias("earlier_id"), F.col("last_day").alias("e_last"), *attrs,
                          bucket("last_day").alias("b"))
    lo = F.date_sub("first_day", max_gap)
    hi = F.date_sub("first_day", 1)
    later = base.select(F.col("id").alias("later_id"), F.col("first_day").alias("l_first"), *attrs,
                        F.explode(F.array_distinct(F.array(bucket(lo), bucket(hi)))).alias("b"))
    pairs = earlier.join(later, [*attrs, "b"])
    gap = F.datediff("l_first", "e_last")
    return (pairs.where((gap >= 1) & (gap <= max_gap) & (F.col("earlier_id") != F.col("later_id")))
                 .select("earlier_id", "later_id", "company", gap.cast("int").alias("gap_days")))


def salary_disclosure_by_company(listings: DataFrame) -> DataFrame:
    """Per company (parsed name; NULL and '' are groups of their own): its
    adverts, how many show a salary (salary_max above zero) on their latest
    sighting, how many of
    those salaries the service predicted, and the shares. One pick of each
    advert's latest row, then one aggregation."""
    current = latest_listing_per_job(listings, extra=["salary_is_predicted"])
    shown = F.col("salary_max").isNotNull() & (F.col("salary_max") > 0)
    per = current.select(parse_company("company").alias("company"), shown.alias("shown"),
                         (shown & (F.col("salary_is_predicted") == "1")).alias("predicted"))
    agg = per.groupBy("company").agg(F.count(F.lit(1)).alias("adverts"),
                                     F.count(F.when(F.col("shown"), 1)).alias("with_salary"),
                                     F.count(F.when(F.col("predicted"), 1)).alias("predicted_salary"))
    return agg.select("company", "adverts", "with_salary", "predicted_salary",
                      (F.col("with_salary") / F.col("adverts")).alias("salary_shown_share"),
                      F.try_divide(F.col("predicted_salary").cast("double"), F.col("with_salary")).alias("predicted_share"))


def advert_survival(silver: DataFrame) -> DataFrame:
    """How long adverts stay up, per category: the Kaplan-Meier estimate of the share
    still live after so many days. Adverts seen on the latest day are still open; they count as
    at risk up to their present age instead of being left out. Windows run over one row
    per category and lifetime."""
    latest = silver.agg(F.max(F.to_date("extraction_time_utc")).alias("latest"))
    life = advert_spans(silver).join(F.broadcast(latest)).select(
        "category", (F.datediff("last_day", "first_day") + 1).cast("int").alias("lifetime_days"), (F.col("last_day") < F.col("latest")).alias("closed"))
    counts = life.groupBy("category", "lifetime_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("closed").alias("closed"))
    by_age = Window.partitionBy("category").orderBy(F.desc("lifetime_days"))
    at_risk = counts.withColumn("at_risk", F.sum("n").over(by_age)).where("closed > 0")
    so_far = Window.partitionBy("category").orderBy("lifetime_days")
    return at_risk.select("category", "lifetime_days", "at_risk", "closed",
                          F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far).alias("share_live"))


def pay_against_peers(silver: DataFrame) -> DataFrame:
    """Each salaried current opening against the exact median of its category and state,
    and its percent rank by that ratio over all openings."""
    rows = silver.select("id", "category", "state", "salary_max", F.to_date("extraction_time_utc").alias("day"))
    paid = latest_rows(rows, "day").where("salary_max > 0").drop("day")
    openings = first_per_key(paid, ["id"], [("salary_max", True, True), ("category", False, True), ("state", False, True)])
    peers = openings.groupBy(F.col("category").alias("c"), F.col("state").alias("s")).agg(
        F.count(F.lit(1)).alias("peers"), exact_median("salary_max").alias("peer_median"))
    compared = openings.join(peers, F.col("category").eqNullSafe(F.col("c")) & F.col("state").eqNullSafe(F.col("s"))).select(
        "id", "category", "state", "salary_max", "peers", "peer_median", (F.col("salary_max") / F.col("peer_median")).alias("relative_pay"))
    return global_percent_rank(compared, "relative_pay")
