"""Spark-native warehouse and analytics for job adverts.

Daily snapshots of job adverts are refined through raw (bronze), cleaned
(silver) and star-schema layers, checked for quality and queried for
job-market questions: which skills the better-paid roles ask for, which
adverts are re-advertised, how salaries and new postings move.

Sub-packages:

* ``functions`` - ``Column -> Column`` building blocks (parsing, hashing keys,
  skill replies, URLs, dates).
* ``operators`` - reusable ``DataFrame -> DataFrame`` operators (latest row per
  key, exact global percent rank, runs of consecutive days, watermarks, upserts).
* ``sources`` - reading and writing tables, search-page and HTML ingestion,
  network fetches on executors.
* ``plans`` - the jobs: layers, star schema, analyses, report measures, data
  checks, maintenance, market studies, models and the daily loads.
* ``streaming`` - Structured Streaming versions of ingestion and running counts.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
