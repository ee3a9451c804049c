"""Fixed schemas of the staged and raw tables (all columns nullable)."""

from pyspark.sql import types as T

LISTING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("redirect_url", T.StringType()),
    T.StructField("salary_is_predicted", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("__class__", T.StringType()),
    T.StructField("adref", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("salary_min", T.IntegerType()),
    T.StructField("salary_max", T.IntegerType()),
    T.StructField("contract_type", T.StringType()),
    T.StructField("contract_time", T.StringType()),
    T.StructField("extraction_time_utc", T.TimestampType()),
])

LISTING_COLUMNS = [f.name for f in LISTING.fields]

DESCRIPTION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("full_description", T.StringType()),
    T.StructField("extraction_time_utc", T.TimestampType()),
])

SKILL_REPLY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("skill", T.StringType()),
    T.StructField("extraction_time_utc", T.TimestampType()),
])

# One advert as the search service returns it: nested objects for place,
# company and category; numbers read as double so fractional salaries survive
# until they are truncated explicitly.
SEARCH_ADVERT = T.StructType([
    T.StructField("__class__", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("redirect_url", T.StringType()),
    T.StructField("adref", T.StringType()),
    T.StructField("salary_is_predicted", T.StringType()),
    T.StructField("salary_min", T.DoubleType()),
    T.StructField("salary_max", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("contract_type", T.StringType()),
    T.StructField("contract_time", T.StringType()),
    T.StructField("location", T.StructType([
        T.StructField("area", T.ArrayType(T.StringType())),
        T.StructField("display_name", T.StringType()),
        T.StructField("__class__", T.StringType()),
    ])),
    T.StructField("company", T.StructType([
        T.StructField("display_name", T.StringType()),
        T.StructField("__class__", T.StringType()),
    ])),
    T.StructField("category", T.StructType([
        T.StructField("label", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("__class__", T.StringType()),
    ])),
])

SEARCH_PAGE_BODY = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("results", T.ArrayType(SEARCH_ADVERT)),
])

SILVER_LISTING_COLUMNS = [
    "id", "title", "category", "company", "country", "state", "region", "city",
    "ad_creation_time_utc", "salary_is_predicted", "contract_type", "contract_time",
    "salary_min", "salary_max", "description", "extraction_time_utc",
]

FACT_COLUMNS = [
    "job_key", "id", "category_key", "company_key", "location_key", "contract_type_key",
    "job_description_key", "ad_creation_date_key", "ad_creation_date", "extraction_date_key",
    "extraction_date_day", "salary_min", "salary_max",
]
