"""Comparing two databases: what a load changed, or whether a copy can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertlake.operators.checksums import differing_days, on_days, row_hash
from advertlake.operators.relational import union_all
from advertlake.plans.maintenance import base_tables


def compare_tables(first: DataFrame, second: DataFrame, time_column: str) -> DataFrame:
    """Per UTC day with a difference: rows on each side, and those without a partner
    on the other. Rows are compared whole and as often as they occur; NULL equals
    NULL. A column that one side lacks is NULL there."""
    day = F.to_date(time_column)
    a, b = first.withColumn("__day", day), second.withColumn("__day", day)
    for name in set(b.columns) - set(a.columns):
        a = a.withColumn(name, F.lit(None).cast(b.schema[name].dataType))
    columns = a.columns
    for name in set(columns) - set(b.columns):
        b = b.withColumn(name, F.lit(None).cast(a.schema[name].dataType))
    changed = differing_days(a, b, "__day", columns)
    # Two hashes stand for a row, 128 bits together: whole rows are read but not sent.
    prints = ["__day", row_hash(columns, 1).alias("__first"), row_hash(columns, 2).alias("__second")]
    signed = on_days(a, changed, "__day").select(*prints, F.lit(1).alias("__sign")).unionByName(
        on_days(b, changed, "__day").select(*prints, F.lit(-1).alias("__sign")))
    surplus = signed.groupBy("__day", "__first", "__second").agg(F.sum("__sign").alias("__n")).where("__n != 0")
    unmatched = surplus.groupBy(F.col("__day").alias("day")).agg(
        F.sum(F.greatest(F.col("__n"), F.lit(0))).alias("only_in_first"), F.sum(F.greatest(-F.col("__n"), F.lit(0))).alias("only_in_second"))
    return changed.join(unmatched, F.col("__day").eqNullSafe(F.col("day"))).select(
        "day", "rows_first", "rows_second", "only_in_first", "only_in_second")


def compare_databases(spark: SparkSession, first: str, second: str, time_columns: dict[str, str]) -> DataFrame:
    """:func:`compare_tables` for every base table of two catalog databases, matched by
    name. A table that one database lacks counts as empty there. ``time_columns`` names
    each table's time; rows of a table it leaves out all count under the NULL day."""
    names = [set(base_tables(spark, database)) for database in (first, second)]

    def rows(side: int, database: str, name: str) -> DataFrame:
        return spark.table(f"{database}.{name}") if name in names[side] else spark.table(f"{(first, second)[1 - side]}.{name}").limit(0)

    compared = []
    for name in sorted(names[0] | names[1]):
        a, b = rows(0, first, name), rows(1, second, name)
        if name not in time_columns:
            a, b = (t.withColumn("__time", F.lit(None).cast("timestamp")) for t in (a, b))
        compared.append(compare_tables(a, b, time_columns.get(name, "__time")).select(F.lit(name).alias("table_name"), "*"))
    if not compared:
        return spark.createDataFrame([], "table_name string, day date, rows_first long, rows_second long, only_in_first long, only_in_second long")
    return union_all(*compared)
