"""Stages of the corpus pipeline on odd documents."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_of_any_name(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    names = ["score", "n_lines", "n_dropped", "fp", "kept_id", "held_id", "gone", "lines"]
    docs = docs.select("*", *(F.concat(F.lit(f"{name} of "), "doc_id").alias(name) for name in names))
    # Made-up rows: no text, no id, nothing at all, and a repeated row.
    odd = docs.limit(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema))
    docs = docs.unionByName(odd).unionByName(docs.where("doc_id = 1")).unionByName(docs.where("doc_id = 2").withColumn("text", F.lit(None).cast("string")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        rows = kept.where("doc_id is not null").select("doc_id", *names).collect()
        assert rows and all(r[name] == f"{name} of {r['doc_id']}" for r in rows for name in names)


def test_stages_take_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0


def test_each_stage_drops_what_it_should(spark, tmp_path):
    """Made-up documents in one table; each stage is asked about its own kind of flaw."""
    words = [f"{a}{b}" for a in ("river", "stone", "cloud", "field", "light") for b in ("bank", "side", "fall", "work", "house", "man", "ward", "less")]
    prose = [" ".join(words[(i * 7 + k * k) % 40] for k in range(60)) for i in range(12)]
    footer = "This line of small print stands below every single document of the site."
    item = "which of the seven ancient harbours lay closest to the northern lighthouse"
    rows = [(i, f"{text}\n{footer}") for i, text in enumerate(prose)] + [(50, prose[3]), (51, prose[3]), (60, f"{prose[5][:150]} {item} {prose[6][:150]}"), (70, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    stages = dict(corpus_pipeline.STAGES)

    unlined = {r["doc_id"]: r["text"] for r in stages["line dedup"](spark, docs, str(tmp_path)).collect()}
    assert len(unlined) == len(rows) and [i for i, text in unlined.items() if footer in text] == [11]
    single = {r["doc_id"] for r in stages["near duplicates"](spark, docs.where("doc_id in (1, 2, 50, 51, 70)"), str(tmp_path)).collect()}
    assert single in ({1, 2, 50, 70}, {1, 2, 51, 70})
    clean = {r["doc_id"] for r in stages["benchmark decontamination"](spark, docs, str(tmp_path)).collect()}
    assert clean == {i for i, _ in rows} - {60}
    packed = stages["packing"](spark, docs, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {i for i, _ in rows}
