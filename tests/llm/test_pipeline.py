"""The stages of the corpus pipeline, each fed with what the one before it kept."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_drops_what_it_should(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns = docs.columns
    item = spark.read.parquet(f"{odd_dir}/benchmark.parquet").filter("size(split(text, ' ')) > 30").orderBy("item_id").first().text
    # Made-up rows beside the given ones.
    story = [f"The keeper wrote line {k} of the harbour book and {k * k} boats came home before the storm." for k in range(30)]
    planted = {
        900_001: "12 34 !? 56",
        900_002: "\n".join(story),
        900_003: "\n".join(story[:15] + ["Quite another sentence that nobody has written down before."]),
        900_004: " ".join(story).replace("keeper", "master", 1),
        900_005: " ".join(story),
        900_006: f"A short note of our own before it. {item} And a short note after it.",
        900_007: "",
    }
    rows = [(doc, text, "en", "made up", len(text)) for doc, text in planted.items()]
    docs = docs.unionByName(spark.createDataFrame(rows, docs.schema))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, odd_dir).toArrow())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "without repeated lines":
            texts = {r.doc_id: r.text for r in docs.filter("doc_id > 900000").collect()}
            assert texts[900_002] == planted[900_002] and texts[900_003].count("\n") == 0
    known, lines, copies, clean, tokens = kept.values()
    assert 900_001 not in known and {900_002, 900_003, 900_004, 900_005, 900_006} <= known
    assert lines == known
    # The two one-line stories are near copies of the first, which has the smallest id.
    assert {900_002, 900_003, 900_006} <= copies and not {900_004, 900_005} & copies
    assert 900_006 not in clean and {900_002, 900_003} <= clean
    assert tokens == clean
    assert docs.filter(F.size("token_ids") != F.size("token_ends")).count() == 0
