"""Every document of a small corpus, followed through all stages of the pipeline."""

import random

import corpus_pipeline

WORDS = "river stone cloud garden window letter market bridge silver winter summer morning evening little simple gentle quiet".split()


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", "ed"]) for _ in range(n)).capitalize() + "."


def junk(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS).upper() + "$$$###" for _ in range(80))


def test_every_document_goes_where_it_should(spark, scratch_dir, tokenizer_dir, monkeypatch):
    passage = "seven purple elephants quietly assembled wooden telescopes behind the abandoned lighthouse yesterday"
    # Made-up documents: clean prose 0-39 and junk 100-139, all labelled, then one case each.
    texts = {i: prose(i) for i in range(40)} | {100 + i: junk(i) for i in range(40)}
    labels = [(i, int(i < 100), 0) for i in texts]
    long_text = prose("long", 6000)
    texts |= {200: texts[3].replace(" ", "  "), 201: texts[4] + " Stones.", 202: f"{prose(202)} {passage}. {prose(203)}", 203: junk(203),
              204: long_text, 205: long_text[:-1]}
    rows = [(i, text, "en", "s", len(text)) for i, text in texts.items()] + [(300, texts[0], "en", "s", 1), (300, prose(300), None, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(4).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("q1", f"Did {passage}?")], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    left, docs = {}, spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch_dir)
        docs.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        left[name] = sorted(row[0] for row in docs.select("doc_id").collect())
        assert name == "packing" or docs.columns == columns

    clean = set(range(40))
    assert set(left["quality"]) == clean | {200, 201, 202, 204, 205, 300}
    assert set(left["quality"]) - set(left["exact_dedup"]) == {200} and left["exact_dedup"].count(300) == 1
    near = set(left["exact_dedup"]) - set(left["near_dedup"])
    assert 205 in near and near <= {201, 205}
    assert set(left["near_dedup"]) - set(left["decontamination"]) == {202}
    assert set(left["packing"]) == set(left["decontamination"])
    assert spark.read.parquet(f"{scratch_dir}/packing").where("doc_id = 204").count() > 1
    packed = sorted(row[0] for row in corpus_pipeline.run(spark, scratch_dir).select("doc_id").collect())
    assert packed == left["packing"]
