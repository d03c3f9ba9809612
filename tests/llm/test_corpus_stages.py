"""Each stage of the corpus pipeline by the documents it keeps, on made-up tables."""

import random
from collections import Counter

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, label string, key bigint, n int"


def words(seed, n=60):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def written(spark, folder, docs, labels, benchmark):
    """A folder with the three tables; some extra columns are named as columns the stages use."""
    spark.createDataFrame([(i, t, "en" if (i or 0) % 2 else "de", "s", "x", 1, 2) for i, t in docs], DOCS).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    clean = {i: " ".join(words(i)) for i in range(100)}
    # "grumblefoot" is a made-up word that stands for abuse.
    toxic = {i: " ".join([*words(i), "grumblefoot"]) for i in range(100, 130)}
    item = words(1000, 20)
    base = clean[7].split()
    odd = [(200, None), (201, ""), (202, "12 !? 34"),               # no letters
           (None, "an open text"), (None, "an open text"),          # no id
           (203, clean[7].upper()), (204, " ".join([*base[:30], "other", *base[31:]])),  # copies of 7
           (8, clean[8]), (8, clean[8]),                             # repeated rows
           (205, " ".join([*words(2000), *item, *words(2001)])),     # a passage of the benchmark
           (206, " ".join(words(3000, 3000)))]
    labels = [(i, int(i in toxic), 1) for i in (*clean, *toxic)] + [(None, 1, None), (5000, None, None)]
    folder = written(spark, tmp_path / "tables", [*clean.items(), *toxic.items(), *odd], labels,
                     [(1, " ".join(item)), (2, None), (None, clean[9])])
    everything = Counter([*clean, *toxic, *(i for i, _ in odd)])
    gone = {"toxicity": Counter(toxic.keys()), "language": Counter([200, 201, 202]),
            "near_duplicates": Counter([203, 204, 8, 8]), "decontamination": Counter([205])}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name in gone:
            everything -= gone[name]
            assert Counter(r.doc_id for r in docs.select("doc_id").collect()) == everything, name
            assert docs.columns == columns
    packed = docs.where("piece = 0").select("doc_id").collect()
    assert Counter(r.doc_id for r in packed) == everything
    assert docs.where("doc_id = 206").count() > 1


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [], [], [])).count() == 0
