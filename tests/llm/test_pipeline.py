"""The corpus pipeline drops what each stage looks for, keeps clean documents, and encodes their whole texts."""

import corpus_pipeline
from ledgerlake.llm.bpe import coder, read_tokenizer
from ledgerlake.sources.tables import read_table

# Made-up texts of a clean document, which a copy and a near copy repeat, and of one without a letter.
CLEAN = " ".join(f"the harbour master counted {n} boats before the tide turned near pier {n * 7}" for n in range(12))
PLANTED = {900_000_001: CLEAN, 900_000_002: CLEAN.replace(" ", "  "), 900_000_003: CLEAN + " and then went home", 900_000_004: "123 456 !"}


def write_tables(spark, folder, docs, benchmark):
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, sf0001, tmp_path):
    folder, docs, benchmark = f"file://{tmp_path}", read_table(spark, sf0001, "documents"), read_table(spark, sf0001, "benchmark")
    passage = next(r.text for r in benchmark.collect() if len((r.text or "").split()) >= 10)
    planted = spark.createDataFrame([*PLANTED.items(), (900_000_005, f"As was asked before: {passage}")], "doc_id long, text string")
    write_tables(spark, folder, docs.unionByName(planted, allowMissingColumns=True), benchmark)
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    left = [i for i in range(900_000_001, 900_000_006) if i in kept]
    assert len(left) == 1 and left[0] in (900_000_001, 900_000_002, 900_000_003)
    text = PLANTED[left[0]]
    assert kept[left[0]].n_tokens == len(kept[left[0]].token_ids) == len(coder(read_tokenizer()).encode(text)) // 4
    assert len(kept) > docs.count() / 2


def test_no_documents(spark, sf0001, tmp_path):
    folder = f"file://{tmp_path}"
    write_tables(spark, folder, read_table(spark, sf0001, "documents").limit(0), read_table(spark, sf0001, "benchmark"))
    assert corpus_pipeline.run(spark, folder).count() == 0
