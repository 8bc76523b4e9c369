import pytest

# Made-up rows with NULLs, empty and long texts, repeated texts and columns that operators use inside.
ODD = [
    (1_000_001, None), (1_000_002, ""), (1_000_003, " \t\n"), (1_000_004, "One two"), (1_000_005, "one  TWO"),
    (1_000_006, "été   naïve 日本語 \U0001F600 don't</s>"), (1_000_007, "x" * 30_000), (1_000_008, "12 34 !?"),
    (1_000_009, "word " * 20_000), (1_000_010, "word " * 19_999 + "word"), (1_000_011, "a \x00 b   c \n\n d"),
]


@pytest.fixture(scope="session")
def corpus(spark, sf0001, tmp_path_factory):
    """The small document table with odd rows, stored, and its rows as (doc_id, text)."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(i, t, None) for i, t in ODD], docs.schema)
    path = str(tmp_path_factory.mktemp("corpus") / "docs")
    docs.unionByName(odd).selectExpr("*", "'x' AS key", "0 AS n", "'y' AS shard", "1 AS label").write.parquet(path)
    stored = spark.read.parquet(path)
    return stored, {r.doc_id: r.text for r in stored.select("doc_id", "text").collect()}


@pytest.fixture
def folder(tmp_path):
    return f"file://{tmp_path}"
