import hashlib
import re
from collections import defaultdict

from ledgerlake.llm.decontaminate import drop_contaminated, remove_passages
from ledgerlake.llm.exact_dedup import drop_copies, find_copies
from ledgerlake.llm.language_id import keep_known_languages
from ledgerlake.llm.ngram_join import drop_near_copies, link_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_components(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for at, i in enumerate(ids):
        for j in ids[:at]:
            a, b = sets[i], sets[j]
            if a and b and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i: (len(sets[i]), top(i)) for i in ids}


def test_near_copies_equal_all_pairs(corpus, folder):
    docs, texts = corpus
    expected = expected_components(texts)
    assert sum(i != component for i, (_, component) in expected.items()) > 3
    for size in (250, 3):  # tiny blocks take the second search
        got = link_documents(docs, f"{folder}/{size}", block_documents=size).collect()
        assert len(got) == len(texts)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    kept = drop_near_copies(docs, f"{folder}/kept")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, component) in expected.items() if i == component}


def test_documents_on_one_boilerplate(spark, folder):
    # Made-up documents: a long common passage and an own part, just too long or short enough to link.
    common = " ".join(f"c{i}" for i in range(204))
    own = lambda i: 50 + (i % 7) * 5 if i % 10 else 20 + i % 3
    texts = {i: common + "".join(f" d{i}w{j}" for j in range(own(i))) for i in range(400)}
    texts |= {1_000 + i: texts[i] + " more" for i in range(0, 400, 50)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{folder}/docs")
    got = link_documents(spark.read.parquet(f"{folder}/docs"), f"{folder}/work", block_documents=40).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected_components(texts)
    searched = sum(spark.read.parquet(f"{folder}/work/{part}").count() for part in ("linkable", "open"))
    assert searched < 200


def test_columns_named_like_inner_ones_are_kept(spark, folder):
    rows = [(1, "one two three four five six", 7, 7, 7, 7), (2, "one two three  four five six", 8, 8, 8, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy_id long, dropped_id long, found_key long, hit_words long")
    benchmark = spark.createDataFrame([(1, "two three four")], "item_id long, text string")
    docs.write.parquet(f"{folder}/docs")
    docs = spark.read.parquet(f"{folder}/docs")
    assert [tuple(r) for r in drop_near_copies(docs, f"{folder}/near").collect()] == rows[:1]
    assert [tuple(r) for r in drop_copies(docs, f"{folder}/exact").collect()] == rows[1:]
    assert drop_contaminated(docs, benchmark, f"{folder}/leaks").count() == 0
    cut = remove_passages(docs, benchmark, f"{folder}/cut")
    assert cut.columns == docs.columns and {r.text for r in cut.collect()} == {"one five six"}


def test_exact_copies_with_and_without_hot_digests(corpus, folder):
    docs, texts = corpus
    groups = defaultdict(list)
    for i, text in texts.items():
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups[digest].append((-len(text or ""), i))
    expected = {(i, min(g)[1], len(g), i == min(g)[1], digest) for digest, g in groups.items() for _, i in g}
    for share in (1e-4, 0.015, 0.9):  # all digests hot, some, none
        assert {tuple(r) for r in find_copies(docs, f"{folder}/{share}", share).collect()} == expected
    kept = {r.doc_id for r in drop_copies(docs, f"{folder}/kept").collect()}
    assert kept == {min(g)[1] for g in groups.values()}


def test_rows_without_or_with_repeated_ids_are_judged_by_their_text(spark, folder):
    passage = "one two three four five six seven eight nine ten"
    rows = [(1, "same text", "en"), (None, "same\ttext", "en"), (None, "a text of its own", "en"), (None, "12", None),
            (7, "same text", "en"), (7, "another text", "en"), (None, passage, "en"), (8, passage + " more", "en"), (8, "clean", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = lambda kept: sorted({*range(len(rows))} - {rows.index(tuple(r)) for r in kept.collect()})
    assert left(keep_known_languages(docs)) == [3]
    kept = drop_copies(docs, f"{folder}/copies")
    assert {r.text for r in kept.where("doc_id IS NULL OR doc_id = 7").collect()} == {"a text of its own", "12", "another text", passage}
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert left(drop_contaminated(docs, benchmark, f"{folder}/leaks")) == [6, 7]
    cut = remove_passages(docs, benchmark, f"{folder}/cut").collect()
    assert sorted(r.text for r in cut) == sorted(["", " more", *(t for _, t, _ in rows if passage not in t)])


def test_empty_tables(corpus, folder):
    none = corpus[0].where("false")
    assert find_copies(none, f"{folder}/exact").count() == 0
    assert link_documents(none, f"{folder}/near").count() == 0
