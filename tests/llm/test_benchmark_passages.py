import re

from ledgerlake.llm.decontaminate import contamination, drop_contaminated, remove_passages


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def test_hits_equal_a_full_scan(spark, corpus, sf0001, folder):
    docs, texts = corpus
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    # Made-up items: short, empty, NULL, and one word that repeats.
    items += [(900_001, "one TWO"), (900_002, "..."), (900_003, None), (900_004, "word " * 12), (900_005, "日本語")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    expected = {}
    for doc_id, text in texts.items():
        w, hit, found = words(text), set(), set()
        for m in {len(window) for window in windows}:
            for i in range(len(w) - m + 1):
                if items_here := windows.get(tuple(w[i:i + m])):
                    hit |= set(range(i, i + m))
                    found |= items_here
        if hit:
            expected[doc_id] = (sorted(hit), sorted(found))
    got = contamination(docs, benchmark, f"{folder}/found").collect()
    assert {r.doc_id: (list(r.hit_words), sorted(r.item_ids)) for r in got} == expected and len(expected) > 3
    assert {r.doc_id for r in drop_contaminated(docs, benchmark, f"{folder}/kept").collect()} == set(texts) - set(expected)
    cleaned = {r.doc_id: r.text for r in remove_passages(docs, benchmark, f"{folder}/cleaned").collect()}
    for doc_id, text in texts.items():
        hit = set(expected.get(doc_id, ([], []))[0])
        assert words(cleaned[doc_id]) == [w for i, w in enumerate(words(text)) if i not in hit]


def test_empty_benchmark(corpus, spark, folder):
    none = spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(corpus[0], none, folder).count() == len(corpus[1])
