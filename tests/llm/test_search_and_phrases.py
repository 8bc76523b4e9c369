import re
from collections import Counter
from math import floor, log

import numpy as np

from ledgerlake.llm.lexical_search import search_documents
from ledgerlake.llm.phrases import SLOTS, Words, collocations, count_phrases, frequent_runs, slices

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def expected_ranks(texts, items, keep=10):
    counts = {i: Counter(TERM.findall(lower(t))) for i, t in texts}
    n_docs, n_terms = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    df = Counter(term for c in counts.values() for term in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts.items():
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(TERM.findall(lower(text))) if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:keep], 1)]
    return sorted(found)


def test_search_equals_scoring_every_document(spark, corpus, sf0001):
    docs, texts = corpus
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    # Made-up items: a NULL text, no term, terms that touch each other, a word that only odd rows hold.
    items = benchmark.select("item_id", "text").unionByName(spark.createDataFrame(
        [(-1, None), (-2, " .,"), (-3, "word word one two"), (-4, "été 日本語 the"), (-5, "nowhere-to-be-found")], "item_id long, text string"))
    expected = expected_ranks(texts.items(), [tuple(r) for r in items.select("item_id", "text").collect()])
    assert sorted(map(tuple, search_documents(docs, items).collect())) == expected
    assert sorted(map(tuple, search_documents(docs, items, block_bytes=5_000).collect())) == expected


def test_search_in_or_for_nothing(spark, corpus):
    docs, _ = corpus
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
    without_id = spark.createDataFrame([(None, "the"), (7, "the"), (7, "the")], "doc_id long, text string")
    assert [r.doc_id for r in search_documents(without_id, items).collect()] == [7, 7]


def expected_phrases(rows, least, keep):
    totals, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    inner = {(lang, words[i:j]) for (lang, words), n in often.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
             if j - i < len(words) and n >= counts[lang, words[i:j]]}
    found = {}
    for (lang, words), a in often.items():
        if (lang, words) not in inner:
            score, _, l, r = min((1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k,
                                  counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for lang, ranked in found.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:keep], 1)}


def test_phrases_equal_counting_all_of_them(spark, corpus, folder):
    docs, _ = corpus
    rows = [tuple(r) for r in docs.select("lang", "text").collect()]
    assert {tuple(r) for r in collocations(docs, folder, least=20, keep=300).collect()} == expected_phrases(rows, 20, 300)


def test_filter_of_runs_holds_those_that_occur_often_enough(spark):
    # Made-up texts, spread over tasks, so that counts of many slices are added up.
    docs = spark.createDataFrame([("en", f"to be or w{i % 7} to be, it is w{i}") for i in range(70)], "lang string, text string").repartition(5)
    bits = frequent_runs(docs, 2, np.full(SLOTS // 8, 255, np.uint8), 10)
    words = Words("to be or w3 to be.it is w3.or to", "en")
    often = words.frequent(bits, 2)[:len(words.order) - 5]
    assert often.tolist() == [True, True, True, True, True, False, False, True, False, False, False, False, False]
    assert np.unpackbits(bits).sum() == 3 + 7 + 7


def test_phrases_of_texts_cut_into_slices():
    texts = ["A b. c\td,e", None, "", "x" * 40, "one two three. four five " * 5]
    pieces = lambda text: [p.split() for p in text.split(".") if p.split()]
    assert sorted(p for s in slices(texts, 16) for p in pieces(s)) == sorted(p for s in slices(texts) for p in pieces(s))


def test_leading_words_with_most_suffixes_are_counted_too(spark, folder):
    rows = [("en", f"of the {'x' if i % 3 else 'y'} w{i}", 2) for i in range(300)] + [("en", f"rare w{i % 40}", 1) for i in range(80)]
    spark.createDataFrame(rows, "lang string, suffix string, n bigint").write.parquet(f"{folder}/suffixes")
    found = {(r.phrase, r.a) for r in count_phrases(spark.read.parquet(f"{folder}/suffixes"), 2).collect()}
    expected = {("of the", 600), ("of the x", 400), ("of the y", 200)} | {(f"rare w{i}", 2) for i in range(40)}
    assert found == expected | {(f"of the {'x' if i % 3 else 'y'} w{i}", 2) for i in range(300)}


def test_phrases_of_nothing(spark, corpus, folder):
    docs, _ = corpus
    assert collocations(docs.limit(0), f"{folder}/a").count() == 0
    assert collocations(docs.where("text is null"), f"{folder}/b").count() == 0
