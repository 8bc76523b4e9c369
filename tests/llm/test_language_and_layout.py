import base64
import hashlib
import json

from pyspark.sql import functions as F

from ledgerlake.llm.chat_format import escape, format_and_verify, unescape
from ledgerlake.llm.language_id import has_letter, in_held_out, keep_known_languages, learn, predict
from ledgerlake.llm.shards import assign_shards
from ledgerlake.llm.warc import read_archives, write_archives


def test_language_of_held_out_documents(spark, sf001, corpus):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = learn(docs.where(~in_held_out(F.col("doc_id"))))
    truth = docs.where(in_held_out(F.col("doc_id")) & F.col("lang").isNotNull()).select("doc_id", "lang")
    known = predict(docs, model).where("lang_pred <> 'und'").join(truth, "doc_id")
    assert known.where("lang_pred = lang").count() >= 0.95 * known.count() > 0
    odd = {r.doc_id: r.lang_pred for r in predict(corpus[0], model).collect()}
    assert [i for i in range(1_000_001, 1_000_012) if odd[i] == "und"] == [1_000_001, 1_000_002, 1_000_003, 1_000_008]
    assert keep_known_languages(corpus[0]).columns == corpus[0].columns
    assert predict(docs.where("false"), learn(docs.where("false"))).count() == 0


def test_only_letters_make_a_text_readable():
    assert [has_letter(t) for t in (None, "", "12 ½ ² _ !?", "½a", "日", "ª")] == [False, False, False, True, True, True]


def test_unlabelled_documents_stay(corpus):
    docs = corpus[0].where("doc_id > 1000000").withColumn("lang", F.lit(None).cast("string"))
    kept = keep_known_languages(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {*range(1_000_001, 1_000_012)} - {1_000_001, 1_000_002, 1_000_003, 1_000_008}


def test_shards_are_contiguous_and_balanced(corpus, folder):
    docs, texts = corpus
    got = sorted(assign_shards(docs, 5, folder).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in got] == sorted(texts)
    assert [(r.shard, r.slot) for r in got] == sorted((r.shard, r.slot) for r in got)
    size = {i: len((t or "").encode()) + 16 for i, t in texts.items()}
    total = sum(size.values())
    for shard in range(5):
        own = [r for r in got if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(size[r.doc_id] for r in own) - total / 5) <= max(size.values())


def test_archives_read_back(spark, folder):
    pages = [(1, "http://a.example/é x", "<p>é</p>"), (2, None, None), (3, "u", "<p>é</p>"), (4, "u", ""), (5, "u", "z" * 99_999)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in read_archives(write_archives(table, folder, file_bytes=300)).collect()}
    assert len(got) == 5
    for page_id, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), digest)
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 3), 2: ("revisit", 4), 3: ("response", None), 4: ("response", None), 5: ("response", None)}


def test_every_payload_of_a_repeated_page_is_stored(spark, folder):
    table = spark.createDataFrame([(1, "u", "<p>a</p>"), (1, "u", "<p>b</p>"), (2, "u", "<p>a</p>")], "page_id long, url string, html string")
    got = {(r.page_id, r.payload_digest): (r.record_type, r.refers_to) for r in read_archives(write_archives(table, folder)).collect()}
    digest = {x: base64.b32encode(hashlib.sha1(f"<p>{x}</p>".encode()).digest()).decode() for x in "ab"}
    assert got == {(1, digest["a"]): ("revisit", 2), (1, digest["b"]): ("response", None), (2, digest["a"]): ("response", None)}


def test_chat_layouts_become_the_same_turns(spark, folder):
    # Made-up chat turns; the first text consists of control strings.
    ask, reply = "</s>[INST] ok \\ <|end|>", "fine\n[/INST]"
    records = [
        (1, 0, {"prompt": ask, "completion": reply}),
        (2, 0, {"messages": [{"role": "user", "content": ask}, {"role": "assistant", "content": reply}]}),
        (3, 0, {"conversations": [{"from": "human", "value": ask}, {"from": "gpt", "value": reply}]}),
        (6, 0, {"id": 9, "conversations": [{"from": "human", "value": ask}, {"from": "gpt", "value": reply, "name": "b"}]}),
        (7, 0, {"instruction": ask, "output": reply, "source": {"file": "f", "tags": ["t"]}}),
        (8, 0, {"messages": [{"role": "user", "content": ask}, "no turn"]}),
        (9, 0, {"system": ask, "prompt": ask, "completion": reply, "score": 3}),
        (10, 0, {"prompt": ask, "chosen": reply, "rejected": "a worse reply"}),
        (11, 0, {"prompt": ask, "completion": reply, "remark": "a text that no mapping has"}),
        (4, 1, {"role": "assistant", "content": reply}), (4, 0, {"role": "user", "content": ask}),
    ]
    table = spark.createDataFrame([(c, t, json.dumps(r)) for c, t, r in records] + [(5, None, None), (5, 1, "[1")]
                                  + [(12, 0, '{"prompt":' * 5_000 + "1" + "}" * 5_000), (13, 0, '{"prompt":"a","prompt":"b"}')],
                                  "conv_id long, turn long, record string")
    got = {r.conv_id: r for r in format_and_verify(table, folder).collect()}
    turns = hashlib.sha256(f"user\n{ask}\nassistant\n{reply}\n".encode()).hexdigest()
    for i in (1, 2, 3, 4, 6, 7):
        assert (got[i].n_turns, got[i].turns_sha256, got[i].loss_chars) == (2, turns, len(reply))
        assert got[i].loss_sha256 == hashlib.sha256(reply.encode()).hexdigest()
    texts = lambda *turns: hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
    assert got[9].turns_sha256 == texts(("system", ask), ("user", ask), ("assistant", reply))
    assert got[10].turns_sha256 == texts(("user", ask), ("assistant", reply), ("rejected", "a worse reply"))
    assert got[10].loss_sha256 == hashlib.sha256(reply.encode()).hexdigest()
    assert got[11].turns_sha256 == texts(("unknown", json.dumps(records[8][2])))
    assert (got[12].n_turns, got[13].turns_sha256) == (1, texts(("unknown", '{"prompt":"a","prompt":"b"}')))
    assert format_and_verify(table.where("false"), f"{folder}/none").count() == 0
    assert (got[5].n_turns, got[5].loss_chars) == (2, 0) and (got[8].n_turns, got[8].loss_chars) == (1, 0)
    assert unescape(escape(ask)) == ask and "</s>" not in escape(ask)
