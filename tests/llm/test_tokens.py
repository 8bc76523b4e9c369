import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm.bpe import SHORT, BytePairCoder, decode_documents, encode_documents, merge_few, merge_pairs, read_tokenizer
from ledgerlake.llm.token_files import read_token_files, write_token_files


@pytest.fixture(scope="module")
def encoded(corpus):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in corpus[1].items()}
    return ids, {i: library.decode(x, skip_special_tokens=False) for i, x in ids.items()}


def test_ids_and_texts_equal_the_library(corpus, encoded):
    ids, texts = encoded
    coded = encode_documents(corpus[0], read_tokenizer())
    assert {r.doc_id: list(r.token_ids) for r in coded.collect()} == ids
    assert {r.doc_id: r.text for r in decode_documents(coded, read_tokenizer()).collect()} == texts


def test_token_files_read_back(corpus, encoded, folder):
    got = read_token_files(write_token_files(corpus[0], read_tokenizer(), 2, folder)).collect()
    start, expected = 0, set()
    for doc_id, ids in sorted(encoded[0].items()):
        ids = np.array([*ids, 2], "<u4")
        expected.add((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_empty_table(corpus, folder):
    none = corpus[0].where("false")
    assert encode_documents(none, read_tokenizer()).count() == 0
    assert read_token_files(write_token_files(none, read_tokenizer(), 2, folder)).count() == 0


def test_short_words_merge_like_long_ones():
    coder, library = BytePairCoder(read_tokenizer()), Tokenizer.from_str(read_tokenizer())
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("aaeinorst"), n)) for n in rng.integers(1, SHORT + 5, 500)]
    for word in [*words, "", "a", "ααβé", "aaaaaaaa", "x'll", "''s", "(12ab),", "\n\n", "ﬁx²"]:
        ids = [coder.byte_ids[b] for b in word.encode()]
        assert merge_few(list(ids), coder.ranks, coder.merged) == merge_pairs(list(ids), coder.ranks, coder.merged)
        for text in (word, " " + word, f"{word} {word}."):
            assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
