import os
import random

import numpy as np
import pytest
import tiktoken

from canvass.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, ByteVocabulary, decode_ids, encode_texts
from tests.llm.texts import GERMAN, documents, prose


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={})


def test_same_ids_as_the_library_and_exact_round_trip(spark, vocabulary, library):
    texts = ["a  b", " a", "", "  ", "a\n b\tc", "½ é é x", "\0a", "日本語の文章", "<|endoftext|>a", "🙂🙂 x", "a" * 9999,
             "the" * 2000, "don't I'LL", "x\x1cy\x85 z　", prose(1, 30_000), prose(2, 300, GERMAN), None,
             prose(1, 20), prose(1, 20)]
    encoded = encode_texts(documents(spark, texts), vocabulary, out="kept", decoded="back")
    got = decode_ids(encoded, vocabulary, "kept", "row").orderBy("doc_id").collect()
    assert [np.frombuffer(r.kept, "<u4").tolist() for r in got] == [
        library.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.row).decode() for r in got] == [t or "" for t in texts]
    assert all(r.row == r.back for r in got)
    assert encode_texts(documents(spark, ["x"]).limit(0), vocabulary).count() == 0


def test_merges_that_make_a_lower_rank_possible_keep_the_order_of_the_library(vocabulary, library):
    rng = random.Random(3)
    parts = ["the", "in", "ing", "th", "he", "an", "on", "er", "re", "a", "t", "e"]
    words = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)]
    ids, counts = vocabulary.replay_merges([w.encode() for w in words])
    ends = np.cumsum(counts)
    for word, start, end in zip(words, ends - counts, ends, strict=True):
        whole = vocabulary.ids.get(word.encode())
        assert whole is not None or ids[start:end].tolist() == library.encode_ordinary(word)


def test_words_are_learned_again_after_the_memory_was_cleared(vocabulary, library, monkeypatch):
    monkeypatch.setattr("canvass.llm.byte_bpe._KNOWN_WORDS", 5)
    for seed in range(4):
        ids, bounds = vocabulary.encode([prose(seed, 50), "", prose(seed, 5)])
        assert ids[:bounds[1]].tolist() == library.encode_ordinary(prose(seed, 50))
        assert ids[bounds[2]:].tolist() == library.encode_ordinary(prose(seed, 5))
