import os

import pytest
from sentencepiece import SentencePieceProcessor

from canvass.llm.sentencepiece_codec import MODEL_FILE, Vocabulary, decode_pieces, encode_texts
from tests.llm.texts import GERMAN, documents, prose


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def test_same_pieces_as_the_library_and_exact_round_trip(spark, model_file):
    texts = ["a  b", " a", "", "  ", "a\n b\tc", "½ é é x", "\0a", "日本語の文章", "<s>a", "🙂🙂 x", "a" * 300,
             "    def f(x):\n        return x   ", "12345 tests!!!! internationalization", prose(1, 3000),
             prose(2, 300, GERMAN), None, prose(1, 20), prose(1, 20), "a▁b"]
    vocabulary, library = Vocabulary.load(model_file), SentencePieceProcessor(model_file=model_file)
    encoded = encode_texts(documents(spark, texts), vocabulary, out="kept")
    got = decode_pieces(encoded, vocabulary, "kept", "row").orderBy("doc_id").collect()
    assert [r.kept for r in got] == [library.encode(t or "") for t in texts]
    assert [r.row for r in got] == [(t or "").replace("▁", " ") for t in texts]
    assert [r.restored for r in got] == [True] * (len(texts) - 1) + [False]
    assert encode_texts(documents(spark, ["x"]).limit(0), vocabulary).count() == 0
