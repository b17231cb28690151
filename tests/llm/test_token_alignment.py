import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from canvass.llm.token_alignment import (
    BYTE_TOKENIZER, PIECE_MODEL, TokenPair, align_tokens, follow_pointers, link_scores)
from tests.llm.texts import GERMAN, documents, prose


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_MODEL)]


@pytest.fixture(scope="module")
def align_whole(files):
    """Groups and links of a whole text, cut at each common end of tokens."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    # the vocabulary writes each byte as a printable character
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {chr(b): b for b in printable}
    names.update({chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)})

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def align(text):
        if not text:
            return [], []
        a = [(i, bytes(names[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, piece_bytes(i)) for i in second.encode(text)]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            return [], []
        a_ends = dict(zip(np.cumsum([len(t) for _, t in a]).tolist(), range(1, len(a) + 1)))
        b_ends = dict(zip(np.cumsum([len(t) for _, t in b]).tolist(), range(1, len(b) + 1)))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            x, y = a_ends[end], b_ends[end]
            groups.append(([t for t, _ in a[i:x]], [t for t, _ in b[j:y]]))
            links.append((a[x - 1][0], b[y - 1][0]))
            i, j = x, y
        return groups, links
    return align


def test_groups_links_and_scores_match_an_alignment_of_whole_texts(spark, files, align_whole):
    texts = [None, "", " ", "a", "a  b", " a", "a\n b\tc \n", "½ é é x", "日本語の文章 🙂🙂 x", "<|endoftext|> <s>a", "a▁b c",
             "a" * 3000, "\0 x\x1cy\x85 z　q", "    def f(x):\n        return x   ", "don't 12345!!!!",
             prose(1, 20_000), prose(2, 300, GERMAN), prose(1, 30), prose(1, 30)]
    aligned = align_tokens(documents(spark, texts), TokenPair.load(*files), groups="kept", links="row")
    got = {r.doc_id: r for r in aligned.collect()}
    scored = {r.doc_id: r for r in link_scores(aligned, "row").collect()}
    expected = [align_whole(t) for t in texts]
    counts = Counter(link for _, links in expected for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for i, (groups, links) in enumerate(expected):
        row = got[i]
        assert row.kept == ";".join(
            ",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (row.n_a, row.n_b, row.n_groups) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert [(x >> 32, x & 0xFFFFFFFF) for x in row.row] == links
        assert (scored[i].n_links, scored[i].n_best, scored[i].count_sum) == (
            len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
    assert align_tokens(documents(spark, texts).limit(0), TokenPair.load(*files)).count() == 0


def test_texts_that_end_with_a_space_are_aligned(spark, files, align_whole):
    texts = ["a ", "two words ", "line\n ", "tail  ", "é "]
    rows = align_tokens(documents(spark, texts), TokenPair.load(*files)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        groups, links = align_whole(text)
        assert (row.n_groups, [(x >> 32, x & 0xFFFFFFFF) for x in row.links]) == (len(groups), links)
        assert row.n_groups > 0


def test_pointers_lead_to_the_last_token_of_each_group():
    rng = random.Random(4)
    for _ in range(200):
        size = rng.randint(1, 400)
        a, b = (np.array(sorted({*rng.sample(range(1, size + 1), rng.randint(1, size)), size})) for _ in "ab")
        both = np.intersect1d(a, b)
        last = np.searchsorted(b, both) + len(a)
        assert follow_pointers(a, b).tolist() == [
            *last[np.searchsorted(both, a)].tolist(), *last[np.searchsorted(both, b)].tolist()]
