"""Byte-level BPE encoding and decoding of whole texts.

Words repeat, so a block of texts is encoded through its distinct words. Those that a task has not
met before are encoded together, as one small corpus: an inverted index leads from each pair of
neighbouring tokens to its places in all of these words, and the merges are replayed in the order of
their ranks. A merge visits only the places of its pair and changes only the pairs beside them.

The vocabulary comes from a rank file and is never trained here.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.blocks import group_sizes, spread, text_blocks
from canvass.llm.tables import corpus_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# contractions, words, numbers and other characters, each with the space before it; other white space
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = (1 << 31) - 1
_KNOWN_WORDS, _KNOWN_CHARS = 600_000, 16 << 20
_REPLAYED_BYTES = 1 << 19


class ByteVocabulary:
    """Tokens by rank. It travels to the tasks as plain data, and a task's process keeps the words it has
    encoded, up to a bounded number."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = tokens, pattern

    @classmethod
    def load(cls, rank_file: str, pattern: str = SPLIT_PATTERN) -> ByteVocabulary:
        """Read a file with one base64 token and its rank on each line."""
        with open(rank_file, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        return cls([ranks.get(i, b"") for i in range(max(ranks) + 1)], pattern)

    def __reduce__(self):
        return _received, (self.tokens, self.pattern)

    @cached_property
    def ids(self) -> dict[bytes, int]:
        return {token: i for i, token in enumerate(self.tokens) if token}

    @cached_property
    def merges(self) -> dict[int, int]:
        """The token that each pair of tokens makes, by ``left << 32 | right``."""
        ids = self.ids
        return {ids[token[:i]] << 32 | ids[token[i:]]: rank for token, rank in ids.items()
                for i in range(1, len(token)) if token[:i] in ids and token[i:] in ids}

    @cached_property
    def _first_ids(self) -> np.ndarray:
        return np.array([self.ids[bytes([b])] for b in range(256)], np.int32)

    @cached_property
    def _first_merges(self) -> np.ndarray:
        """What each pair of bytes makes."""
        table = np.full((256, 256), _NONE, np.int32)
        for a in range(256):
            for b in range(256):
                table[a, b] = self.ids.get(bytes([a, b]), _NONE)
        return table

    @cached_property
    def _bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all tokens in one array, with the start and size of each."""
        sizes = np.array([len(t) for t in self.tokens])
        return np.frombuffer(b"".join(self.tokens), np.uint8), np.cumsum(sizes) - sizes, sizes

    @cached_property
    def _words(self) -> _Words:
        return _Words(self)

    def replay_merges(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, counts)``: the tokens of all words, one word after the other.

        ``due`` holds what the pair at each place makes. A place found in the index is out of date, and
        passed over, if its pair has changed since. A merge can make a pair of lower rank possible; that
        pair then comes next, before other places of the merge."""
        data = np.frombuffer(b"".join(words), np.uint8)
        size = len(data)
        ends = np.cumsum([len(w) for w in words])
        first = np.full(size + 1, _NONE, np.int32)
        first[:-2] = self._first_merges[data[:-1], data[1:]]
        first[ends - 1] = _NONE
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[ends - 1] = size
        before[np.append(0, ends)] = size
        order = np.argsort(first, kind="stable")[:int((first != _NONE).sum())]
        starts, sizes = group_sizes(first[order])
        index = {rank: order[a:a + n].tolist() for rank, a, n in zip(
            first[order[starts]].tolist(), starts.tolist(), sizes.tolist(), strict=True)}
        token = array("i", np.append(self._first_ids[data], -1).astype(np.int32).tobytes())
        due = array("i", first.tobytes())
        after, before = array("q", after.tobytes()), array("q", before.tobytes())
        merges, queue = self.merges.get, list(index)
        heapify(queue)
        ready = set()  # ranks whose places are sorted, the leftmost last
        while queue:
            rank = queue[0]
            places = index[rank]
            if rank not in ready:
                places.sort(reverse=True)
                ready.add(rank)
            while places and queue[0] == rank:
                at = places.pop()
                if due[at] != rank:
                    continue
                gone = after[at]
                right, left = after[gone], before[at]
                token[at], token[gone], due[gone] = rank, -1, _NONE
                after[at], before[right] = right, at
                for place, pair in ((at, rank << 32 | token[right]), (left, token[left] << 32 | rank)):
                    made = due[place] = merges(pair, _NONE)
                    if made in index:
                        index[made].append(place)
                        ready.discard(made)
                    elif made != _NONE:
                        index[made] = [place]
                        heappush(queue, made)
            if queue[0] == rank:
                del index[heappop(queue)]
        flat = np.frombuffer(token, np.int32)[:-1]
        kept = np.concatenate([[0], np.cumsum(flat >= 0)])
        return flat[flat >= 0], np.diff(kept[np.append(0, ends)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: the tokens of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""
        return self._words.encode(texts)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(data, offsets)`` of the bytes that the ids of each text stand for."""
        data, starts, sizes = self._bytes
        ends = np.concatenate([[0], np.cumsum(sizes[ids])])
        return data[spread(starts[ids], sizes[ids])], ends[bounds]


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class _Words:
    """Tokens of all words met so far."""

    def __init__(self, vocabulary: ByteVocabulary):
        self.vocabulary, self.pattern = vocabulary, regex.compile(vocabulary.pattern)
        self.forget()

    def forget(self) -> None:
        self.numbers, self.chars = Numbers(), 0
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.numbers) > _KNOWN_WORDS or self.chars > _KNOWN_CHARS:
            self.forget()
        known, number = len(self.numbers), self.numbers.__getitem__
        words = [np.fromiter(map(number, self.pattern.findall(t)), np.int32) for t in texts]
        self.learn([w.encode() for w in islice(self.numbers, known, None)])
        starts = np.cumsum(self.counts) - self.counts
        bounds = np.cumsum([0, *map(len, words)])
        words = np.concatenate([np.zeros(0, np.int32), *words])
        sizes = self.counts[words]
        return (self.ids[spread(starts[words], sizes)],
                np.concatenate([[0], np.cumsum(sizes)])[bounds])

    def learn(self, words: list[bytes]) -> None:
        """Encode new words: a word that is a token is done, the others go through the merges, in
        corpora of bounded size."""
        whole = [self.vocabulary.ids.get(w, -1) for w in words]
        rest = [w for w, i in zip(words, whole, strict=True) if i < 0]
        ids, counts = [np.array([i for i in whole if i >= 0], np.int32)], []
        sizes = np.cumsum([0, *map(len, rest)])
        at = 0
        while at < len(rest):
            stop = max(at + 1, int(np.searchsorted(sizes, sizes[at] + _REPLAYED_BYTES, "right")) - 1)
            part = self.vocabulary.replay_merges(rest[at:stop])
            ids.append(part[0])
            counts.append(part[1])
            at = stop
        whole = np.array(whole, np.int64)
        n = np.ones(len(words), np.int64)
        n[whole < 0] = np.concatenate([np.zeros(0, np.int64), *counts])
        starts = np.cumsum(n) - n
        flat = np.empty(int(n.sum()), np.int32)
        flat[starts[whole >= 0]] = ids[0]
        flat[spread(starts[whole < 0], n[whole < 0])] = np.concatenate([np.zeros(0, np.int32), *ids[1:]])
        self.ids = np.concatenate([self.ids, flat])
        self.counts = np.concatenate([self.counts, n])
        self.chars += int(sizes[-1])


_last_received: list[ByteVocabulary] = []


def _received(tokens: list[bytes], pattern: str) -> ByteVocabulary:
    """The vocabulary sent with a task; the same one as before keeps the words it has encoded."""
    if not _last_received or (_last_received[0].tokens, _last_received[0].pattern) != (tokens, pattern):
        _last_received[:] = [ByteVocabulary(tokens, pattern)]
    return _last_received[0]


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose value ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    kind, width = (pa.binary(), np.int32) if len(data) < 1 << 31 else (pa.large_binary(), np.int64)
    return pa.Array.from_buffers(kind, len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(width)), pa.py_buffer(np.ascontiguousarray(data))])


def encode_texts(docs: DataFrame, vocabulary: ByteVocabulary, text: str = "text",
                 out: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` plus the token ids of ``text`` in ``out``, as binary little-endian unsigned 32-bit integers
    (the form that training jobs map into memory). With ``decoded``, a column of that name gets the bytes
    that the ids stand for, to check the round trip in the same pass. Existing columns of these names are
    replaced. A null or empty text has no ids. Names of special tokens in a text are plain text."""
    added = [c for c in (out, decoded) if c]
    names = [c for c in docs.columns if c not in added]
    source = docs.select(*names, F.col(text).alias("_encoded_text"))
    schema = docs.select(*names).schema
    for name in added:
        schema = schema.add(name, "binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in text_blocks(batch, "_encoded_text"):
                texts = pc.fill_null(part.column(part.num_columns - 1), "").to_pylist()
                ids, bounds = vocabulary.encode(texts)
                columns = [_binary(ids.astype("<u4").view(np.uint8), bounds * 4)]
                if decoded:
                    columns.append(_binary(*vocabulary.decode(ids, bounds)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=[*names, *added])

    return source.mapInArrow(encode, schema)


def decode_ids(docs: DataFrame, vocabulary: ByteVocabulary, ids: str = "token_ids",
               out: str = "decoded") -> DataFrame:
    """``docs`` plus the bytes that the binary ids of :func:`encode_texts` stand for; null gives no bytes.
    They are UTF-8 text if the ids are those of a whole text."""
    names = [c for c in docs.columns if c != out]
    source = docs.select(*names, F.coalesce(ids, F.lit(b"")).alias("_ids"))
    schema = docs.select(*names).schema.add(out, "binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "_ids"):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], _binary(*vocabulary.decode(
                    np.frombuffer(data.tobytes(), "<u4"), offsets // 4))], names=[*names, out])

    return source.mapInArrow(decode, schema)


def encoded_documents(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    vocabulary = ByteVocabulary.load(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary, decoded="decoded").select(
        "doc_id", F.expr("cast(octet_length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
