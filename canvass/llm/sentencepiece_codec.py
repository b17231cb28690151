"""SentencePiece encoding and decoding of whole texts, for byte-pair models.

A block of texts is encoded at once. Its distinct words are joined and indexed by a suffix array;
a binary search of every piece of the vocabulary gives the ranges of suffixes that start with it,
and with them all places of all pieces. These edges, sorted by position, are then relaxed from left
to right, the longest first: a piece may follow the one before it if the two, put together, would be
encoded as just these two. At most one path reaches a position, and the one that reaches the end is
the encoding which repeated merging gives.

The vocabulary comes from a model file and is never trained here. Models must keep white space
as it is and have white space only at the start of pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from canvass.llm.blocks import BYTE_CODES, group_sizes, running_hash, span_hash, spread, text_blocks
from canvass.llm.tables import corpus_table

SPACE_MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_BEGIN, _UNKNOWN = -1, -2
_KNOWN_PAIRS = 400_000
_TEXT_BYTES = 1 << 18
_SHORT_WORD = 200


class Vocabulary:
    """Pieces of a model and the rules to join them. It travels to the tasks as plain data."""

    def __init__(self, pieces: list[bytes], scores: list[float], bytes_from: int):
        self.pieces, self.scores, self.bytes_from = pieces, scores, bytes_from

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        pieces = []
        for i in range(model.get_piece_size()):
            plain = not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                         or model.is_unused(i))
            text = model.id_to_piece(i).replace(SPACE_MARK, " ")
            if plain and " " in text.lstrip(" "):
                raise ValueError("a piece has white space after its start")
            pieces.append(text.encode() if plain else b"")
        if model.encode(" a  b ", out_type=str)[0] != SPACE_MARK or model.decode(
                model.encode(" a  b ")) != " a  b ":
            raise ValueError("the model changes white space")
        return cls(pieces, [model.get_score(i) for i in range(len(pieces))],
                   model.piece_to_id("<0x00>"))

    def __reduce__(self):
        return _received, (self.pieces, self.scores, self.bytes_from)

    @cached_property
    def ids(self) -> dict[bytes, int]:
        return {p: i for i, p in enumerate(self.pieces) if p}

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = sorted(self.ids.values(), key=lambda i: self.pieces[i])
        width = max(map(len, self.ids)) + 1
        low = np.array([self.pieces[i] for i in order], f"S{width}")
        high = np.array([self.pieces[i].ljust(width, b"\xff") for i in order], f"S{width}")
        return np.array(order), low, high

    @cached_property
    def _follows(self) -> dict[int, bool]:
        return {}

    @cached_property
    def _recent(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs met lately and whether they may follow each other, by a hash of the pair."""
        return np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)

    @cached_property
    def _bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all pieces in one array, with the start and size of each."""
        own = [bytes([i - self.bytes_from]) if 0 <= i - self.bytes_from < 256 else p
               for i, p in enumerate(self.pieces)]
        sizes = np.array([len(p) for p in own])
        return np.frombuffer(b"".join(own), np.uint8), np.cumsum(sizes) - sizes, sizes

    def _merge(self, text: str) -> list[bytes]:
        """Encoding of a short text by its definition: join the best pair until none is left."""
        parts = [c.encode() for c in text]
        while len(parts) > 1:
            found = [(self.scores[self.ids[a + b]], -i) for i, (a, b) in enumerate(
                zip(parts, parts[1:])) if a + b in self.ids]
            if not found:
                break
            i = -max(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece may stand behind the one before it; anything may behind none."""
        pair = before << 32 | piece
        keys, answers = self._recent
        slot = (pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        missing = np.flatnonzero((keys[slot] != pair) & (before >= 0))
        result = answers[slot] | (before < 0)
        if len(missing):
            if len(self._follows) > _KNOWN_PAIRS:
                self._follows.clear()
            known = self._follows
            for i, (key, a, b) in enumerate(zip(
                    pair[missing].tolist(), before[missing].tolist(), piece[missing].tolist(),
                    strict=True)):
                if key not in known:
                    a, b = self.pieces[a], self.pieces[b]
                    known[key] = self._merge((a + b).decode()) == [a, b]
                result[missing[i]] = known[key]
            keys[slot[missing]], answers[slot[missing]] = pair[missing], result[missing]
            # where two pairs share a slot, the answer must be that of the pair which stayed
            answers[slot[missing]] = [known[k] for k in keys[slot[missing]].tolist()]
        return result

    def find_pieces(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(positions, pieces)`` of all occurrences in ``data``, sorted by position."""
        order, low, high = self._sorted
        width = low.dtype.itemsize
        padded = np.concatenate([data, np.zeros(width, np.uint8)])
        suffixes = np.ascontiguousarray(sliding_window_view(padded, width)[:len(data)]).view(
            low.dtype)[:, 0]
        head = np.ascontiguousarray(sliding_window_view(padded, 8)[:len(data)]).view(">u8")[:, 0]
        head = head.astype(np.uint64)
        ranked = np.argsort(head)
        _, sizes = group_sizes(head[ranked])
        group = np.repeat(np.arange(len(sizes)), sizes)
        tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        ranked[tied] = ranked[tied][np.lexsort((suffixes[ranked[tied]], group[tied]))]
        suffixes = suffixes[ranked]
        first = np.searchsorted(suffixes, low, "left")
        count = np.searchsorted(suffixes, high, "left") - first
        # a position's pieces are prefixes of each other, so their order in the vocabulary is by length
        edges = np.sort(ranked[spread(first, count)] << 24 | np.repeat(np.arange(len(order)), count))
        return edges >> 24, order[edges & 0xFFFFFF]

    def encode_words(self, data: np.ndarray, starts: np.ndarray,
                     ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, counts)``: the pieces of all words, one word after the other. A word is white space
        followed by other characters, and ``data`` has a zero byte between words.

        All words are walked at the same time. A word stands at a position, tries the pieces that start
        there, the longest first, and goes back when none leads on."""
        at, piece = self.find_pieces(data)
        first = np.searchsorted(at, np.arange(len(data) + 2))
        lengths = self._bytes[2]
        words, (starts, ends) = starts, self._cut_words(data, starts, ends, at, at + lengths[piece])
        width = np.searchsorted([0xC0, 0xE0, 0xF0], data, "right") + 1  # bytes of each character
        single = np.zeros(len(data), bool)
        single[at[lengths[piece] == width[at]]] = True
        came, chosen, dead = (np.zeros(len(data) + 1, kind) for kind in (np.int64, np.int64, bool))
        before_at = np.full(len(data) + 1, _BEGIN)
        s, end, k = starts.copy(), ends, first[starts + 1] - 1
        while len(s):
            some = k >= first[s]
            t = np.where(some, piece[np.maximum(k, 0)] if len(piece) else _UNKNOWN, _UNKNOWN)
            e = s + np.where(some, lengths[t], width[s])
            good = ~dead[np.minimum(e, len(data))] & (some | ~single[s])
            check = np.flatnonzero(good & some)
            good[check] = self._may_follow(before_at[s[check]], t[check])
            back = np.flatnonzero(~good & ~some)
            on = np.flatnonzero(good)
            k = k - 1
            came[e[on]], before_at[e[on]] = s[on], t[on]
            chosen[s[on]] = np.where(some[on], k[on] + 1, _UNKNOWN)
            s[on] = e[on]
            k[on] = first[s[on] + 1] - 1
            dead[s[back]] = True
            s[back] = came[s[back]]
            k[back] = np.where(chosen[s[back]] == _UNKNOWN, first[s[back]], chosen[s[back]]) - 1
            left = s < end
            s, end, k = s[left], end[left], k[left]
        path, s, start = np.zeros(len(data) + 1, bool), ends, starts
        while len(s):
            s = came[s]
            path[s] = True
            left = s > start
            s, start = s[left], start[left]
        path = np.flatnonzero(path)
        unknown = chosen[path] == _UNKNOWN
        sizes = np.where(unknown, width[path], 1)
        ids = self.bytes_from + data[spread(path, sizes)].astype(np.int32)
        place = np.concatenate([[0], np.cumsum(sizes)])
        ids[place[:-1][~unknown]] = piece[chosen[path[~unknown]]]
        return ids, np.diff(place[np.searchsorted(path, np.append(words, len(data)))])

    @staticmethod
    def _cut_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, piece_starts: np.ndarray,
                   piece_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words cut at the characters that no piece reaches across. Nothing is ever joined there, so the
        parts can be walked at the same time; a text without spaces isn't one long walk. Where all words are
        short, the walk is too, and they stay as they are."""
        if not len(starts) or (ends - starts).max() <= _SHORT_WORD:
            return starts, ends
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, piece_starts + 1, 1)
        np.add.at(change, piece_ends, -1)
        free = (np.cumsum(change)[:-1] == 0) & (data & 0xC0 != 0x80)
        free[starts] = False
        free[ends[ends < len(data)]] = False  # the zero bytes between words
        cuts = np.flatnonzero(free)
        return np.union1d(starts, cuts), np.union1d(ends, cuts)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: the pieces of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""
        raw = data.tobytes()
        marked = [b" " + raw[a:b] if b > a else b"" for a, b in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        text = b"".join(marked)
        if not text:
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        begin = np.cumsum([0, *map(len, marked)])
        space = np.frombuffer(text, np.uint8) == 32
        fresh = space.copy()
        fresh[1:] &= ~space[:-1]
        fresh[begin[:-1][np.diff(begin) > 0]] = True
        starts = np.flatnonzero(fresh)
        ends = np.append(starts[1:], len(text))
        hashes = span_hash(running_hash(BYTE_CODES[np.frombuffer(text, np.uint8)]), starts, ends)
        order = np.argsort(hashes, kind="stable")
        first, sizes = group_sizes(hashes[order])
        word = np.empty(len(starts), np.int64)
        word[order] = np.repeat(np.arange(len(first)), sizes)
        chosen = order[first]
        sizes = ends[chosen] - starts[chosen]
        begins = np.cumsum(sizes + 1) - sizes - 1
        joined = np.zeros(int((sizes + 1).sum()), np.uint8)
        joined[spread(begins, sizes)] = np.frombuffer(text, np.uint8)[spread(starts[chosen], sizes)]
        flat, counts = self.encode_words(joined, begins, begins + sizes)
        ids = flat[spread((np.cumsum(counts) - counts)[word], counts[word])]
        total = np.concatenate([[0], np.cumsum(counts[word])])
        return ids, total[np.searchsorted(starts, begin)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[bytes, np.ndarray]:
        """``(data, offsets)`` of the texts whose pieces :meth:`encode` gave."""
        data, starts, sizes = self._bytes
        out = data[spread(starts[ids], sizes[ids])]
        ends = np.concatenate([[0], np.cumsum(sizes[ids])])[bounds]
        keep = np.ones(len(out), bool)
        keep[ends[:-1][np.diff(ends) > 0]] = False
        return out[keep].tobytes(), ends - np.concatenate([[0], np.cumsum(np.diff(ends) > 0)])


_last_received: list[Vocabulary] = []


def _received(pieces: list[bytes], scores: list[float], bytes_from: int) -> Vocabulary:
    """The vocabulary sent with a task; the same one as before keeps what it has worked out."""
    if not _last_received or (_last_received[0].pieces, _last_received[0].scores) != (pieces, scores):
        _last_received[:] = [Vocabulary(pieces, scores, bytes_from)]
    return _last_received[0]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text",
                 out: str = "pieces", restored: str = "restored") -> DataFrame:
    """``docs`` plus the piece ids of ``text`` in ``out`` and, in ``restored``, whether decoding them gives
    the text back; existing columns of these names are replaced. A null or empty text has no pieces.

    The model writes a space as a mark of its own. Where a text has that very mark, it is encoded as a
    space and so can't be restored."""
    names = [c for c in docs.columns if c not in (out, restored)]
    source = docs.select(*names, F.col(text).alias("_encoded_text"))
    schema = docs.select(*names).schema.add(out, ArrayType(IntegerType())).add(
        restored, "boolean")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = pc.replace_substring(batch.column(batch.num_columns - 1), SPACE_MARK, " ")
            marked = pc.match_substring(batch.column(batch.num_columns - 1), SPACE_MARK)
            batch = batch.set_column(batch.num_columns - 1, "_encoded_text", plain).append_column(
                "_marked", pc.fill_null(marked, False))
            for part, data, offsets in text_blocks(batch, "_encoded_text", _TEXT_BYTES):
                ids, bounds = vocabulary.encode(data, offsets)
                back, ends = vocabulary.decode(ids, bounds)
                raw = data.tobytes()
                same = [back[a:b] == raw[c:d] for a, b, c, d in zip(
                    ends[:-1].tolist(), ends[1:].tolist(), offsets[:-1].tolist(),
                    offsets[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-2], pa.ListArray.from_arrays(bounds.astype(np.int32), ids),
                     pc.and_not(pa.array(same, pa.bool_()), part.column(part.num_columns - 1))],
                    names=[*names, out, restored])

    return source.mapInArrow(encode, schema)


def decode_pieces(docs: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces",
                  out: str = "decoded") -> DataFrame:
    """``docs`` plus the text that the ids in ``pieces`` stand for; none or null gives an empty text."""
    names = [c for c in docs.columns if c != out]
    source = docs.select(*names, F.coalesce(pieces, F.array().cast("array<int>")).alias("_ids"))
    schema = docs.select(*names).schema.add(out, "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = part.column(part.num_columns - 1)
                sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
                data, ends = vocabulary.decode(
                    lists.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *sizes]))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(
                    [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])],
                    pa.string())], names=[*names, out])

    return source.mapInArrow(decode, schema)


def encoded_documents(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    vocabulary = Vocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "restored")
