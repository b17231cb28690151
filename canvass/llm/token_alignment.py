"""Alignment of the tokens that two tokenizers make of the same text.

Both sequences cover the same bytes. The text falls into groups at the places where a token of each
ends: the smallest parts that both tokenizers cut out. To find them, every token points to the
token of the other sequence that overlaps it and reaches farthest to the right. Doubling these
pointers (each token takes over the pointer of the token it points to) leads every token to the last
token of its group in a logarithmic number of steps, for all texts at once.

Words repeat, and both tokenizers start a new token at a space behind other characters. So a
task aligns each distinct part between such spaces once and keeps it, up to a bounded number. A space at the
end of a text stays with the part before it, since SentencePiece has no tokens for an empty part.

Two tokens are linked where they end together. :func:`link_scores` counts linked pairs over the whole
corpus, which tells how well the tokens of a text translate.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from canvass.llm.blocks import spread, text_blocks
from canvass.llm.byte_bpe import Numbers
from canvass.llm.tables import corpus_table, stored

BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
_KNOWN_PARTS, _KNOWN_CHARS = 300_000, 16 << 20
_LEARNED_TOGETHER = 20_000
_PART_START = re.compile(r"(?<=\S) (?!\Z)")
_MEASURES = ("n_a", "n_b", "n_groups")


def follow_pointers(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """The last token of each token's group, for the tokens of two sequences that cover the same bytes and end
    at ``a_ends`` and ``b_ends``. Tokens of the second are numbered behind those of the first; where
    two tokens end together, the group's last one is that of the second."""
    n = len(a_ends)
    over_a = np.searchsorted(b_ends, a_ends) + n  # covers the last byte, so it reaches at least as far
    over_b = np.searchsorted(a_ends, b_ends)
    over_b = np.where(a_ends[over_b] == b_ends, np.arange(n, n + len(b_ends)), over_b)
    pointer = np.concatenate([over_a, over_b])
    while True:
        further = pointer[pointer]
        if np.array_equal(further, pointer):
            return pointer
        pointer = further


class TokenPair:
    """A byte-level tokenizer file and a SentencePiece model. It travels to the tasks as plain data."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        self.byte_tokenizer, self.piece_model = byte_tokenizer, piece_model

    @classmethod
    def load(cls, byte_tokenizer_file: str, piece_model_file: str) -> TokenPair:
        with open(byte_tokenizer_file, encoding="utf-8") as a, open(piece_model_file, "rb") as b:
            return cls(a.read(), b.read())

    def __reduce__(self):
        return _received, (self.byte_tokenizer, self.piece_model)

    @cached_property
    def aligner(self) -> Aligner:
        return Aligner(self)


_last_received: list[TokenPair] = []


def _received(byte_tokenizer: str, piece_model: bytes) -> TokenPair:
    """The pair sent with a task; the same one as before keeps the parts it has aligned."""
    if not _last_received or _last_received[0].piece_model != piece_model or (
            _last_received[0].byte_tokenizer != byte_tokenizer):
        _last_received[:] = [TokenPair(byte_tokenizer, piece_model)]
    return _last_received[0]


def _byte_table() -> dict[str, int]:
    """The characters that byte-level tokenizers write for bytes: printable ones stand for themselves, the
    others for the characters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenBytes:
    """The bytes that each token stands for, in one array."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def spell(self, ids: np.ndarray, counts: np.ndarray, text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether the tokens of each part give its text; ``counts`` and ``lengths`` belong to the parts."""
        data = self.data[spread(self.starts[ids], self.sizes[ids])]
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[np.cumsum(counts)]
        same = np.diff(ends, prepend=0) == lengths
        sizes, text_ends = lengths[same], np.cumsum(lengths)
        wrong = data[spread(ends[same] - sizes, sizes)] != text[spread(text_ends[same] - sizes, sizes)]
        same[np.flatnonzero(same)[np.repeat(np.arange(len(sizes)), sizes)[wrong]]] = False
        return same


class Aligner:
    """Aligns texts through their distinct parts."""

    def __init__(self, pair: TokenPair):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.first = Tokenizer.from_str(pair.byte_tokenizer)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=pair.piece_model)
        table = _byte_table()
        named = self.first.get_vocab(with_added_tokens=False)
        tokens = [b""] * (max(named.values()) + 1)
        for token, i in named.items():
            tokens[i] = bytes(table[c] for c in token) if all(c in table for c in token) else token.encode()
        self.a_tokens = TokenBytes(tokens)
        pieces = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.b_tokens = TokenBytes([
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)])
        self.forget()

    def forget(self) -> None:
        self.numbers, self.chars, self.groups = Numbers(), 0, []
        self.measures = np.zeros((0, 3), np.int64)  # tokens of each kind, groups (0: not aligned)
        self.links = np.zeros(0, np.int64)

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """``(measures, links, bounds, groups)``: tokens of each kind and groups of every text; its links,
        ``a << 32 | b``, between its bounds; and its groups as text. A text has none of them if it is empty or
        if the tokens of either kind don't spell it."""
        if len(self.numbers) > _KNOWN_PARTS or self.chars > _KNOWN_CHARS:
            self.forget()
        known, number = len(self.numbers), self.numbers.__getitem__
        parts = [np.fromiter(map(number, _PART_START.split(t)), np.int64) if t else np.zeros(0, np.int64)
                 for t in texts]
        fresh = list(islice(self.numbers, known, None))
        for at in range(0, len(fresh), _LEARNED_TOGETHER):
            self.learn(fresh[at:at + _LEARNED_TOGETHER])
        parts = [p if self.measures[p, 2].all() else p[:0] for p in parts]
        groups = [";".join(map(self.groups.__getitem__, p.tolist())) for p in parts]
        bounds = np.cumsum([0, *map(len, parts)])
        parts = np.concatenate([np.zeros(0, np.int64), *parts])
        totals = np.zeros((len(parts) + 1, 3), np.int64)
        np.cumsum(self.measures[parts], axis=0, out=totals[1:])
        sizes = self.measures[:, 2]  # one link for each group
        links = self.links[spread((np.cumsum(sizes) - sizes)[parts], sizes[parts])]
        return np.diff(totals[bounds], axis=0), links, totals[bounds, 2], groups

    def learn(self, parts: list[str]) -> None:
        """Align new parts, each with the space before it, as one run of tokens."""
        marked = [" " + p for p in parts]
        text = [m.encode() for m in marked]
        a = [e.ids for e in self.first.encode_batch_fast(marked, add_special_tokens=False)]
        b = self.second.encode(parts, num_threads=1)
        a_counts, b_counts, lengths = (np.fromiter(map(len, x), np.int64, len(parts)) for x in (a, b, text))
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        text = np.frombuffer(b"".join(text), np.uint8)
        spelt = self.a_tokens.spell(a, a_counts, text, lengths) & self.b_tokens.spell(b, b_counts, text, lengths)
        a, b = a[np.repeat(spelt, a_counts)], b[np.repeat(spelt, b_counts)]
        a_counts, b_counts = a_counts * spelt, b_counts * spelt
        a_ends, b_ends = np.cumsum(self.a_tokens.sizes[a]), np.cumsum(self.b_tokens.sizes[b])
        last = follow_pointers(a_ends, b_ends) if len(a) else np.zeros(0, np.int64)
        a_last, b_last = last[:len(a)], last[len(a):]
        ends = np.flatnonzero(b_last == np.arange(len(a), len(last)))  # the last tokens of all groups
        partner = np.searchsorted(a_ends, b_ends[ends])
        part = np.repeat(np.arange(len(parts)), b_counts)[ends]
        n_groups = np.bincount(part, minlength=len(parts))
        self.measures = np.concatenate([self.measures, np.column_stack([a_counts, b_counts, n_groups])])
        self.links = np.concatenate([self.links, a[partner] << 32 | b[ends]])
        self.groups += write_groups(a, a_last, b, b_last, part, len(parts))
        self.chars += sum(map(len, parts))


def write_groups(a: np.ndarray, a_last: np.ndarray, b: np.ndarray, b_last: np.ndarray, part: np.ndarray,
                 n_parts: int) -> list[str]:
    """The groups of each part as ``a1,a2|b1;a3|b2,b3``. ``part`` is that of each group, in order."""
    order = np.argsort(np.concatenate([2 * a_last, 2 * b_last + 1]), kind="stable")
    last = np.concatenate([a_last, b_last])[order]
    kind = order >= len(a)
    signs = np.full(len(order), ord(","))
    signs[:-1][kind[:-1] < kind[1:]] = ord("|")
    ends = np.flatnonzero(np.append(last[1:] != last[:-1], True)[:len(order)])
    signs[ends] = np.where(np.append(part[1:] != part[:-1], True)[:len(part)], ord("\n"), ord(";"))
    ids = map(str, np.concatenate([a, b])[order].tolist())
    written = iter("".join(map(str.__add__, ids, map(chr, signs.tolist()))).split("\n"))
    aligned = np.zeros(n_parts, bool)
    aligned[part] = True
    return [next(written) if some else "" for some in aligned.tolist()]


def align_tokens(docs: DataFrame, pair: TokenPair, text: str = "text", groups: str = "groups",
                 links: str = "links") -> DataFrame:
    """``docs`` plus ``n_a`` and ``n_b`` (tokens of each kind), ``n_groups``, ``groups`` (ids of both kinds, as
    ``a1,a2|b1;a3|b2,b3``) and ``links`` (``a << 32 | b`` for each two tokens that end together). Existing
    columns of these names are replaced.

    The first tokenizer reads the text behind a space, as the second does by itself. A text that is null or
    empty, or that the tokens of either kind don't spell byte by byte, has no tokens. Names of
    special tokens in a text are plain text."""
    added = [*_MEASURES, groups, links]
    names = [c for c in docs.columns if c not in added]
    source = docs.select(*names, F.col(text).alias("_aligned_text"))
    schema = docs.select(*names).schema
    for name in _MEASURES:
        schema = schema.add(name, "long")
    schema = schema.add(groups, "string").add(links, ArrayType(LongType()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in text_blocks(batch, "_aligned_text"):
                measures, linked, bounds, written = pair.aligner.align(
                    pc.fill_null(part.column(part.num_columns - 1), "").to_pylist())
                yield pa.RecordBatch.from_arrays([
                    *part.columns[:-1], *(pa.array(m) for m in measures.T), pa.array(written, pa.string()),
                    pa.ListArray.from_arrays(bounds.astype(np.int32), linked)], names=[*names, *added])

    return source.mapInArrow(align, schema)


def link_scores(aligned: DataFrame, links: str = "links") -> DataFrame:
    """``aligned`` with its ``links`` replaced by their number ``n_links`` and two scores of the corpus-wide
    counts of linked pairs: ``n_best``, the links to the token that their second token is linked with most
    often (ties included), and ``count_sum``, the counts of all links added up. Rows without links
    have zeros.

    The links are written to the shared folder and read twice. The table of pairs is broadcast if its
    files are below Spark's limit for that; otherwise links and pairs are joined by a shuffle."""
    kept = [c for c in aligned.columns if c not in (links, "n_links", "n_best", "count_sum")]
    kept.append("n_links")
    aligned = aligned.withColumn("n_links", F.size(links).cast("long"))
    rows = stored(aligned.select(*kept, links, F.monotonically_increasing_id().alias("_row")), "aligned")
    linked = rows.select("_row", F.explode(links).alias("pair"))
    counts = linked.groupBy("pair").agg(F.count("*").alias("n"))
    second = F.expr("pair & 4294967295")
    counts = stored(counts, "linked-pairs")
    highest = counts.groupBy(second.alias("b")).agg(F.max("n").alias("highest"))
    scored = stored(counts.withColumn("b", second).join(highest, "b").select(
        "pair", "n", F.expr("cast(n = highest as long)").alias("best")), "scored-pairs")
    sums = linked.join(scored, "pair").groupBy("_row").agg(
        F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    return rows.join(sums, "_row", "left").select(
        *kept, F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"))


def aligned_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pair = TokenPair.load(os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_MODEL))
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, pair).withColumn(
        "groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    return link_scores(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
