"""Byte-level BPE encoding and decoding of text columns.

Texts are cut into pieces without matching a pattern. Every character gets a class from a table
over code points; each class is a transition function of a small automaton. Functions compose
associatively, and only a few dozen different ones can arise, so a table holds every product. The
state before every character then comes from a blocked scan over numpy arrays, and state and class
together say where a piece starts. The byte slices between starts are then
merged pair by pair, lowest rank first, with a bounded cache for repeated pieces.

Token ids are kept as packed little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from revlens.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
CACHED_PIECES = 2**19
BLOCK = 64  # functions composed in a row before the scan goes one level up
SLICE = 1 << 20  # characters worked on at once
SHORT_PIECE = 64

# Character classes: letter, number, other; white space inside a run or at the end of the text;
# a blank, or another white-space character, before a visible one; an apostrophe that could open
# a contraction of two or three characters. OPENS is added for the first character of a text.
LETTER, NUMBER, OTHER, SPACE, BLANK, BREAK, SHORT, LONG = range(8)
OPENS = 8
# States: next character starts a piece; inside letters, numbers, others, white space; after a
# blank that joins what follows; with one or two letters of a contraction to come.
START, LETTERS, NUMBERS, OTHERS, SPACES, JOINS, LAST, LAST_TWO = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece starts, for every (class, state)."""
    step = np.zeros((16, 8), np.uint8)
    starts = np.ones((16, 8), bool)
    own = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SPACE: SPACES, BLANK: JOINS, BREAK: START, SHORT: LAST, LONG: LAST_TWO}
    for kind, state in own.items():
        step[kind], step[kind + OPENS] = state, state
    for kind, inside in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS), (SHORT, OTHERS), (LONG, OTHERS)):
        for state in (inside, JOINS):  # the piece goes on; an apostrophe in it opens nothing
            step[kind, state], starts[kind, state] = inside, False
    starts[SPACE, SPACES] = False
    step[LETTER, LAST], starts[LETTER, LAST] = START, False
    step[LETTER, LAST_TWO], starts[LETTER, LAST_TWO] = LAST, False
    return step, starts


STEP, STARTS = _automaton()


def _products() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every function the classes can compose to: their values, their products, and each class's own.

    Number 0 is the identity. ``products[f, g]`` is the function "first f, then g".
    """
    found = {tuple(range(8)): 0}
    todo = list(found)
    for f in todo:
        for kind in STEP:
            g = tuple(int(kind[state]) for state in f)
            if g not in found:
                found[g] = len(found)
                todo.append(g)
    products = np.array([[found[tuple(g[state] for state in f)] for g in todo] for f in todo], np.uint8)
    return np.array(todo, np.uint8), products, np.array([found[tuple(map(int, kind))] for kind in STEP], np.uint8)


VALUES, PRODUCTS, OF_CLASS = _products()


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    points = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\p{White_Space}")):
        kinds[[ord(c) for c in regex.findall(pattern, points)]] = kind
    return kinds


def states_before(functions: np.ndarray) -> np.ndarray:
    """State before each transition function (by number), starting from state 0.

    Blocks of functions are multiplied side by side, the block products are scanned the same way,
    and the states then run through every block at once.
    """
    n = len(functions)
    rows = -(-n // BLOCK)
    padded = np.zeros(rows * BLOCK, np.uint8)
    padded[:n] = functions
    blocks = np.ascontiguousarray(padded.reshape(rows, BLOCK).T)  # every step reads one dense row
    if rows == 1:
        state = np.zeros(1, np.uint8)
    else:
        whole = blocks[0]
        for step in blocks[1:]:
            whole = PRODUCTS[whole, step]
        state = states_before(whole)
    out = np.empty((BLOCK, rows), np.uint8)
    for i, step in enumerate(blocks):
        out[i] = state
        state = VALUES[step, state]
    return out.T.reshape(-1)[:n]


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Indexes of the characters that start a piece; ``first`` flags those that open a text."""
    kinds = _classes()[points]
    white = kinds == SPACE
    ends = np.append(first[1:], True)
    visible_next = ~(np.append(white[1:], True) | ends)
    kinds[white & visible_next] = BREAK
    kinds[white & visible_next & (points == 0x20)] = BLANK
    marks = np.flatnonzero(points == ord("'"))
    if len(marks):
        after = np.append(points, [0, 0]).astype(np.uint32)
        one, two = after[marks + 1], after[marks + 2]
        inner = ~np.append(ends, True)[marks]
        inner2 = inner & ~np.append(ends, True)[marks + 1]
        pair = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        kinds[marks[inner & np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        kinds[marks[inner2 & (pair[0] | pair[1] | pair[2])]] = LONG
    kinds[first] += OPENS
    return np.flatnonzero(STARTS[kinds, states_before(OF_CLASS[kinds])])


def _parts(texts: Sequence[str]) -> Iterator[tuple[int, str]]:
    """Texts with their index; long ones in several parts, cut where a piece must start."""
    for i, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = min(at + SLICE, len(text))
            while end < len(text) and not (text[end] == " " and not text[end - 1].isspace()):
                end += 1
            yield i, text[at:end]
            at = end


def text_pieces(texts: Sequence[str]) -> Iterator[tuple[int, list[bytes]]]:
    """Index and pieces (UTF-8 bytes, in order) of every text; long texts come in several turns."""
    group: list[tuple[int, str]] = []
    size = 0
    for i, part in _parts(texts):
        group.append((i, part))
        size += len(part)
        if size >= SLICE:
            yield from _cut(group)
            group, size = [], 0
    if group:
        yield from _cut(group)


def _cut(group: list[tuple[int, str]]) -> Iterator[tuple[int, list[bytes]]]:
    """The pieces of a group of parts, found in one scan."""
    text = "".join(part for _, part in group)
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(part) for _, part in group])
    first = np.zeros(len(points), bool)
    first[0] = True
    first[ends[:-1]] = True
    starts = piece_starts(points, first)
    stops = np.searchsorted(starts, ends).tolist()
    data = text.encode("utf-8")
    if len(data) != len(points):
        width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        starts = (np.cumsum(width) - width)[starts]
    at = [*starts.tolist(), len(data)]
    begin = 0
    for (i, _), stop in zip(group, stops):
        yield i, [data[a:b] for a, b in zip(at[begin:stop], at[begin + 1 : stop + 1])]
        begin = stop


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: join the neighbouring pair of lowest rank until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    if n <= SHORT_PIECE:
        return _merge_short(piece, ranks)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # part i is piece[i:end[i]]
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = end[i]
        if j <= i or j >= n or end[j] != stop or j >= stop:
            continue  # one of the two parts has changed since
        end[i], end[j] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if (h := before[i]) >= 0 and (r := ranks.get(piece[h:stop])) is not None:
            heapq.heappush(heap, (r, h, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


def _merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for a short piece, where scanning a list is quicker than keeping a heap."""
    none, rank = len(ranks) + 1, ranks.get
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:])]  # of each part with the next
    pairs.append(none)
    while (low := min(pairs)) != none:
        i = pairs.index(low)
        joined = parts[i] = parts[i] + parts[i + 1]
        del parts[i + 1], pairs[i]
        if i + 1 < len(parts):
            pairs[i] = rank(joined + parts[i + 1], none)
        if i:
            pairs[i - 1] = rank(parts[i - 1] + joined, none)
    return [ranks[part] for part in parts]


class PieceCache(dict):
    """Packed token ids by piece, merged on first sight; emptied when full."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = array("I", merge(piece, self.ranks)).tobytes()
        return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: one base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_CACHES: dict[int, PieceCache] = {}  # by vocabulary; they outlive the tasks of a worker


def encoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A column function from text to packed token ids; null gives null."""
    shared = spark.sparkContext.broadcast(ranks)
    vocabulary = zlib.crc32(b"\n".join(sorted(ranks, key=ranks.get)))

    @F.arrow_udf(BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        if vocabulary not in _CACHES:
            _CACHES[vocabulary] = PieceCache(shared.value)
        look_up = _CACHES[vocabulary].__getitem__
        ids = [b""] * len(texts)
        for i, pieces in text_pieces(texts.fill_null("").to_pylist()):
            ids[i] += b"".join(map(look_up, pieces))
        return pa.array(ids, pa.binary(), mask=np.asarray(texts.is_null()))

    return encode


def decoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A column function from packed token ids to the bytes they stand for; null gives null."""
    shared = spark.sparkContext.broadcast([token for token, _ in sorted(ranks.items(), key=lambda x: x[1])])

    @F.arrow_udf(BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        tokens = shared.value.__getitem__
        return pa.array([None if i is None else b"".join(map(tokens, np.frombuffer(i, "<u4").tolist())) for i in ids.to_pylist()], pa.binary())

    return decode


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the packed token ids of ``text``; a null text counts as empty, other columns stay."""
    return documents.withColumn(out, encoder(documents.sparkSession, ranks)(F.coalesce(F.col(text), F.lit(""))))


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def default_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The 50k byte-level vocabulary in ``folder`` (the environment's ``TOKENIZER_DIR`` if None)."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: token count, digest of the ids, and digest of the text decoded from them."""
    ranks = default_ranks()
    encoded = encode_documents(read_table(spark, root, "documents", ["doc_id", "text"]), ranks)
    decoded = encoded.withColumn("decoded", decoder(spark, ranks)("token_ids"))
    return decoded.select(
        "doc_id",
        token_count(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
