"""Byte-level BPE for vocabularies given as ranks, as in ``.tiktoken`` files.

A text is split into pieces by a pattern.  Bytes map to Latin-1 characters, so one
Aho-Corasick pass over a piece finds the longest token at each position.  The encoder
takes it if it is compatible with the token before it; otherwise it tries the next shorter
token, or steps back and never comes to that position again.  Two neighbours
are compatible if merging their joined bytes by rank gives just these two tokens, and a
sequence of compatible neighbours is what merging the whole piece gives.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.shared import documents, quoted, with_derived

#: Contractions, words, numbers and signs with the blank before them, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same pieces of text that is all ASCII, in a form that the faster ``re`` reads.
ASCII_PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
#: Pieces remembered with their ids, and the most characters of such a piece; a full memory is emptied.
REMEMBERED, SHORT = 300_000, 100
#: Bytes of the longest piece that is merged step by step, which is faster for short ones.
BRIEF = 32
#: Pairs of neighbours remembered; a full memory is emptied.
PAIRS = 1 << 19
#: Bytes of text in one output batch, which always holds whole texts.
BATCH_BYTES = 1 << 22


@lru_cache(1)
def _stand_ins() -> dict[int, str]:
    """A character of the right kind for each one that ``regex`` and the ``tiktoken`` library class differently."""
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single, out = {bytes([b]): b for b in range(256)}, {}
    for kind, plain in ((r"\p{L}", "a"), (r"\p{N}", "0")):
        library = tiktoken.Encoding("kinds", pat_str=kind, mergeable_ranks=single, special_tokens={})
        known, here = set(bytes(library.encode_ordinary(points)).decode()), set(regex.findall(kind, points))
        out |= dict.fromkeys(map(ord, here - known), "!") | dict.fromkeys(map(ord, known - here), plain)
    return out


def read_ranks(source: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are their ids, from the text of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in source.splitlines() if line)}


class RankCodec:
    """Encoder of one vocabulary: the text of a rank file, and the pattern that splits texts."""

    def __init__(self, source: str, pattern: str = PATTERN):
        self.ranks = read_ranks(source)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.lengths = [len(self.tokens.get(rank, b"")) for rank in range(max(self.tokens) + 1)]
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.pattern = regex.compile(pattern)
        self.ascii_pattern = re.compile(ASCII_PATTERN) if pattern == PATTERN else self.pattern
        self.stand_ins = _stand_ins()
        odd = np.array(sorted(self.stand_ins), np.int64)
        runs = np.split(odd, np.flatnonzero(np.diff(odd) > 1) + 1) if len(odd) else []
        self.odd = re.compile("[" + "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs) + "]" if runs else "(?!)")
        self.pairs: dict[int, bool] = {}
        self.shorter = lru_cache(None)(self._shorter)
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """Matches of the split pattern in a text."""
        if text.isascii():
            return self.ascii_pattern.findall(text)
        if not self.odd.search(text):
            return self.pattern.findall(text)
        return [text[slice(*match.span())] for match in self.pattern.finditer(text.translate(self.stand_ins))]

    def _compatible(self, left: int, right: int) -> bool:
        """As :meth:`_fits`, remembering pairs."""
        fits = self.pairs.get(left << 32 | right)
        if fits is None:
            if len(self.pairs) >= PAIRS:
                self.pairs.clear()
            fits = self.pairs[left << 32 | right] = self._fits(left, right)
        return fits

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens by rank leaves the boundary between them."""
        parts = [bytes([b]) for b in self.tokens[left] + self.tokens[right]]
        while len(parts) > 2:
            merged = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            i = merged.index(min(merged))
            if merged[i] == len(self.ranks):
                return False
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0] == self.tokens[left] and parts[0] + parts[1] not in self.ranks

    def _shorter(self, token: int) -> int | None:
        """The longest shorter token that begins a token."""
        text = self.tokens[token]
        return next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), None)

    def _merged(self, piece: bytes) -> list[int]:
        """Token ids of one piece by merging its bytes by rank, whose time grows with the square of its length."""
        rank, none = self.ranks.get, len(self.lengths)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        merges = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while merges and (lowest := min(merges)) < none:
            i = merges.index(lowest)
            parts[i] += parts.pop(i + 1)
            del merges[i]
            if i < len(merges):
                merges[i] = rank(parts[i] + parts[i + 1], none)
            if i:
                merges[i - 1] = rank(parts[i - 1] + parts[i], none)
        return [self.ranks[part] for part in parts]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece, in time linear in its length."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) <= BRIEF:
            return self._merged(piece)
        longest = [0] * len(piece)
        for end, (length, token) in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - length] = token  # ends ascend, so the longest comes last
        lengths, fits, shorter, stop = self.lengths, self._compatible, self.shorter, len(piece)
        ids, at, token, dead = [], 0, longest[0], set()
        while True:
            end = at + lengths[token]
            if end not in dead and (not ids or fits(ids[-1], token)):
                ids.append(token)
                if end == stop:
                    return ids
                at, token = end, longest[end]
                continue
            token = shorter(token)
            while token is None:
                dead.add(at)
                last = ids.pop()
                at, token = at - lengths[last], shorter(last)

    def _learn(self, piece: str) -> bytes:
        ids = np.array(self.encode_piece(piece.encode()), "<i4").tobytes()
        if len(piece) <= SHORT:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text, packed as little-endian 32-bit integers."""
        known, learn = self.known.get, self._learn
        return b"".join([known(piece) or learn(piece) for piece in self.pieces(text)])


@lru_cache(2)
def _codec(source: str, pattern: str) -> RankCodec:
    return RankCodec(source, pattern)


@lru_cache(2)
def _tokens(source: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(source).items()}


def rank_file(path: str | None = None) -> str:
    """Text of a rank file; by default byte_bpe_multi_50k.tiktoken in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def _batches(batch: pa.RecordBatch, sizes: np.ndarray, name: str, make):
    """Replace the last column by ``make(its values)``, a few megabytes at a time."""
    block = np.cumsum(sizes) // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        part = batch.slice(low, high - low)
        made = make(part.column(part.num_columns - 1))
        yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], names=[*batch.schema.names[:-1], name])


def encode_texts(
    docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids", rank_path: str | None = None, pattern: str = PATTERN, packed: bool = False,
) -> DataFrame:
    """Add the token ids of each whole text: an array of integers or, if ``packed``, their little-endian 32-bit form.

    The text of a special token is ordinary text.  NULL and empty texts have no ids; an existing ``ids_col`` is replaced.
    """
    source = rank_file(rank_path)

    def ids(texts: pa.Array) -> pa.Array:
        codec = _codec(source, pattern)
        made = [codec.encode(text) if text else b"" for text in texts.to_pylist()]
        if packed:
            return pa.array(made, pa.binary())
        first = np.concatenate(([0], np.cumsum([len(p) // 4 for p in made])))
        return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(np.frombuffer(b"".join(made), "<i4")))

    def run(batches):
        for batch in batches:
            sizes = pa.compute.binary_length(batch.column(batch.num_columns - 1)).fill_null(0)
            yield from _batches(batch, sizes.to_numpy(zero_copy_only=False), "ids", ids)

    return with_derived(docs, ids_col, F.col(quoted(text_col)).cast("string"), run, "ids binary" if packed else "ids array<int>")


def decode_ids(rows: DataFrame, ids_col: str = "token_ids", bytes_col: str = "decoded", rank_path: str | None = None) -> DataFrame:
    """Add the bytes that token ids, packed or not, stand for; NULL gives no bytes.

    Tokens may end within a character, so only the ids of a whole text are sure to give valid UTF-8.
    """
    source = rank_file(rank_path)

    def run(batches):
        token = _tokens(source).__getitem__

        def texts(ids: pa.Array) -> pa.Array:
            lists = [np.frombuffer(i or b"", "<i4").tolist() for i in ids.to_pylist()] if pa.types.is_binary(ids.type) else ids.to_pylist()
            return pa.array([b"".join(map(token, i or [])) for i in lists], pa.binary())

        for batch in batches:
            ids = batch.column(batch.num_columns - 1)
            sizes = pa.compute.binary_length(ids) if pa.types.is_binary(ids.type) else pa.compute.multiply(ids.value_lengths(), 4)
            yield from _batches(batch, sizes.fill_null(0).to_numpy(zero_copy_only=False), "decoded", texts)

    return with_derived(rows, bytes_col, F.col(quoted(ids_col)), run, "decoded binary")


def rank_token_report(spark: SparkSession, base: str) -> DataFrame:
    """Number of tokens, and digests of the packed ids and of the decoded bytes, for every stored document."""
    encoded = encode_texts(documents(spark, base).select("doc_id", "text"), packed=True).drop("text")
    return decode_ids(encoded).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
