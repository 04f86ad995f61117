"""Byte-level BPE encoding in linear time, and decoding through an offset table.

A text is cut into pieces (a word with the space before it, a number, a run of
signs, white space).  Within a piece the encoder takes the longest vocabulary
token at each position, found by an Aho-Corasick automaton, and keeps it if it is
compatible with the token before it, that is, if the merge rules would leave the
boundary between the two alone.  Otherwise it tries the next shorter token, or
steps back.  The result is exactly what applying the merge rules in order gives.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inspectra.llm import words
from inspectra.llm.shared import documents, sha256, with_derived

#: Slots of the table of compatible token pairs; a newer pair takes the place of an older one.
PAIRS = 1 << 20
#: Pieces remembered with their ids; the memory is emptied when it is full.
REMEMBERED = 400_000

_LETTER, _NUMBER, _SIGN, _SPACE, _UNKNOWN = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(1)
def _classes() -> np.ndarray:
    """Kind of each code point; those that this machine's tables don't know yet are left to the library."""
    table = np.full(0x110000, _SIGN, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+"), (_UNKNOWN, r"[\p{Cn}\p{Co}]+")):
        for run in regex.finditer(pattern, points):
            table[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    return table


def _byte_names() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encoder and decoder of one byte-level BPE vocabulary, given as the text of its JSON file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, names = spec["model"], _byte_names()
        self.source = source
        self.ids = {bytes(names[c] for c in token): i for token, i in model["vocab"].items()}
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*self.ids.values(), *self.special.values()])
        self.tokens = [b""] * size
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.halves, self.merged, newest = {}, {}, -1
        for rule in model["merges"]:
            left, right = (self.ids[bytes(names[c] for c in x)] for x in (rule.split(" ") if isinstance(rule, str) else rule))
            whole = self.ids[self.tokens[left] + self.tokens[right]]
            if whole <= max(left, right, newest):
                raise ValueError("token ids must follow the order of the merge rules")
            self.halves[whole], self.merged[left, right], newest = (left, right), whole, whole
        self.automaton = ahocorasick.Automaton()
        self.single = np.full(257, -1, np.int64)  # 256 stands between pieces
        for token, i in self.ids.items():
            if len(token) > 1:
                self.automaton.add_word(token.decode("latin-1"), i)
            else:
                self.single[token[0]] = i
        self.automaton.make_automaton()
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.left, self.right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        for whole, (left, right) in self.halves.items():
            self.left[whole], self.right[whole] = left, right
        rules = np.array([(left << 32 | right, whole) for (left, right), whole in self.merged.items()] or [(-1, 0)], np.int64)
        self.rules = rules[np.argsort(rules[:, 0])]
        self.shorter = np.full(size, -2, np.int64)
        self.pairs = np.full(PAIRS, -1, np.int64)
        self.known: dict[bytes, bytes] = {}
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in self.tokens])))
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.library = None

    def _undo(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the merge rules keep the boundary between each pair of tokens.

        The last merges are undone one by one, back to single bytes; a boundary
        falls if at some moment the two tokens beside it would have merged
        before either became part of a larger one.
        """
        fits, rows = np.ones(len(left), bool), np.arange(len(left))
        before_left = before_right = np.full(len(left), len(self.tokens))
        while len(rows):
            pair = left << 32 | right
            at = np.minimum(np.searchsorted(self.rules[:, 0], pair), len(self.rules) - 1)
            whole = np.where(self.rules[at, 0] == pair, self.rules[at, 1], len(self.tokens) + 1)
            falls = (whole < before_left) & (whole <= before_right)
            fits[rows[falls]] = False
            later = left > right
            before_left, before_right = np.where(later, left, before_left), np.where(later, before_right, right)
            left, right = np.where(later, self.right[left], left), np.where(later, right, self.left[right])
            go = ~falls & (left >= 0) & (right >= 0)
            rows, left, right, before_left, before_right = (x[go] for x in (rows, left, right, before_left, before_right))
        return fits

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Pair compatibility, looked up in a table of fixed size and worked out where it is missing."""
        pair = left << 32 | right
        slot = (words.mix(pair.view(np.uint64)) & np.uint64(PAIRS - 1)).astype(np.int64)
        held = self.pairs[slot]
        fits = (held & 1).astype(bool)
        new = np.flatnonzero(held >> 1 != pair)
        if len(new):
            fits[new] = self._undo(left[new], right[new])
            self.pairs[slot[new]] = pair[new] << 1 | fits[new]
        return fits

    def _prefixes(self, tokens: np.ndarray) -> np.ndarray:
        """For each token the longest shorter token that begins it, or -1."""
        for token in np.unique(tokens[self.shorter[tokens] == -2]).tolist():
            text = self.tokens[token]
            self.shorter[token] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), -1)
        return self.shorter[tokens]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one piece after the other, and how many each has.

        All pieces advance together, each by one token or one step back at a time.
        """
        text = "\u0100".join([p.decode("latin-1") for p in pieces] + [""])
        sizes = np.array([len(p) for p in pieces])
        start = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
        stop = start + sizes
        longest = self.single[np.frombuffer((text + "\u0100").encode("utf-16-le"), np.uint16)]
        found = np.fromiter(self.automaton.iter(text), [("end", np.int64), ("token", np.int64)])
        longest[found["end"] + 1 - self.lengths[found["token"]]] = found["token"]  # in order of their ends, so the longest comes last
        last = np.full(len(text) + 1, -1, np.int64)  # the token that ends at a position
        dead = np.zeros(len(text) + 1, bool)
        first, at, stop_, token = start, start, stop, longest[start]
        while len(at):
            end = at + self.lengths[token]
            fits = ~dead[end]
            inner = np.flatnonzero(fits & (at > first))
            fits[inner] = self.compatible(last[at[inner]], token[inner])
            last[end[fits]] = token[fits]
            token = np.where(fits, longest[end], self._prefixes(token))
            at = np.where(fits, end, at)
            while len(stuck := np.flatnonzero((token < 0) & (at < stop_))):
                dead[at[stuck]] = True
                back = last[at[stuck]]
                at[stuck] -= self.lengths[back]
                token[stuck] = self._prefixes(back)
            go = at < stop_
            first, at, stop_, token = first[go], at[go], stop_[go], token[go]
        taken = np.full(len(text) + 1, -1, np.int32)
        counts, rows, at = np.zeros(len(pieces), np.int64), np.arange(len(pieces)), stop
        while len(rows):
            token = last[at]
            at = at - self.lengths[token]
            taken[at] = token
            counts[rows] += 1
            go = at > start[rows]
            rows, at = rows[go], at[go]
        return taken[taken >= 0], counts

    def _remember(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode_pieces`, working out only pieces not met lately."""
        known = self.known
        new = [p for p in pieces if p not in known]
        if new:
            ids, counts = self.encode_pieces(new)
            raw, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
            known.update(zip(new, map(raw.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
        values = [known[p] for p in pieces]
        if len(known) > REMEMBERED:
            known.clear()
        return np.frombuffer(b"".join(values), np.int32), np.fromiter(map(len, values), np.int64) // 4

    def _pieces(self, text: str, breaks: np.ndarray) -> np.ndarray | None:
        """Byte offsets at which pieces begin; ``breaks`` are byte offsets that no piece crosses."""
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kind = _classes()[points]
        if (kind == _UNKNOWN).any():
            return None
        width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        at = np.concatenate(([0], np.cumsum(width)))
        first = np.zeros(len(points) + 1, bool)
        first[np.searchsorted(at, breaks)] = True
        first[[0, -1]] = True
        start = first.copy()
        start[1:-1] |= kind[1:] != kind[:-1]
        # The last white space before a word leaves its run: a blank joins the word, other white space stands alone.
        space = kind == _SPACE
        last = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:-1])
        start[last] = True
        start[last[points[last] == 0x20] + 1] = False
        quote = np.flatnonzero((points == 0x27) & start[:-1])
        for ending in _CONTRACTIONS:
            hit = quote[quote + len(ending) < len(points)]
            for j, letter in enumerate(ending, 1):
                hit = hit[(points[hit + j] == ord(letter)) & ~first[hit + j]]
            start[hit + 1] = False
            start[hit + 1 + len(ending)] = True
        return at[start]

    def _library_pieces(self, text: str, breaks: np.ndarray) -> np.ndarray:
        self.library = self.library or Tokenizer.from_str(self.source)
        raw, out = text.encode(), []
        for low, high in zip(breaks[:-1], breaks[1:], strict=True):
            part = raw[low:high].decode()
            at = low + np.concatenate(([0], np.cumsum([len(c.encode()) for c in part]))).astype(np.int64)
            out += [at[a] for _, (a, _) in self.library.pre_tokenizer.pre_tokenize_str(part)]
        return np.unique([*out, *breaks]).astype(np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts ``data[offsets[i]:offsets[i + 1]]``, and where each text's ids begin."""
        raw = data[offsets[0] : offsets[-1]].tobytes()
        at = offsets - offsets[0]
        if not raw:
            return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
        breaks, marks = [at], {}
        for mark, i in self.special.items():
            found = raw.find(mark)
            while found >= 0:
                if np.searchsorted(at, found, "right") == np.searchsorted(at, found + len(mark), "left"):
                    marks[found] = i
                    breaks.append(np.array([found, found + len(mark)]))
                    found = raw.find(mark, found + len(mark))
                else:  # two texts that only together spell the mark
                    found = raw.find(mark, found + 1)
        breaks = np.unique(np.concatenate(breaks))
        text = raw.decode()
        starts = self._pieces(text, breaks)
        if starts is None:
            starts = self._library_pieces(text, breaks)
        if marks:  # a special token is one piece
            inner = np.searchsorted(breaks, starts, "right") - 1
            starts = starts[~np.isin(breaks[inner], list(marks)) | (starts == breaks[inner])]
        part = np.frombuffer(raw, np.uint8)
        names = words.spans(part, starts[:-1], starts[1:])
        _, where, which = np.unique(names, return_index=True, return_inverse=True)
        pieces = [raw[low:high] for low, high in zip(starts[where].tolist(), starts[where + 1].tolist(), strict=True)]
        table, sizes = self._remember(pieces)
        begin = np.concatenate(([0], np.cumsum(sizes)))
        lengths = sizes[which]
        marked = np.searchsorted(starts, np.array(list(marks), np.int64))
        lengths[marked] = 1
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = table[np.repeat(begin[which] - ends[:-1], lengths) + np.arange(ends[-1])]
        ids[ends[marked]] = list(marks.values())
        return ids, ends[np.searchsorted(starts, at)]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """Texts of several id sequences; bytes that are not UTF-8 become replacement characters."""
        lengths = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        raw = self.bytes[np.repeat(self.offsets[ids] - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
        at = ends[first].tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)]


@lru_cache(2)
def codec(source: str) -> Codec:
    """The codec of a vocabulary file's text, made once in each Python process."""
    return Codec(source)


def vocabulary(path: str | None = None) -> str:
    """Text of a vocabulary file; by default byte_bpe_50k.json in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _encode(source: str):
    def run(batches):
        own = codec(source)
        for batch in batches:
            data, offsets = words.buffers(batch.column(batch.num_columns - 1))
            for low, high in words.chunks(offsets):
                ids, first = own.encode(data, offsets[low : high + 1])
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(low, high - low) for i in range(batch.num_columns - 1)), lists],
                    names=[*batch.schema.names[:-1], "ids"])

    return run


def _decode(source: str):
    def run(batches):
        own = codec(source)
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.concatenate(([0], np.cumsum(sizes)))
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            for low, high in words.chunks(ends * 4):
                texts = own.decode(ids[ends[low] : ends[high]], ends[low : high + 1] - ends[low])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(low, high - low) for i in range(batch.num_columns)), pa.array(texts, pa.string())],
                    names=[*batch.schema.names, "decoded"])

    return run


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids", vocabulary_path: str | None = None) -> DataFrame:
    """Add the token ids of each whole text, as an array of integers.

    Special tokens written out in a text are recognised; none are added.  NULL
    and empty texts have no ids.  An existing ``ids_col`` is replaced.
    """
    return with_derived(docs, ids_col, F.col(text_col).cast("string"), _encode(vocabulary(vocabulary_path)), "ids array<int>")


def decode_ids(rows: DataFrame, ids_col: str = "token_ids", text_col: str = "decoded", vocabulary_path: str | None = None) -> DataFrame:
    """Add the text that each array of token ids stands for, special tokens included; NULL gives an empty text."""
    return with_derived(rows, text_col, F.col(ids_col), _decode(vocabulary(vocabulary_path)), "value array<int>, decoded string")


def tokenization_report(spark: SparkSession, base: str) -> DataFrame:
    """Number of tokens, and digests of the ids and of the decoded text, for every stored document."""
    encoded = encode_texts(documents(spark, base).select("doc_id", "text")).drop("text")
    return decode_ids(encoded).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"))
