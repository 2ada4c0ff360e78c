"""Byte-level BPE encoding and decoding with a segment tree over adjacent pair ranks.

Text is cut into words by the vocabulary's split pattern.  The distinct new words
of a batch are merged together: each word has a segment tree whose leaves are the
ranks of its adjacent pairs and whose root is the leftmost pair of lowest rank.  A
merge changes three leaves and their ancestors.  Words of similar length share one
array, so that a step advances all of them.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordgrove.llm.shingles import BASE, INVERSE, LONG_WORD, mix, powers

#: How byte-level vocabularies cut text into words: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are cut into pieces of about this many characters, where no word can span the cut.
PIECE = 1 << 19
CACHED_WORDS = 800_000
_NONE = np.iinfo(np.int64).max


def _byte_of_sign() -> dict[str, int]:
    """Vocabulary files write bytes as printable signs: visible Latin-1 as itself, the rest from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file in the ``tokenizers`` JSON layout."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, sign = spec["model"]["vocab"], _byte_of_sign()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.tokens[i] = bytes(sign[c] for c in token) if all(c in sign for c in token) else token.encode()
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for token, b in sign.items():
            self.byte_ids[b] = ids[token]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pairs = keys[order]
        self.ranks = order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)[order]

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; the rank is ``_NONE`` where the pair never merges or a side is -1."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        known = (self.pairs[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], _NONE), self.merged[at]


def _merge_block(vocabulary: Vocabulary, words: list[bytes], leaves: int) -> list[tuple[int, ...]]:
    """Token ids of words of at most ``leaves`` bytes; ``leaves`` is a power of two."""
    n, rows = len(words), np.arange(len(words))
    sizes = np.fromiter(map(len, words), np.int64, n)
    symbols = np.full((n, leaves + 1), -1, dtype=np.int64)
    inside = np.arange(leaves + 1)[None, :] < sizes[:, None]
    symbols[inside] = vocabulary.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    before = np.tile(np.arange(-1, leaves), (n, 1))
    after = np.tile(np.arange(1, leaves + 2), (n, 1))

    def entry(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(ranks == _NONE, _NONE, ranks << 32 | at)

    tree = np.full((n, 2 * leaves), _NONE, dtype=np.int64)
    ranks, _ = vocabulary.lookup(symbols[:, :-1], symbols[:, 1:])
    tree[:, leaves:] = entry(ranks, np.arange(leaves)[None, :])
    width = leaves
    while width > 1:
        level = tree[:, width : 2 * width]
        width //= 2
        tree[:, width : 2 * width] = np.minimum(level[:, 0::2], level[:, 1::2])

    def update(row: np.ndarray, at: np.ndarray, value: np.ndarray | int) -> None:
        node = at + leaves
        tree[row, node] = value
        for _ in range(leaves.bit_length() - 1):
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    active = rows[tree[:, 1] != _NONE]
    while len(active):
        at = tree[active, 1] & 0xFFFFFFFF
        gone = after[active, at]
        _, merged = vocabulary.lookup(symbols[active, at], symbols[active, gone])
        symbols[active, at], symbols[active, gone] = merged, -1
        following = after[active, gone]
        after[active, at] = following
        has_next = following < leaves
        before[active[has_next], following[has_next]] = at[has_next]
        right = np.where(has_next, symbols[active, np.minimum(following, leaves)], -1)
        update(active, gone, _NONE)
        update(active, at, entry(vocabulary.lookup(merged, right)[0], at))
        has_previous = before[active, at] >= 0
        row, previous = active[has_previous], before[active, at][has_previous]
        update(row, previous, entry(vocabulary.lookup(symbols[row, previous], merged[has_previous])[0], previous))
        active = active[tree[active, 1] != _NONE]
    left = symbols[symbols >= 0].tolist()
    ends = np.cumsum((symbols >= 0).sum(axis=1)).tolist()
    return [tuple(left[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def encode_words(vocabulary: Vocabulary, words: list[bytes]) -> list[tuple[int, ...]]:
    """Token ids of each word, merged in blocks of words of similar length."""
    out: list[tuple[int, ...]] = [()] * len(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    leaves = np.maximum(2, 2 ** np.ceil(np.log2(np.maximum(sizes, 1)))).astype(np.int64)
    for width in np.unique(leaves).tolist():
        group = np.flatnonzero(leaves == width)
        for part in np.array_split(group, -(-len(group) * width // (1 << 17))):
            part = part.tolist()
            for i, ids in zip(part, _merge_block(vocabulary, [words[i] for i in part], width), strict=True):
                out[i] = ids
    return out


def _kinds() -> np.ndarray:
    """Kind of every code point: letter 1, digit 2, white space 3, other 0."""
    kinds = np.zeros(0x110000, dtype=np.uint8)
    signs = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((1, r"\p{L}+"), (2, r"\p{N}+"), (3, r"\s+")):
        for run in regex.finditer(pattern, signs):
            kinds[run.start() : run.end()] = kind
    return kinds


_CUT = regex.compile(r"(?<=\S)\s")
_CONTRACTED = {1: "stmd", 2: ("re", "ve", "ll")}


def pieces(text: str) -> Iterator[str]:
    """Cut a long text before white space that follows a word, where ``SPLIT`` always cuts too."""
    start = 0
    while len(text) - start > PIECE:
        cut = _CUT.search(text, start + PIECE)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def word_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the words of ``SPLIT`` start in a text given as code points; the same cuts, for the whole text at once."""
    kind = kinds[codes]
    starts = np.append(True, kind[1:] != kind[:-1])
    last_space = np.flatnonzero((kind[:-1] == 3) & (kind[1:] != 3))
    starts[last_space] = True
    starts[last_space + 1] = codes[last_space] != 0x20  # a plain space belongs to the word after it
    quotes = np.flatnonzero(codes[:-1] == ord("'"))
    quotes = quotes[starts[quotes]]
    for length, endings in _CONTRACTED.items():
        quotes = quotes[quotes + length < len(codes)]
        found = np.zeros(len(quotes), dtype=bool)
        for ending in endings:
            found |= np.logical_and.reduce([codes[quotes + 1 + i] == ord(c) for i, c in enumerate(ending)])
        starts[quotes[found] + 1] = False
        after = quotes[found] + 1 + length
        starts[after[after < len(codes)]] = True
    return np.flatnonzero(starts)


class Encoder:
    """Encodes texts under one vocabulary and remembers the tokens of recent words by a 64-bit hash."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.kinds = vocabulary, _kinds()
        marks = "|".join(regex.escape(s) for s in sorted(vocabulary.special, key=len, reverse=True))
        self.special = regex.compile(f"({marks})") if marks else None
        self.up, self.down = powers(BASE, PIECE), powers(INVERSE, PIECE)
        self.known: dict[int, tuple[int, ...]] = {}

    def _hashes(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if len(codes) > len(self.up):
            self.up, self.down = powers(BASE, len(codes)), powers(INVERSE, len(codes))
        values = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        sums = np.append(np.uint64(0), np.cumsum((values ^ (values >> np.uint64(32))) * self.up[: len(codes)]))
        ends = np.append(starts[1:], len(codes))
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts])
        for i in np.flatnonzero(ends - starts >= LONG_WORD):
            digest = hashlib.blake2b(codes[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
            hashes[i] = int.from_bytes(digest, "little")
        return hashes

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        places: list[tuple[str, np.ndarray]] = []
        hashes, lengths = [], []
        for text in texts:
            total = 0
            for section in self.special.split(text) if self.special else [text]:
                if section in self.vocabulary.special:
                    places.append((section, np.zeros(1, np.int64)))
                    token = self.vocabulary.special[section]
                    self.known[token] = (token,)
                    hashes.append(np.array([token], dtype=np.uint64))
                    total += 1
                    continue
                for piece in pieces(section) if section else ():
                    codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
                    starts = word_starts(codes, self.kinds)
                    places.append((piece, starts))
                    hashes.append(self._hashes(codes, starts))
                    total += len(starts)
            lengths.append(total)
        if not hashes:
            return [np.zeros(0, np.int32) for _ in texts]
        distinct, first, index = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        names = distinct.tolist()
        self._learn(names, first, places)
        ids = [self.known[h] for h in names]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
        begins = np.cumsum(sizes) - sizes
        count = sizes[index]
        ends = np.cumsum(count)
        tokens = flat[np.arange(ends[-1]) + np.repeat(begins[index] - ends + count, count)]
        bounds = np.append(0, ends)[np.cumsum([0, *lengths])]
        return [tokens[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def _learn(self, names: list[int], first: np.ndarray, places: list[tuple[str, np.ndarray]]) -> None:
        """Encode the words that are not known yet; ``first`` is where each occurs first among all words."""
        if len(self.known) > CACHED_WORDS:
            self.known = {i: (i,) for i in self.vocabulary.special.values()}
        new = [i for i, h in enumerate(names) if h not in self.known]
        if not new:
            return
        ends = np.cumsum([len(starts) for _, starts in places])
        owner = np.searchsorted(ends, first[new], side="right")
        words = []
        for at, k in zip(first[new].tolist(), owner.tolist(), strict=True):
            piece, starts = places[k]
            i = at - int(ends[k]) + len(starts)
            words.append(piece[starts[i] : starts[i + 1] if i + 1 < len(starts) else None].encode())
        encoded = encode_words(self.vocabulary, words)
        self.known.update((names[i], ids) for i, ids in zip(new, encoded, strict=True))


_encoders: dict[str, Encoder] = {}


def encode(texts: DataFrame, path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add ``ids_col``, the token ids of every whole text, under the vocabulary file at ``path``.

    Strings of special tokens inside a text become those tokens.  Null and empty
    texts have no tokens.  An existing column ``ids_col`` is replaced.  The file is
    read once, where the job is planned, and travels with the tasks.
    """
    vocabulary = Vocabulary(path)
    names = [c for c in texts.columns if c != ids_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _encoders:
            _encoders[path] = Encoder(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = _encoders[path].encode([t or "" for t in part.column(names.index(text_col)).to_pylist()])
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*names, ids_col])

    kept = texts.select(*[F.col(f"`{c}`") for c in names])
    schema = kept.withColumn(ids_col, F.lit(None).cast("array<int>")).schema
    return kept.mapInArrow(run, schema)


def decode(tokens: DataFrame, path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Replace ``ids_col`` by ``text_col``, the text that the token ids spell.

    Special tokens are written out; byte sequences that are no UTF-8 become U+FFFD.
    A null id list gives an empty text.
    """
    spelled = Vocabulary(path).tokens
    names = [c for c in tokens.columns if c not in (ids_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = part.column(len(names))
                texts = [
                    b"".join(map(spelled.__getitem__, x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else [])).decode(errors="replace")
                    for x in lists
                ]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*names, text_col])

    chosen = tokens.select(*[F.col(f"`{c}`") for c in names], ids_col)
    schema = chosen.drop(ids_col).withColumn(text_col, F.lit("")).schema
    return chosen.mapInArrow(run, schema)
