"""Byte-level BPE as a streaming transducer with bounded lookahead.

Merging always takes the pair that comes first in the merge list. Whether two
neighbouring tokens are in the end joined therefore depends on what follows them,
but only so far: a later token can stop the merge only by a rule that comes
earlier in the list, whose own right part can be stopped only by a still earlier
one. The longest such chain is the list's sufficient lookahead. Once that many
bytes have been read after a token, no text that follows changes it, and it is
emitted. Memory so stays constant, however long a word is.

Words that are new to a worker are merged together, one rule per word and step, on
flat arrays; words met before are looked up.

Decoding turns tokens into bytes and bytes into text one piece at a time; a
character whose bytes are spread over several tokens waits until it is whole, and
bytes that form none become U+FFFD.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from aerograph.llm.arrowtext import slices
from aerograph.llm.tables import schema_with

# how byte-level vocabularies split text before merging
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# parts of texts, about a word each, kept with their tokens in each Python worker
CACHED_PARTS = 150_000
# a space and then more white space
SPACED = [" " + chr(c) for c in range(0x3001) if chr(c).isspace()]
# bytes of texts or token ids handled at once
SLICE_BYTES = 500_000


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte, and back.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, are
    written as the characters from U+0100.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Transducer:
    """Encoder and decoder of one vocabulary file (JSON of a byte-level BPE model)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        ids = {as_bytes(t): i for t, i in told["model"]["vocab"].items() if t not in self.special}
        self.bytes_of = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in told["model"]["merges"]]
        pairs = [(as_bytes(a), as_bytes(b)) for a, b in pairs]
        self.merges = [(ids[a], ids[b]) for a, b in pairs]
        self.joined = np.array([ids[a + b] for a, b in pairs])
        coded = np.array([a << 20 | b for a, b in self.merges])
        self.pair_ranks = np.argsort(coded)
        self.pairs = coded[self.pair_ranks]
        self.lookahead = self._sufficient_lookahead()
        self.piece = 2 * self.lookahead + 1
        self.pattern = regex.compile(SPLIT)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.known = {mark: (i,) for mark, i in self.special.items()}

    def _sufficient_lookahead(self) -> int:
        """The most bytes after a token that can still change it.

        A rule waits for its right part. That part's own right end can be taken away by an
        earlier rule whose left part is the token there: the part itself or, before it was
        complete, the last token inside it.
        """
        last: dict[int, int] = {}  # joined token -> its right part
        reach: dict[int, int] = {}  # token -> furthest look of the rules so far with it on the left
        for (left, right), joined in zip(self.merges, self.joined.tolist()):
            furthest, token = 0, right
            while token is not None:
                furthest, token = max(furthest, reach.get(token, 0)), last.get(token)
            last[joined] = right
            reach[left] = max(reach.get(left, 0), len(self.bytes_of[right]) + furthest)
        # a piece must also be long enough for any token to end in its stable part
        return max([*reach.values(), *map(len, self.bytes_of.values())])

    def merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of text as wholes; returns all tokens in order, and how many each piece has.

        A step merges, in every piece, the leftmost pair of the rule that comes first.
        """
        sizes = np.array([len(w) for w in words], np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        token = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        none = len(self.joined)
        rank = self.ranks(token, np.append(token[1:], 0))
        rank[np.cumsum(sizes)[sizes > 0] - 1] = none
        done = []
        while len(token):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            first = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(token))))
            over = first == none
            if over.any():
                done.append((owner[over], token[over]))
                owner, token, rank, first = owner[~over], token[~over], rank[~over], first[~over]
            at = np.flatnonzero(rank == first)
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])[:len(at)]]
            token[at] = self.joined[rank[at]]
            rank[at] = rank[at + 1] if len(at) else rank[at]
            ended = rank[at] == none
            kept = np.ones(len(token), bool)
            kept[at + 1] = False
            at -= np.arange(len(at))
            owner, token, rank = owner[kept], token[kept], rank[kept]
            # pairs with a new token on the left, unless it ends its piece, and on the right
            for left in (at[~ended | (at + 1 < len(owner)) & (owner[np.minimum(at + 1, len(owner) - 1)] == owner[at])], at[at > 0] - 1):
                left = left[left + 1 < len(owner)]
                left = left[owner[left] == owner[left + 1]]
                rank[left] = self.ranks(token[left], token[left + 1])
        owner, token = (np.concatenate(x) for x in zip(*done)) if done else (owner, token)
        return token[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of pairs in the merge list; its length for pairs that it lacks."""
        pair = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], len(self.joined))

    def stream(self, data: bytes) -> Iterator[int]:
        """Tokens of a long word, read a piece at a time and emitted once stable."""
        at = 0
        while at < len(data):
            tokens, _ = self.merged([data[at:at + self.piece]])
            stable = len(data) if at + self.piece >= len(data) else at + self.piece - self.lookahead
            for token in tokens.tolist():
                after = at + len(self.bytes_of[token])
                if after > stable:
                    break
                yield token
                at = after

    def parts(self, text: str) -> list[str]:
        """The text cut where no token crosses: before single spaces, or into words where white space comes in runs."""
        if any(mark in text for mark in self.special):
            cut = self.marks.split(text)
            return [p for piece in cut for p in ([piece] if piece in self.special else self.parts(piece))]
        if text[-1:] == " " or any(pair in text for pair in SPACED):
            return self.pattern.findall(text)
        first, *others = text.split(" ")
        return [first, *[" " + p for p in others]]

    def learn(self, parts: set[str]) -> None:
        """Encode parts that are new and keep their tokens."""
        fresh = list(parts)
        words = [[w.encode() for w in self.pattern.findall(p)] for p in fresh]
        long = [any(len(w) > self.piece for w in ws) for ws in words]
        tokens, counts = self.merged([b for ws, lengthy in zip(words, long) if not lengthy for b in ws])
        tokens, ends, word, at = tokens.tolist(), np.cumsum(np.append(0, counts)).tolist(), 0, 0
        for part, ws, lengthy in zip(fresh, words, long):
            if lengthy:
                self.known[part] = tuple(t for w in ws for t in self.stream(w))
            else:
                word += len(ws)
                self.known[part] = tuple(tokens[at:ends[word]])
                at = ends[word]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of texts; strings of special tokens become these tokens."""
        if len(self.known) > CACHED_PARTS:
            self.known = {mark: (i,) for mark, i in self.special.items()}
        cut = [self.parts(t) for t in texts]
        self.learn(set(chain.from_iterable(cut)).difference(self.known))
        return [np.fromiter(chain.from_iterable(map(self.known.__getitem__, parts)), "<u4") for parts in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included."""
        state, bytes_of = codecs.getincrementaldecoder("utf-8")("replace"), self.bytes_of
        pieces = [state.decode(b"".join([bytes_of[i] for i in ids[k:k + 8192].tolist()])) for k in range(0, len(ids), 8192)]
        return "".join([*pieces, state.decode(b"", final=True)])


@lru_cache(maxsize=2)
def transducer(name: str) -> Transducer:
    """The transducer of a vocabulary that Spark has sent to this worker."""
    return Transducer(SparkFiles.get(name))


def shipped(spark: SparkSession, vocabulary: str) -> str:
    """Send the vocabulary file to every executor; returns its name there."""
    spark.sparkContext.addFile(vocabulary)
    return vocabulary.rstrip("/").rpartition("/")[2]


def encode_texts(docs: DataFrame, vocabulary: str, keep: tuple[str, ...] = ("doc_id",), decode: bool = False) -> DataFrame:
    """Encode every whole text with the byte-level vocabulary file ``vocabulary``.

    Returns the columns in ``keep``, ``n_tokens`` and ``ids``, the token ids as little-endian unsigned 32-bit integers.
    With ``decode``, ``decoded`` is the text that these ids give again. Null and empty texts have no tokens. Every row
    gives one row.
    """
    name = shipped(docs.sparkSession, vocabulary)
    more = ["n_tokens", "ids", "decoded"][:3 if decode else 2]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = transducer(name)
        for batch in batches:
            for start, end in slices(batch.column("_text"), SLICE_BYTES):
                part = batch.slice(start, end - start)
                ids = model.encode([t or "" for t in part.column("_text").to_pylist()])
                again = [pa.array(map(model.decode, ids), pa.string())] if decode else []
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(map(len, ids), pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary()), *again],
                    [*part.schema.names[:-1], *more])

    chosen = docs.select(*keep, docs["text"].alias("_text"))
    schema = schema_with(chosen.drop("_text"), "n_tokens long, ids binary" + ", decoded string" * decode)
    return chosen.mapInArrow(encoded, schema)


def decode_ids(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids`` (as ``encode_texts`` gives them; null counts as no tokens)."""
    name = shipped(tokens.sparkSession, vocabulary)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = transducer(name)
        for batch in batches:
            for start, end in slices(batch.column("ids"), SLICE_BYTES):
                part = batch.slice(start, end - start)
                texts = [model.decode(np.frombuffer(i.as_py() or b"", "<u4")) for i in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return tokens.mapInArrow(decoded, schema_with(tokens, "decoded string"))
