"""Exact byte-pair encoding by backtracking, and decoding through an offset table.

A sequence of tokens is what the merge rules would produce exactly when every
two neighbours are compatible, that is, when no merge would have joined symbols
across their border earlier.  So a word is encoded by taking the longest token
that an Aho-Corasick automaton finds at each place, checking it against the one
before, and stepping back where nothing fits.  Each place is left for good once,
which keeps the time linear in the length of the word.

The vocabulary is a ``tokenizers`` JSON file of the kind that lower-cases,
drops white space and marks the last token of a word.
"""

from __future__ import annotations

import json
import math
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from quipu.llm.texts import KEPT, slice_bounds, text_array
from quipu.session import read_input

#: The vocabulary used by default, inside the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: Entries that each of a Python worker's tables keeps, and characters of the longest piece of text that has one.
REMEMBERED, LONGEST_REMEMBERED = 200_000, 64
#: Bytes of text coded at once. Decoding takes some 30 times as much memory for them.
CODED_BYTES = 1 << 18

#: Stands for the end of a word inside the automaton; a byte-level symbol is never this character.
_END = "\n"
#: White space of the vocabulary's pattern; str.split() also splits at these separators, which aren't.
_SPACE = regex.compile(r"[\t-\r \x85\p{Z}]+")
_NOT_SPACE = "\x1c\x1d\x1e\x1f"


class _Remembered(dict):
    """Results of a function by argument, worked out when first asked for."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        found = self.work(key)
        if len(key) <= LONGEST_REMEMBERED:
            self[key] = found
        return found


class Vocabulary:
    """Tokens, merge ranks and split pattern of a vocabulary file; encodes words."""

    def __init__(self, source: str):
        self.source = source
        #: Tokens by piece of text without white space, and by lower-case word; whether two tokens may be neighbours.
        self.chunks = _Remembered(self.encode_chunk)
        self.words = _Remembered(self.encode_word)
        self.fits = _Remembered(lambda pair: self.compatible(*pair))

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def __reduce__(self):
        return Vocabulary, (self.source,)

    @cached_property
    def spec(self) -> dict:
        return json.loads(self.source)

    @cached_property
    def specials(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self.spec["added_tokens"]}

    @cached_property
    def special_pattern(self) -> regex.Pattern:
        return regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")" if self.specials else "((?!))")

    @cached_property
    def special_starts(self) -> set[str]:
        return {token[0] for token in self.specials}

    @cached_property
    def word_pattern(self) -> regex.Pattern:
        return regex.compile(self.spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    @cached_property
    def symbols(self) -> str:
        """The character that stands for each byte: itself if printable in Latin-1, else the next free one from 256 on."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = iter(range(256, 512))
        return "".join(chr(b if b in printable else next(others)) for b in range(256))

    @cached_property
    def tokens(self) -> list[str]:
        """Token strings by id."""
        ids = self.spec["model"]["vocab"] | self.specials
        out = [""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            out[i] = token
        return out

    @cached_property
    def keys(self) -> dict[str, int]:
        """Ids of the tokens by their symbols, with the end mark for those that close a word."""
        suffix = self.spec["model"]["end_of_word_suffix"]
        return {t.removesuffix(suffix) + _END if t.endswith(suffix) else t: i for t, i in self.spec["model"]["vocab"].items()}

    @cached_property
    def longest(self) -> int:
        """Symbols in the longest token."""
        return max(map(len, self.keys))

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for key in self.keys:
            found.add_word(key, len(key))
        found.make_automaton()
        return found

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Rank of every pair of tokens that a merge rule joins."""
        ids = self.spec["model"]["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in self.spec["model"]["merges"])
        return {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}

    @cached_property
    def parts(self) -> dict[int, tuple[int, int, int]]:
        """For every merged token: the two it is made of, and the rank of that merge."""
        ids, tokens = self.spec["model"]["vocab"], self.tokens
        out: dict[int, tuple[int, int, int]] = {}
        for (a, b), rank in self.merges.items():
            out.setdefault(ids[tokens[a] + tokens[b]], (a, b, rank))
        return out

    def _border(self, token: int, side: int) -> list[tuple[int, float]]:
        """Symbols that stand at one side of the token while it is merged together, with the rank that ends each."""
        out: list[tuple[int, float]] = [(token, math.inf)]
        while token in self.parts:
            *halves, rank = self.parts[token]
            token = halves[side]
            out.append((token, rank))
        return out

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves these neighbours apart; of equal merges, the left one happens first."""
        return not any(
            (rank := self.merges.get((a, b))) is not None and rank < end_a and rank <= end_b
            for a, end_a in self._border(left, 1)
            for b, end_b in self._border(right, 0)
        )

    def encode_word(self, word: str) -> bytes:
        """Tokens of one lower-case word: the longest that fits at each place, stepping back from dead ends."""
        symbols = word if word.isascii() and word.isprintable() else "".join([self.symbols[b] for b in word.encode()])
        symbols += _END
        keys, fits, reach = self.keys, self.fits, self.automaton.longest_prefix
        size, at, left, path, pieces, dead = len(symbols), 0, -1, [], [], set()
        longest = self.longest
        piece = symbols[: reach(symbols[:longest])]
        while at < size:
            while piece:
                token = keys.get(piece)
                if token is not None and at + len(piece) not in dead and (left < 0 or fits[left, token]):
                    break
                piece = piece[:-1]
            if piece:
                path.append(token)
                pieces.append(piece)
                at += len(piece)
                left = token
                rest = symbols[at : at + longest]
                piece = rest[: reach(rest)] if rest else ""
            else:
                dead.add(at)
                path.pop()
                piece = pieces.pop()
                at -= len(piece)
                left = path[-1] if path else -1
                piece = piece[:-1]
        return array("i", path).tobytes()

    def encode_chunk(self, chunk: str) -> bytes:
        """Tokens of a piece of text without white space, as packed 32-bit integers."""
        if not self.special_starts.isdisjoint(chunk):
            parts = self.special_pattern.split(chunk)
            if len(parts) > 1:
                return b"".join(array("i", [self.specials[p]]).tobytes() if p in self.specials else self.encode_chunk(p) for p in parts)
        # Characters are lower-cased one by one: a capital sigma at a word's end gets no final form.
        if not chunk.isascii():
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        chunk = chunk.lower()
        if chunk.isalpha():
            return self.words[chunk]
        return b"".join([self.words[word] for word in self.word_pattern.findall(chunk)])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        chunks = _SPACE.split(text) if any(c in text for c in _NOT_SPACE) else text.split()
        return np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), np.int32)

    def prepare(self) -> None:
        """Work out all tables that encoding and decoding need, then let go of the parsed file."""
        for table in ("special_pattern", "special_starts", "word_pattern", "automaton", "longest", "parts", "written"):
            getattr(self, table)
        self.__dict__.pop("spec", None)

    def forget(self) -> None:
        """Keep the tables of a long-running worker bounded."""
        for table in (self.chunks, self.words, self.fits):
            if len(table) > REMEMBERED:
                table.clear()

    @cached_property
    def written(self) -> tuple[np.ndarray, np.ndarray]:
        """Every token's string followed by a space, in one byte array, and the offset of each."""
        pieces = [(t + " ").encode() for t in self.tokens]
        return np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)])


def _opened(shared) -> Vocabulary:
    """The worker's own copy of a broadcast vocabulary, kept with its tables from task to task."""
    key = hash(shared.value.source)
    if key not in KEPT:
        KEPT.clear()
        pa.default_memory_pool().release_unused()
        KEPT[key] = shared.value
        KEPT[key].prepare()
    return KEPT[key]


def _coded(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Replace the last column, texts, by their token ids and the text decoded from these."""
    words = _opened(shared)
    for batch in batches:
        for start, end in slice_bounds(batch.column(-1), CODED_BYTES):
            *others, texts = batch.slice(start, end - start).columns
            rows = []
            for text in texts:
                rows.append(words.encode(text.as_py() or ""))
                words.forget()
            ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([*others, ids, _decoded(ids, *words.written)], [*batch.schema.names[:-1], "token_ids", "decoded"])


def _decoded(rows: pa.ListArray, blob: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Gather the bytes of all tokens of all rows at once, without the space behind each row."""
    ids = rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = offsets[ids + 1] - offsets[ids]
    ends = np.cumsum(sizes)
    data = blob[np.repeat(offsets[ids] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
    last = np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False))
    stops = np.concatenate([[0], ends])[last]
    filled = np.diff(last, prepend=0) > 0
    keep = np.ones(len(data), bool)
    keep[stops[filled] - 1] = False
    return text_array(data[keep], np.concatenate([[0], stops - np.cumsum(filled)]))


def default_vocabulary() -> Vocabulary:
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def with_tokens(docs: DataFrame, text: str | Column, vocabulary: Vocabulary | None = None) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` to the documents, replacing columns of these names.

    NULL and empty texts have no tokens; token strings are joined by a space.
    One step does both, a few texts at a time, so a task needs one Python worker
    and one copy of the vocabulary.
    """
    words = vocabulary or default_vocabulary()
    shared = docs.sparkSession.sparkContext.broadcast(words)
    source = docs.withColumn("text to code", F.col(text) if isinstance(text, str) else text).drop("token_ids", "decoded")
    fields = StructType(source.schema.fields[:-1]).add("token_ids", ArrayType(IntegerType())).add("decoded", StringType())
    return source.mapInArrow(lambda batches: _coded(batches, shared), fields)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    docs = with_tokens(read_input(spark, data_dir, "documents").select("doc_id", "text"), "text")
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
