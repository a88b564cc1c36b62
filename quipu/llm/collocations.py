"""Phrases whose words stand together more often than the words alone suggest.

Texts are cut into shards of bounded size.  Each shard gets an FM-index over the
numbers of its words: the places of the text, sorted by the words that follow,
with the word before each place.  A phrase is an interval of places.  Sorting an
interval's places by the word before gives the intervals of all phrases one word
longer at once, and narrowing an interval gives its phrases' continuations, so
every phrase up to the wanted length comes with its exact count and is written
out once per shard.  Spark adds the counts of all shards; only frequent phrases
are joined with their parts and longer phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.llm.staging import Staging
from quipu.llm.texts import LOWER, hash_spans, in_slices, mix, scan_words, text_array, text_bytes
from quipu.session import read_input

#: Bytes of text in a shard; a longer text is a shard of its own.
SHARD_BYTES = 8 << 20
MOST_WORDS, LEAST_COUNT = 3, 10
#: A phrase gives way to a longer one that has at least this share, in percent, of its occurrences.
COVERED_PERCENT = 50
REPORTED = 2000
SCALE = 1_000_000
NO_LANGUAGE = "und"

_CODES = np.arange(256)
#: Bytes that end a piece of text: . , ; : ! ? and line breaks (0x0A to 0x0D).
BREAKS = np.isin(_CODES, list(b".,;:!?")) | ((_CODES >= 0x0A) & (_CODES <= 0x0D))
WORD_BYTES = ~BREAKS & (_CODES != 0x20) & (_CODES != 0x09)

#: Bits that mark frequent phrases by their hash, and how many of them Spark's bitmap functions keep in one row.
MARKS, _BLOCK_BITS = 1 << 27, 1 << 15
_STEP = np.uint64(0xD1342543DE82EF95)
#: A language's phrases are ranked in so many parts before the best of all parts are.
RANKING_SLOTS = 64


class ShardIndex:
    """FM-index over ``symbols``, positive numbers of words with a 0 before and after every piece.

    ``order`` holds the places sorted by the next ``depth`` symbols and
    ``before`` the symbol in front of each, the Burrows-Wheeler transform.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        padded = np.concatenate([symbols, np.zeros(depth, symbols.dtype)])
        order = np.arange(len(symbols))
        for ahead in reversed(range(depth)):
            order = order[np.argsort(padded[order + ahead], kind="stable")]
        self.first = symbols[order]
        self.before = symbols[order - 1]

    def phrases(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For 1, 2, ... ``longest`` words: each phrase's first symbol, the number of the phrase that remains without it, and its count.

        ``longest`` may exceed the index's depth by one.
        """
        symbol, rest = self.first, np.zeros(len(self.first), np.int64)
        # Places in the order of the word before them: where the suffixes one word longer stand.
        step = np.argsort(self.before, kind="stable")
        for _ in range(longest):
            opens = np.ones(len(symbol), bool)
            opens[1:] = (symbol[1:] != symbol[:-1]) | (rest[1:] != rest[:-1])
            starts = np.flatnonzero(opens)
            counts = np.diff(np.append(starts, len(symbol)))
            real = (symbol[starts] > 0) & (rest[starts] >= 0)
            number = np.where(real, np.cumsum(real) - 1, -1)
            yield symbol[starts[real]], rest[starts[real]], counts[real]
            symbol, rest = self.before[step], np.repeat(number, counts)[step]


def _symbols(texts: pa.Array, languages: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The shard as symbols, ``1 + language * words + word``, and the distinct words."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = scan_words(data, offsets, WORD_BYTES)
    lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    coded = text_array(data[WORD_BYTES[data]], lengths).dictionary_encode()
    rows, breaks = words.rows, np.cumsum(BREAKS[data])[words.starts]
    opens = np.ones(len(rows), np.int64)
    opens[1:] = (rows[1:] != rows[:-1]) | (breaks[1:] != breaks[:-1])
    symbols = np.zeros(len(rows) + int(opens.sum()) + 1, np.int64)
    symbols[np.arange(len(rows)) + np.cumsum(opens)] = 1 + languages[rows] * len(coded.dictionary) + coded.indices.to_numpy()
    return symbols, coded.dictionary


def _shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for piece in in_slices(batches, "text", limit):
        more = pc.sum(pc.binary_length(piece.column("text"))).as_py() or 0
        if held and size + more > limit:
            yield pa.Table.from_batches(held)
            held, size = [], 0
        held.append(piece)
        size += more
    if held:
        yield pa.Table.from_batches(held)


def _spelled(words: pa.Array, levels: list[tuple[np.ndarray, np.ndarray]], at: np.ndarray) -> pa.Array:
    """The texts of phrases ``at`` of the last level, by following each to the phrase that remains without its first word."""
    parts = []
    for symbol, rest in reversed(levels):
        parts.append(words.take(pa.array((symbol[at] - 1) % len(words))))
        at = rest[at]
    return pc.binary_join_element_wise(*parts, " ") if len(parts) > 1 else parts[0]


def _shard_counts(batches: Iterator[pa.RecordBatch], sizes: range, shard_bytes: int, shorter: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Phrases of a shard with as many words as in ``sizes``: ``phrase``, a tab and its language, and ``count``.

    The empty phrase counts all words; it comes with the single words.  With
    ``shorter``, the marks of frequent phrases one word shorter, phrases that hold
    an unmarked one are left out.
    """
    for shard in _shards(batches, shard_bytes):
        coded = shard.column("lang").combine_chunks().dictionary_encode()
        languages = coded.dictionary
        symbols, words = _symbols(shard.column("text"), coded.indices.to_numpy())
        if not len(words):
            continue
        hashes = _word_hashes(words)
        levels, whole, lead = [], np.zeros(1, np.uint64), None
        for size, (symbol, rest, counts) in enumerate(ShardIndex(symbols, max(sizes[-1] - 1, 1)).phrases(sizes[-1]), 1):
            levels.append((symbol, rest))
            language, kept = (symbol - 1) // len(words), slice(None)
            if shorter is not None:
                first = hashes[(symbol - 1) % len(words)]
                if size == sizes[-1]:
                    lead = _longer(first, lead[rest])
                    kept = np.flatnonzero(_marked(shorter, lead) & _marked(shorter, whole[rest]))
                else:
                    lead = np.zeros(len(first), np.uint64) if lead is None else _longer(first, lead[rest])
                    whole = _longer(first, whole[rest])
            if size == 1 and size in sizes:
                yield _counted(pa.array([""] * len(languages)), languages, np.bincount(language, counts, len(languages)))
            if size in sizes:
                yield _counted(_spelled(words, levels, np.arange(len(symbol))[kept]), languages.take(pa.array(language[kept])), counts[kept])


def _counted(phrases: pa.Array, languages: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"phrase": pc.binary_join_element_wise(phrases, languages, "\t"), "count": pa.array(counts.astype(np.int64))})


def _word_hashes(words: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(words)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _longer(first: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of their first words and of what follows."""
    return mix(first + rest * _STEP)


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(MARKS - 1)
    return (marks[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _mark_places(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = _word_hashes(pc.list_flatten(batch.column("words"))).reshape(-1, size)
        codes = np.zeros(len(hashes), np.uint64)
        for at in reversed(range(size)):
            codes = _longer(hashes[:, at], codes)
        yield pa.record_batch({"place": pa.array((codes & np.uint64(MARKS - 1)).astype(np.int64))})


def _marks(phrases: DataFrame, size: int) -> np.ndarray:
    """One bit for the hash of each of the phrases, which have ``size`` words: 16 MB, however many they are.

    Once most bits are set, they no longer save work, but never lose a phrase.
    """
    places = phrases.select(F.split("phrase", " ").alias("words")).mapInArrow(lambda batches: _mark_places(batches, size), "place long")
    blocks = places.groupBy(F.expr(f"place div {_BLOCK_BITS}").alias("block")).agg(F.bitmap_construct_agg(F.col("place") % _BLOCK_BITS).alias("bits"))
    marks = np.zeros(MARKS // 8, np.uint8)
    for row in blocks.toLocalIterator():
        at = row["block"] * _BLOCK_BITS // 8
        marks[at : at + _BLOCK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return marks


def frequent_phrases(
    docs: DataFrame, text_col: str, lang_col: str, stage: Staging, longest: int = MOST_WORDS, least: int = LEAST_COUNT, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language: ``lang, phrase, words, count``.

    Words are in lower case (A-Z) and never cross a punctuation mark or line
    break.  The empty phrase, of 0 words, counts all words of its language.  A
    NULL language is ``und``; NULL and empty texts have no words.

    Words and pairs are counted first.  A longer phrase is frequent only if both
    phrases that it holds with one word less are, so others are not written out.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"))

    def counted(sizes: range, shorter: np.ndarray | None = None) -> DataFrame:
        found = rows.mapInArrow(lambda batches: _shard_counts(batches, sizes, shard_bytes, shorter), "phrase string, count long")
        # Nearly all phrases of a shard differ, so counts are added after the shuffle only.
        totals = found.repartition("phrase").groupBy("phrase").agg(F.sum("count").alias("count"))
        frequent = totals.where((F.col("count") >= least) | F.col("phrase").startswith("\t"))
        lang, phrase = F.expr("substr(phrase, instr(phrase, '\t') + 1)"), F.substring_index("phrase", "\t", 1)
        words = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
        return stage.write(frequent.select(lang.alias("lang"), phrase.alias("phrase"), words.alias("words"), "count"), f"frequent{sizes[-1]}")

    frequent = latest = counted(range(1, min(longest, 2) + 1))
    for size in range(3, longest + 1):
        latest = counted(range(size, size + 1), _marks(latest.where(F.col("words") == size - 1), size - 1))
        frequent = frequent.union(latest)
    return frequent


def _words(first: int, count: int | None = None):
    """The phrase's words from number ``first``, all or ``count`` of them."""
    every = F.split("phrase", " ")
    return F.array_join(F.slice(every, first, F.size(every) if count is None else F.lit(count)), " ")


def _best_cut(candidates: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """Candidates with ``cut``, the struct ``(score, k, l, r)`` of the weakest place to cut them.

    The parts of a frequent phrase are frequent, so the join finds them all.
    """
    sides = []
    for k in range(1, longest):
        sides.append(F.struct(F.lit(f"l{k}").alias("side"), F.when(F.col("words") > k, _words(1, k)).alias("part")))
        sides.append(F.struct(F.lit(f"r{k}").alias("side"), F.when(F.col("words") > k, _words(k + 1)).alias("part")))
    parts = candidates.select("lang", "phrase", "a", F.explode(F.array(*sides)).alias("s")).select("lang", "phrase", "a", "s.side", "s.part")
    known = frequent.select("lang", F.col("phrase").alias("part"), F.col("count").alias("f"))
    found = parts.where("part is not null").join(known, ["lang", "part"]).groupBy("lang", "phrase", "a")
    found = found.agg(*[F.max(F.when(F.col("side") == f"{s}{k}", F.col("f"))).alias(f"{s}{k}") for k in range(1, longest) for s in "lr"])
    cuts = []
    for k in range(1, longest):
        # Counts below 10^14 keep every product within 38 digits.
        a, l, r = (f"cast({c} as decimal(14, 0))" for c in ("a", f"l{k}", f"r{k}"))
        score = F.expr(f"({a} * {a} * {SCALE}) div ({l} * {r})")
        cuts.append(F.when(F.col(f"l{k}").isNotNull(), F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))))
    return found.select("lang", "phrase", "a", (F.least(*cuts) if len(cuts) > 1 else cuts[0]).alias("cut"))


def collocations(
    docs: DataFrame, text_col: str, lang_col: str, longest: int = MOST_WORDS, least: int = LEAST_COUNT, reported: int = REPORTED, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """The phrases of 2 to ``longest`` words that hold together best, up to ``reported`` per language.

    ``a`` is a phrase's count, ``l`` and ``r`` those of its parts where it is cut
    and ``score`` = floor(10^6 a^2 / (l r)) at the cut that scores least; ``n``
    counts all words of the language.  A phrase inside a longer one that has half
    its occurrences or more is left out.
    """
    stage = Staging(docs.sparkSession, "collocations")
    frequent = frequent_phrases(docs, text_col, lang_col, stage, longest, least, shard_bytes)
    candidates = frequent.where("words > 1").withColumnRenamed("count", "a")
    # A phrase inside a much longer one is inside one that is a word longer and no rarer.
    inner = F.explode(F.array(_words(2), F.array_join(F.slice(F.split("phrase", " "), F.lit(1), F.col("words") - 1), " ")))
    longer = candidates.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    scored = _best_cut(candidates, frequent, longest).join(longer, ["lang", "phrase"], "left")
    scored = scored.where(f"longer is null or 100 * longer < {COVERED_PERCENT} * a")
    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    slots = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_SLOTS))).orderBy(*best)
    scored = scored.withColumn("rank", F.row_number().over(slots)).where(F.col("rank") <= reported)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= reported)
    totals = frequent.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language of ``documents``."""
    return collocations(read_input(spark, data_dir, "documents"), "text", "lang")
