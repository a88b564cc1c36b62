"""Near-duplicate documents by weighted minwise signatures made of hashed darts.

A document is a weighted set of five-word shingles, each as heavy as it occurs
often.  Every unit of a shingle's weight is a region that a hash throws darts
at: each dart has an arrival time and one of the signature's coordinates, and a
coordinate keeps its earliest dart.  Only darts up to the time by which all
coordinates are expected to be hit are thrown, so a signature costs as much as
the document has shingles, not shingles times coordinates.  Two documents agree
in a coordinate with a probability equal to their weighted similarity.

Signatures are joined by bands; candidates are checked on their full shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.texts import ALPHANUMERIC, LOWER, in_slices, mix, scan_words, text_bytes, window_hashes, window_starts
from quipu.llm.staging import Staging
from quipu.session import read_input

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Signature layout: a pair of similarity 0.8 shares no band with a probability of 0.0002.
BANDS, BAND_ROWS = 16, 4
#: Members of a bucket are compared in tiles of about so many, and of so many shingles in all.
TILE_MEMBERS, TILE_UNITS = 512, 1 << 18
#: Bits that mark the documents to compare by a hash of their id, and how many of them Spark's bitmap functions keep in one row.
MARKS, _BLOCK_BITS = 1 << 26, 1 << 15

_STEP = np.uint64(0xD1342543DE82EF95)
#: Shingles that are compared at once.
_COLUMNS = 1024


def shingle_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every unit of shingle weight, by row: the n-th occurrence of a shingle is its n-th unit.

    A text of fewer words than a shingle is one shingle; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    words = scan_words(LOWER[data], offsets, ALPHANUMERIC)
    starts = window_starts(words.first, SHINGLE_WORDS)
    rows = np.searchsorted(words.first, starts, side="right") - 1
    prints = window_hashes(words.hashes, SHINGLE_WORDS)[starts]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        whole = [window_hashes(words.hashes[words.first[r] : words.first[r + 1]], int(counts[r]))[0] + np.uint64(counts[r]) for r in short]
        rows, prints = np.concatenate([rows, short]), np.concatenate([prints, np.array(whole, np.uint64)])
    order = np.lexsort((prints, rows))
    rows, prints = rows[order], prints[order]
    opens = np.ones(len(rows), bool)
    opens[1:] = (prints[1:] != prints[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(opens)
    nth = np.arange(len(rows)) - np.repeat(at, np.diff(np.append(at, len(rows))))
    return rows, mix(prints + nth.astype(np.uint64) * _STEP)


def signatures(first: np.ndarray, units: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart of every coordinate for every row; ``first`` says where a row's units begin.

    Rows must not be empty.  A row where some coordinate stays without a dart
    is thrown at again for twice as long.
    """
    counts = np.diff(first)
    earliest = np.full((len(counts), size), np.inf)
    open_rows, until = np.arange(len(counts)), (size * np.log(size) + 3 * size) / counts
    while len(open_rows):
        sizes = counts[open_rows]
        row = np.repeat(open_rows, sizes)
        unit = units[np.repeat(first[open_rows] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
        time, dart = np.zeros(len(row)), unit
        while len(row):
            dart = dart + _STEP
            thrown = mix(dart)
            time = time - np.log(((thrown >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
            live = time <= until[row]
            row, dart, time = row[live], dart[live], time[live]
            np.minimum.at(earliest.reshape(-1), row * size + (mix(thrown[live]) % np.uint64(size)).astype(np.int64), time)
        open_rows = open_rows[np.isinf(earliest[open_rows]).any(axis=1)]
        until[open_rows] *= 2
    return earliest


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        rows, units = shingle_units(batch.column("text"))
        found, at = np.unique(rows, return_index=True)
        if not len(found):
            continue
        drawn = signatures(np.append(at, len(rows)), units, BANDS * BAND_ROWS).view(np.uint64).reshape(len(found), BANDS, BAND_ROWS)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(found), BANDS)).copy()
        for k in range(BAND_ROWS):
            bands = mix(bands * _STEP + drawn[:, :, k])
        yield pa.record_batch(
            {
                "id": batch.column("id").take(pa.array(found)),
                "copy_a": np.add.reduceat(units, at).view(np.int64),
                "copy_b": np.add.reduceat(mix(units), at).view(np.int64),
                "size": np.diff(np.append(at, len(rows))),
                "bands": pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
            }
        )


def _units(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.column("place").to_numpy()
        marked = (marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
        for part in in_slices(iter([batch.filter(pa.array(marked))]), "text"):
            rows, units = shingle_units(part.column("text"))
            first = np.searchsorted(rows, np.arange(part.num_rows + 1))
            yield pa.record_batch({"id": part.column("id"), "units": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(units.view(np.int64)))})


def _place(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(MARKS))


def _marks(nodes: DataFrame) -> np.ndarray:
    """One bit for the hash of each ``node``: 8 MB, however many they are.

    Once most bits are set, they no longer save work, but never lose a document.
    """
    places = nodes.select(_place("node").alias("place"))
    blocks = places.groupBy(F.expr(f"place div {_BLOCK_BITS}").alias("block")).agg(F.bitmap_construct_agg(F.col("place") % _BLOCK_BITS).alias("bits"))
    marks = np.zeros(MARKS // 8, np.uint8)
    for row in blocks.collect():
        at = row["block"] * _BLOCK_BITS // 8
        marks[at : at + _BLOCK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return marks


def near_duplicate_classes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The class of near copies that each document belongs to: ``id_col`` and ``class_id``, one row per row.

    Documents are linked when the weighted Jaccard similarity of their
    five-word shingles is at least 0.8; classes are the connected groups, named
    by their smallest id.  Equal documents collapse before anything is compared,
    and buckets with the same members count once.  Texts without words and rows
    with a NULL id are alone; rows that share an id share a class.
    """
    spark = docs.sparkSession
    stage = Staging(spark, "near-dedup")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = rows.where("id is not null")
    prints = stage.write(known.mapInArrow(_fingerprints, "id long, copy_a long, copy_b long, size long, bands array<long>"), "prints")
    firsts = prints.groupBy("copy_a", "copy_b").agg(F.min("id").alias("node"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    placed = firsts.select("node", "size", "copy_a", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members"), F.sum("size").alias("units"), F.bit_xor("copy_a").alias("copies")).where("members > 1")
    shared = shared.groupBy("members", "units", "copies").agg(F.min("bucket").alias("bucket")).drop("copies")
    members = stage.write(placed.drop("copy_a").join(shared.hint("merge"), "bucket"), "members")
    marks = _marks(members)
    marked = known.withColumn("place", _place("id"))
    units = stage.write(marked.mapInArrow(lambda batches: _units(batches, marks), "id long, units array<long>"), "units")
    labels = connected_groups(_links(stage, members, units), stage)
    copies = prints.select("id", "copy_a", "copy_b").join(firsts.select("copy_a", "copy_b", "node"), ["copy_a", "copy_b"])
    classes = copies.join(labels, "node", "left").groupBy("id").agg(F.min(F.coalesce("label", "node")).alias("class_id"))
    found = rows.select("id").join(classes, "id", "left")
    return found.select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))


def _links(stage: Staging, members: DataFrame, units: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar nodes that share a bucket.

    A bucket of one tile is compared as a whole.  Members of larger ones are
    first compared with one node each, the most crowded that they share a bucket
    with.  What this connects needs no further comparison among itself.

    The joins ask for merge joins: broadcast tables would pile up in the driver.
    """
    large = members.where(_tiles("members", "units") > 1)
    tiled = members.where(_tiles("members", "units") <= 1).select("node", "bucket", *[F.lit(0).cast("long").alias(c) for c in ("tile", "low", "high")])
    links = None
    if not large.isEmpty():
        crowds = large.groupBy("node").agg(F.sum("members").alias("crowd"))
        large = stage.write(large.select("node", "size", "bucket").join(crowds.hint("merge"), "node"), "large")
        centres = large.groupBy("bucket").agg(F.max(F.struct("crowd", "node")).alias("centre"))
        nearest = large.join(centres.hint("merge"), "bucket").groupBy("node").agg(F.max("centre")["node"].alias("centre"))
        links = stage.write(_similar(nearest.where("node <> centre").toDF("a", "b"), units).distinct(), "links")
        tiled = tiled.union(_tile_pairs(large.join(links.toDF("node", "label").hint("merge"), "node", "left").withColumn("label", F.coalesce("label", "node"))))
    compared = tiled.join(units.withColumnRenamed("id", "node").hint("merge"), "node")
    found = compared.groupBy("bucket", "low", "high").applyInArrow(_links_of_tiles, "a long, b long")
    return stage.write(found if links is None else found.union(links), "links")


def _tiles(members: str, units: str) -> Column:
    """The number of tiles for so many members that have so many shingles in all."""
    return F.ceil(F.greatest(F.col(members) / TILE_MEMBERS, F.col(units) / TILE_UNITS))


def _tile_pairs(placed: DataFrame) -> DataFrame:
    """Members of large buckets dealt to tiles, once for each pair of tiles, ``low`` and ``high``, to be compared.

    Members with the label of the bucket's centre are connected.  The others are
    ``apart``: their tiles come first and meet all tiles, those of connected members don't meet each other.
    """
    centres = placed.groupBy("bucket").agg(F.max(F.struct("crowd", "node", "label"))["label"].alias("main"))
    placed = placed.join(centres.hint("merge"), "bucket").withColumn("apart", F.col("label") != F.col("main"))
    count = lambda apart, value: F.sum(F.when(F.col("apart") == apart, value).otherwise(0))
    sums = [count(apart, value).alias(f"{name}_{apart}".lower()) for apart in (True, False) for name, value in (("members", F.lit(1)), ("units", F.col("size")))]
    buckets = placed.groupBy("bucket").agg(*sums).where("members_true > 0")
    buckets = buckets.select("bucket", _tiles("members_true", "units_true").alias("first"), _tiles("members_false", "units_false").alias("rest"))
    dealt = placed.join(buckets.hint("merge"), "bucket")
    draw = F.xxhash64("node")
    dealt = dealt.withColumn("tile", F.when(F.col("apart"), F.pmod(draw, "first")).otherwise(F.col("first") + F.pmod(draw, "rest")))
    last = F.when(F.col("apart"), F.col("first") + F.col("rest")).otherwise(F.col("first")) - 1
    dealt = dealt.select("node", "bucket", "tile", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
    return dealt.select("node", "bucket", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))


def _links_of_tiles(table: pa.Table) -> pa.Table:
    """Links ``a``, ``b`` between the similar members of two tiles, or of one: each member's is to the smallest node it is connected with."""
    node, tile = table["node"].to_numpy(), table["tile"].to_numpy()
    size = pc.list_value_length(table["units"]).to_numpy().astype(np.int64)
    distinct, unit, holders = np.unique(pc.list_flatten(table["units"]).to_numpy(), return_inverse=True, return_counts=True)
    row, several = np.repeat(np.arange(len(node)), size), holders > 1
    row, unit = row[several[unit]], (np.cumsum(several) - 1)[unit[several[unit]]]
    # A member that holds too many shingles alone is similar to none.
    able = np.bincount(row, minlength=len(node)) >= SIMILARITY * size
    one, two = np.flatnonzero(able & (tile == tile.min())), np.flatnonzero(able & (tile == tile.max()))
    common = np.zeros((len(one), len(two)), np.float32)
    order = np.argsort(unit, kind="stable")
    row, unit = row[order], unit[order]
    for start in range(0, int(several.sum()) if common.size else 0, _COLUMNS):
        at = slice(*np.searchsorted(unit, [start, start + _COLUMNS]))
        held = np.zeros((len(node), _COLUMNS), np.float32)
        held[row[at], unit[at] - start] = 1
        common += held[one] @ held[two].T
    a, b = np.nonzero(common >= SIMILARITY * (size[one][:, None] + size[two] - common.astype(np.float64)))
    a, b, label = one[a], two[b], node.copy()
    while (label[a] != label[b]).any():
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
    linked = label < node
    return pa.table({"a": label[linked], "b": node[linked]})


def _reaches(common: Column, size: Column, other: Column) -> Column:
    """Whether sets of these sizes are similar enough with ``common`` shared elements."""
    return common >= SIMILARITY * (size + other - common)


def _similar(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose weighted similarity reaches the threshold."""
    found = pairs.join(units.toDF("a", "of_a").hint("merge"), "a").join(units.toDF("b", "of_b").hint("merge"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return found.where(_reaches(common, F.size("of_a"), F.size("of_b"))).select("a", "b")


def connected_groups(links: DataFrame, stage: Staging) -> DataFrame:
    """The smallest node reachable from each node of the undirected links ``a``, ``b``: ``node``, ``label``.

    Every round takes the smallest label among a node's neighbours, then the
    label of that label, so long chains shrink by half each time.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("label"))
    labels = stage.write(labels.withColumn("old", F.lit(None).cast("long")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), "label").hint("merge"), "other").groupBy("node").agg(F.min("label").alias("near"))
        step = labels.join(near.hint("merge"), "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        far = labels.select(F.col("node").alias("label"), F.col("label").alias("far"))
        labels = stage.write(step.join(far.hint("merge"), "label").select("node", F.least("label", "far").alias("label"), "old"), "labels")
        stage.drop_old("labels")
        if labels.where("label < old").isEmpty():
            return labels.select("node", "label")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_input(spark, data_dir, "documents"), "doc_id", "text")
