"""Fixity audit of web archives: find the records in which two replicas differ.

Every WARC record is hashed once.  Hashes of records that start in the same
range of offsets are hashed together, those of neighbouring ranges again, and
so on up to one root per archive file.  Replicas are compared from the roots
down, and only the ranges below a mismatch are looked at further.  Ranges are
fixed offsets.  Where a record is lost, later ones move up in their file; once
the replica's records are aligned with the original's offsets, the loss changes
its own branch and no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quipu.session import ensure_checkpoint_dir

#: Bytes of a file that the lowest ranges span, how many ranges make one of the next level, and the levels below the root.
RANGE_BYTES, FANOUT, LEVELS = 1 << 16, 16, 2
#: Records per archive file, on average.
FILE_RECORDS = 1000


def warc_records(pages: DataFrame, id_col: str, url_col: str, body_col: str) -> DataFrame:
    """Web pages as WARC response records: ``file``, ``id``, ``record``.

    Pages are dealt to files by a hash of their id; NULL urls and bodies are written empty.
    """
    files = pages.count() // FILE_RECORDS + 1
    body, url = F.coalesce(body_col, F.lit("")), F.coalesce(url_col, F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n")
    )
    return pages.select(
        F.pmod(F.xxhash64(id_col), F.lit(files)).alias("file"), F.col(id_col).alias("id"), F.concat(head, body, F.lit("\r\n\r\n")).alias("record")
    )


def leaf_hashes(records: DataFrame) -> DataFrame:
    """``file``, ``id``, ``size``, ``hash`` of every record; the record itself leaves no task. A NULL record is empty."""
    content = F.coalesce("record", F.lit(""))
    return records.select("file", "id", F.octet_length(content).cast("long").alias("size"), F.sha2(content, 256).alias("hash"))


def with_offsets(leaves: DataFrame) -> DataFrame:
    """Add the ``offset`` at which each record starts when files hold their records in order of id."""
    before = Window.partitionBy("file").orderBy("id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return leaves.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))


def aligned(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """The second replica's records at the offsets that they have in the first.

    Both are given as ``file``, ``offset``, ``id`` and ``hash``, with offsets of
    their own.  Records of one file and id, NULL included, are paired by equal
    hash first and the rest in order.  Records without a partner are placed behind
    the first replica's last one.
    """
    columns = ["file", "id", "hash", "offset"]
    rows = ours.select(*columns, F.lit(True).alias("original")).unionByName(theirs.select(*columns, F.lit(False).alias("original")))
    place = F.max(F.when(F.col("original"), F.col("offset")))
    # Dealt by file once; all windows below stay inside a file.
    rows = rows.repartition("file")
    for keys, found in ((["file", "id", "hash"], "same"), (["file", "id", F.col("same").isNull()], "changed")):
        nth = F.row_number().over(Window.partitionBy("original", *keys).orderBy("offset"))
        pair = Window.partitionBy(*keys, "nth")
        rows = rows.withColumn("nth", nth).withColumn(found, F.when(F.count("*").over(pair) == 2, place.over(pair)))
    behind = F.coalesce(place.over(Window.partitionBy("file")) + 1, F.lit(0)) + F.col("offset")
    return rows.withColumn("offset", F.coalesce("same", "changed", behind)).where(~F.col("original")).select("file", "offset", "id", "hash")


def _range(level: int) -> Column:
    return F.floor(F.col("offset") / (RANGE_BYTES * FANOUT**level))


def _level_up(nodes: DataFrame, level: int) -> DataFrame:
    """Hash together the nodes that fall into each range of this level, in order of their offsets; the root spans the file."""
    span = F.lit(0) if level == LEVELS else _range(level) * (RANGE_BYTES * FANOUT**level)
    ordered = F.array_sort(F.collect_list(F.struct("offset", "hash")))
    children = F.transform(ordered, lambda n: F.concat_ws(":", n["offset"], n["hash"]))
    placed = nodes.select("file", span.cast("long").alias("span"), "offset", "hash")
    return placed.groupBy("file", "span").agg(F.sha2(F.array_join(children, "\n"), 256).alias("hash")).withColumnRenamed("span", "offset")


def merkle_levels(leaves: DataFrame) -> list[DataFrame]:
    """Tree nodes from the lowest ranges up to the roots, each ``file``, ``offset``, ``hash``."""
    levels = [_level_up(leaves, 0)]
    for level in range(1, LEVELS + 1):
        levels.append(_level_up(levels[-1], level))
    return levels


def _mismatches(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    both = ours.select(*keys, F.col("hash").alias("ours")).join(theirs.select(*keys, F.col("hash").alias("theirs")), keys, "full")
    return both.where(~F.col("ours").eqNullSafe(F.col("theirs")))


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records that differ between two replicas, each given as ``file``, ``offset``, ``id`` and ``hash``.

    Returns ``file``, ``offset``, ``id``, ``problem`` (``changed``, ``missing``
    from the second replica, or ``extra`` there) and both hashes.  Rows of equal
    file, offset and id count as one record.  NULL keys are compared like values.
    """
    ensure_checkpoint_dir(ours.sparkSession)
    ours, theirs = _distinct_places(ours).checkpoint(), _distinct_places(theirs).checkpoint()
    our_levels, their_levels = merkle_levels(ours), merkle_levels(theirs)
    wrong = _mismatches(our_levels[-1], their_levels[-1], ["file", "offset"]).select("file", F.lit(0).cast("long").alias("part"))
    for level in range(LEVELS - 1, -1, -1):
        parent = F.lit(0).cast("long") if level == LEVELS - 1 else _range(level + 1)
        below = [nodes.withColumn("part", parent).join(wrong, ["file", "part"], "left_semi") for nodes in (our_levels[level], their_levels[level])]
        wrong = _mismatches(*below, ["file", "offset"]).select("file", _range(level).alias("part"))
    found = [leaves.withColumn("part", _range(0)).join(wrong, ["file", "part"], "left_semi") for leaves in (ours, theirs)]
    problem = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return _mismatches(*found, ["file", "offset", "id"]).select("file", "offset", "id", problem.alias("problem"), "ours", "theirs")


def _distinct_places(leaves: DataFrame) -> DataFrame:
    """One row per file, offset and id; NULL keys become -1, which no record has."""
    keys = [F.coalesce(c, F.lit(-1)).cast("long").alias(c) for c in ("file", "offset", "id")]
    return leaves.select(*keys, "hash").groupBy("file", "offset", "id").agg(F.array_join(F.array_sort(F.collect_list("hash")), "+").alias("hash"))
