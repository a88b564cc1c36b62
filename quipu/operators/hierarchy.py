"""Everyone above each member of a hierarchy, whatever its depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.session import ensure_checkpoint_dir


def lines_up(members: DataFrame, key: str, parent: str) -> DataFrame:
    """Pairs ``member``, ``above`` of each member with itself and everyone above it, each pair once.

    ``parent`` names the ``key`` of the member directly above; NULL or an unknown
    key ends the line, and a line that runs in a loop holds each of its members
    once.  Keys must be unique.

    Each round doubles the distance covered: the line of a member's ancestor
    2^n steps up is joined to its own line of 2^n steps, so a chain of a thousand
    levels takes ten rounds.  Rounds are checkpointed, so lost executors never
    bring back earlier rounds and plans stay short.
    """
    ensure_checkpoint_dir(members.sparkSession)
    known = members.select(F.col(key).alias("above")).where("above is not null").checkpoint()
    lines = known.select(F.col("above").alias("member"), "above")
    jumps = members.select(F.col(key).alias("member"), F.col(parent).alias("above")).where("member is not null").join(known, "above").checkpoint()
    pairs, size = 0, lines.count()
    while size > pairs:
        further = jumps.withColumnRenamed("above", "middle").join(lines.withColumnRenamed("member", "middle"), "middle")
        lines = lines.unionByName(further.select("member", "above")).distinct().checkpoint()
        onward = jumps.select(F.col("member").alias("middle"), F.col("above").alias("next"))
        jumps = jumps.withColumnRenamed("above", "middle").join(onward, "middle").select("member", F.col("next").alias("above")).checkpoint()
        pairs, size = size, lines.count()
    return lines
