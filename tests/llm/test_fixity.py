from pyspark.sql import functions as F

from quipu.llm import fixity

SCHEMA = "file long, offset long, id long, hash string"


def rows(n=400, files=3):
    return [(f, i * 30_000, i, f"h{f}-{i}") for f in range(files) for i in range(n)]


def found(spark, ours, theirs):
    df = fixity.audit(spark.createDataFrame(ours, SCHEMA), spark.createDataFrame(theirs, SCHEMA))
    return sorted((r["file"], r["id"], r["problem"]) for r in df.collect())


def test_locates_changed_missing_and_extra_records(spark):
    # Damage made up for the test.
    ours = rows()
    theirs = [(f, o, i, "bad" if (f, i) in {(0, 7), (0, 399)} else h) for f, o, i, h in ours if (f, i) != (1, 50)]
    theirs += [(1, 99, 9999, "new"), (7, 0, 0, "file")]
    assert found(spark, ours, theirs) == [(0, 7, "changed"), (0, 399, "changed"), (1, 50, "missing"), (1, 9999, "extra"), (7, 0, "extra")]


def test_equal_and_odd_replicas(spark):
    odd = rows(5, 1) + rows(1, 1) + [(None, None, None, "x"), (0, 5, None, None)]
    assert found(spark, odd, odd) == []
    assert found(spark, odd, odd + rows(1, 1)) == [(0, 0, "changed")]
    assert found(spark, [], []) == []


def test_equal_files_need_only_their_roots(spark):
    levels = fixity.merkle_levels(spark.createDataFrame(rows(), SCHEMA))
    sizes = [level.where("file = 0").count() for level in levels]
    assert sizes[-1] == 1 and sizes == sorted(sizes, reverse=True)


def test_records_and_offsets(spark):
    pages = spark.createDataFrame([(1, "http://a", "é"), (2, None, None)], "page_id long, url string, html string")
    records = fixity.warc_records(pages, "page_id", "url", "html")
    assert "Content-Length: 2\r\n\r\né\r\n\r\n" in records.where("id = 1").first()["record"]
    placed = {r["id"]: r for r in fixity.with_offsets(fixity.leaf_hashes(records)).collect()}
    assert placed[1]["offset"] == 0 and placed[2]["offset"] == placed[1]["size"]
    assert records.where(F.col("record").isNull()).isEmpty()


def test_lost_records_leave_later_ones_in_place(spark):
    # Pages and damage made up for the test.
    pages = [(i, f"http://{i}", "x" * i) for i in range(40)] + [(7, "http://7", "again"), (None, "http://a", "a"), (None, "http://b", "b")]
    damaged = [p for p in pages if p[0] != 3 and p[2] != "a"]
    damaged = [(p[0], p[1], "bad") if p[2] == "again" or p[0] == 20 else p for p in damaged] + [(7, "http://7", "new"), (99, None, None)]
    ours, theirs = (
        fixity.with_offsets(fixity.leaf_hashes(fixity.warc_records(spark.createDataFrame(p, "id long, url string, html string"), "id", "url", "html")))
        for p in (pages, damaged)
    )
    found = [(r["id"], r["problem"]) for r in fixity.audit(ours, fixity.aligned(ours, theirs)).collect()]
    assert sorted(found) == [(-1, "missing"), (3, "missing"), (7, "changed"), (7, "extra"), (20, "changed"), (99, "extra")]
    assert fixity.audit(ours, fixity.aligned(ours, ours)).isEmpty()
