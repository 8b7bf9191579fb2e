"""Landing CSV files from a folder gives back their exact lines."""

import os

from fundlake.sources.landing import land_csv_files


def test_land_csv_files_round_trip(spark, work):
    # made-up files: CRLF endings, Latin-1 bytes, an empty line, no final line feed
    files = {"a.csv": b"H;X\r\nS\xc3O;1\r\n\r\nz;2\r\n", "b.csv": b"only\nlast"}
    for name, data in files.items():
        with open(os.path.join(work, name), "wb") as f:
            f.write(data)
    with open(os.path.join(work, "skip.txt"), "wb") as f:
        f.write(b"not csv\n")
    got = sorted((r["file_name"], r["line_no"], bytes(r["line"])) for r in land_csv_files(spark, work).collect())
    assert got == [
        ("a.csv", 1, b"H;X\r"), ("a.csv", 2, b"S\xc3O;1\r"), ("a.csv", 3, b"\r"), ("a.csv", 4, b"z;2\r"),
        ("b.csv", 1, b"only"), ("b.csv", 2, b"last"),
    ]


def test_lines_of_a_split_file_are_numbered_through(spark, work):
    # made-up rows, one file much longer than a split
    lines = [b"%d;\xe9%s" % (i, b"x" * (i % 50)) for i in range(20_000)]
    for name, data in (("long.csv", b"\n".join(lines)), ("short.csv", b"a\n\nb\n"), ("empty.csv", b"")):
        with open(os.path.join(work, name), "wb") as f:
            f.write(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        landed = land_csv_files(spark, work)
        assert landed.rdd.getNumPartitions() > 1
        got = {(r.file_name, r.line_no): bytes(r.line) for r in landed.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {("long.csv", i): line for i, line in enumerate(lines, 1)} | {("short.csv", 1): b"a", ("short.csv", 2): b"", ("short.csv", 3): b"b"}
    assert land_csv_files(spark, work, "no*.csv") is None
