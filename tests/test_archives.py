"""ZIP archives: member lines, and one error row for an archive that cannot be read."""

import datetime as dt
import io
import zipfile

from fundlake.sources.archives import expand_archives, member_lines


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_valid_and_corrupt_archives(spark):
    good = zip_bytes({"dir/a.csv": b"H;X\r\n1;2\r\n", "b.csv": b"only\nlast-no-newline"})
    bad = good[: len(good) // 2]  # a truncated download, made up for the test
    ts = dt.datetime(2025, 2, 4, 7)
    df = spark.createDataFrame([("good.zip", bytearray(good), ts), ("bad.zip", bytearray(bad), ts)],
                               "file_name string, content binary, landed_at timestamp_ntz")
    rows = expand_archives(df).collect()
    lines = sorted((r["member"], r["line_no"], bytes(r["line"])) for r in rows if r["error"] is None)
    assert lines == [("b.csv", 1, b"only"), ("b.csv", 2, b"last-no-newline"), ("dir/a.csv", 1, b"H;X\r"), ("dir/a.csv", 2, b"1;2\r")]
    errors = [r for r in rows if r["error"] is not None]
    assert len(errors) == 1 and errors[0]["archive"] == "bad.zip" and errors[0]["member"] is None and errors[0]["error"]


def test_members_of_one_name_stay_apart_and_other_files_are_left_out(spark):
    rows = [("a.zip", "r.csv", 1, b"x", None), ("b.zip", "r.csv", 1, b"y", None), ("b.zip", "LEIAME.txt", 1, b"z", None), ("c.zip", "s.csv", 1, b"w", None)]
    expanded = spark.createDataFrame([(*r, None) for r in rows], "archive string, member string, line_no long, line binary, error string, landed_at timestamp_ntz")
    assert {(r.file_name, bytes(r.line)) for r in member_lines(expanded).collect()} == {("r.csv@a.zip", b"x"), ("r.csv@b.zip", b"y"), ("s.csv", b"w")}
