"""The record decoder: exact round trips of CSV text, across chunk borders."""

import csv
import io

from hypothesis import given, settings, strategies as st

from fundlake.sources.records import decode_fields
from helpers import lines_table


def decode(spark, files, chunk_lines=1 << 16):
    df = decode_fields(lines_table(spark, files), chunk_lines)
    out = {}
    for r in df.orderBy("file_name", "line_no").collect():
        out.setdefault(r["file_name"], []).append((r["line_no"], list(r["fields"])))
    return out


def test_quotes_line_breaks_and_empty_lines(spark):
    # made-up file content for the test
    text = 'A;B;C\r\n"x;y";"a""b";\r\n\r\n"two\nlines";2;"""q"""\nlast;;\n\n'
    got = decode(spark, {"f.csv": text}, chunk_lines=2)["f.csv"]
    assert got == [
        (1, ["A", "B", "C"]),
        (2, ["x;y", 'a"b', ""]),
        (4, ["two\nlines", "2", '"q"']),
        (6, ["last", "", ""]),
    ]


def test_empty_line_inside_quotes_is_kept(spark):
    text = 'H\n"a\n\nb"\nz\n'
    got = decode(spark, {"g.csv": text}, chunk_lines=1)["g.csv"]
    assert got == [(1, ["H"]), (2, ["a\n\nb"]), (5, ["z"])]


def test_latin1_bytes(spark):
    raw = "N;M\nSÃO PAULO;Ações\n".encode("latin-1")
    got = decode(spark, {"h.csv": raw})["h.csv"]
    assert got[1] == (2, ["SÃO PAULO", "Ações"])


field = st.text(alphabet='ab;" \nÃ', max_size=6)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(field, min_size=1, max_size=4), min_size=1, max_size=12), st.integers(1, 5))
def test_round_trip_of_written_csv(spark, rows, chunk):
    rows = [r for r in rows if r != [""]]  # a lone empty field writes an empty line, which readers skip
    if not rows:
        return
    buf = io.StringIO()
    csv.writer(buf, delimiter=";", quotechar='"', lineterminator="\n").writerows(rows)
    got = decode(spark, {"r.csv": buf.getvalue()}, chunk_lines=chunk).get("r.csv", [])
    assert [f for _, f in got] == rows


def test_quotes_in_plain_text_change_nothing(spark):
    # made-up file content with stray quotes for the test
    text = 'N;V\nFUNDO 12" A;1\n"ALFA" FUNDO;2\n"x\ny ""z"";";"3\n4"\nlast;5\n'
    for chunk in (1, 2, 100):
        got = decode(spark, {"q.csv": text}, chunk_lines=chunk)["q.csv"]
        assert [f for _, f in got] == [["N", "V"], ['FUNDO 12" A', "1"], ['"ALFA" FUNDO', "2"], ['x\ny "z";', "3\n4"], ["last", "5"]]


def test_long_quoted_field(spark):
    long = 'a""b;' * 40_000
    got = decode(spark, {"l.csv": f'H;I\n"{long}";1\n'})["l.csv"]
    assert got[1] == (2, [long.replace('""', '"'), "1"])
