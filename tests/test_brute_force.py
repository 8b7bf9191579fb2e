"""The cleaning jobs against a plain-Python version of the same rules, file by file."""

import csv
import datetime as dt
import io
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from fundlake.plans import cleaning
from fundlake.sources.raw_zone import RawFiles
from fundlake.sources.tables import read_table

from conftest import DATA_ROOT

NA = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
      "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
PLACEHOLDER = "NÃO INFORMADO"
MEASURES = ["VL_TOTAL", "VL_QUOTA", "VL_PATRIM_LIQ", "CAPTC_DIA", "RESG_DIA", "NR_COTST"]
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
Q12 = Decimal("1e-12")
LIMIT = Decimal(10) ** 18


def files_of(path):
    by_file = defaultdict(list)
    t = pq.read_table(path).to_pylist()
    for r in t:
        by_file[r["file_name"]].append((r["line_no"], r["line"]))
    out = {}
    for name, rows in by_file.items():
        text = "\n".join(bytes(b).decode("latin-1").removesuffix("\r") for _, b in sorted(rows))
        records = [rec for rec in csv.reader(io.StringIO(text), delimiter=";", quotechar='"') if rec]
        out[name] = records
    return out


def header(rec):
    def norm(h):
        for bom in ("ï»¿", "﻿"):
            if h.startswith(bom):
                h = h[len(bom):]
                break
        return h.strip(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0").upper()
    return [norm(h) for h in rec]


def cell(rec, names, name):
    if name not in names:
        return None, False
    i = names.index(name)
    v = rec[i] if i < len(rec) else None
    return (None if v is None or v in NA else v), True


def cnpj(v):
    d = "".join(ch for ch in (v or "") if "0" <= ch <= "9")
    return d.zfill(14) if len(d) < 14 else d


def valid(c):
    return len(c) == 14 and c != "0" * 14


def measure(v):
    if v is None:
        return Decimal(0)
    t = v.replace(",", ".").strip(" ")
    if not NUMBER.match(t):
        return Decimal(0)
    try:
        x = Decimal(t).quantize(Q12, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal(0)
    return x if abs(x) < LIMIT else Decimal(0)


def date(v):
    if v is None or not DATE.match(v):
        return None
    y, m, d = map(int, v.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def clean_daily(files):
    out = []
    for name, records in files.items():
        names = header(records[0])
        idc = next((c for c in ("CNPJ_FUNDO", "CNPJ_FUNDO_CLASSE", "CNPJ_FUNDO_EXCL") if c in names), None)
        seen = set()
        for rec in records[1:]:
            c = cnpj(cell(rec, names, idc)[0])
            d = date(cell(rec, names, "DT_COMPTC")[0])
            if d is None or not valid(c) or (c, d) in seen:
                continue
            seen.add((c, d))
            vals = [measure(cell(rec, names, m)[0]) if m in names else Decimal(0) for m in MEASURES]
            net = vals[3] - vals[4]
            out.append((c, d, *vals, net if abs(net) < LIMIT else None))
    return out


def clean_registry(files):
    best = {}
    for name in sorted(files):
        records = files[name]
        names = header(records[0])
        for rec in records[1:]:
            c = cnpj(cell(rec, names, "CNPJ_FUNDO")[0])
            if not valid(c) or c in best:
                continue
            row = {k: cell(rec, names, k)[0] for k in ("DENOM_SOCIAL", "TP_FUNDO", "PUBLICO_ALVO", "ADMIN", "GESTOR")}
            classe, has_c = cell(rec, names, "CLASSE")
            tp, has_t = cell(rec, names, "TP_FUNDO")
            if has_c and has_t:
                classe = tp if classe is None or classe in ("", "ND", PLACEHOLDER, "NONE", "nan") else classe
            elif not has_c:
                classe = tp if has_t else PLACEHOLDER
            uf, has_uf = cell(rec, names, "SG_UF")
            mun, has_mun = cell(rec, names, "MUNICIPIO")
            row.update(CLASSE=classe, SG_UF=uf if has_uf else "ND", MUNICIPIO=mun if has_mun else PLACEHOLDER)
            best[c] = row
    cols = ["DENOM_SOCIAL", "CLASSE", "TP_FUNDO", "PUBLICO_ALVO", "ADMIN", "GESTOR", "SG_UF", "MUNICIPIO"]
    return [(c, *[PLACEHOLDER if r[k] is None else r[k] for k in cols]) for c, r in best.items()]


def as_counter(rows):
    return Counter(tuple(x.normalize() if isinstance(x, Decimal) else x for x in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_clean_daily_reports_matches_plain_python(spark, scale):
    d = os.path.join(DATA_ROOT, scale)
    expected = clean_daily(files_of(os.path.join(d, "report_lines.parquet")))
    got = cleaning.clean_daily_reports(RawFiles(read_table(spark, d, "report_lines"))).collect()
    assert as_counter(got) == as_counter(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_clean_fund_registry_matches_plain_python(spark, scale):
    d = os.path.join(DATA_ROOT, scale)
    expected = clean_registry(files_of(os.path.join(d, "registry_lines.parquet")))
    got = cleaning.clean_fund_registry(RawFiles(read_table(spark, d, "registry_lines"))).collect()
    assert as_counter(got) == as_counter(expected)


def numbered_records(path):
    """Per file, its records with the line number each starts on."""
    by_file = defaultdict(list)
    for r in pq.read_table(path).to_pylist():
        by_file[r["file_name"]].append((r["line_no"], r["line"]))
    out = {}
    for name, rows in by_file.items():
        rows.sort()
        first = rows[0][0]
        text = "\n".join(bytes(b).decode("latin-1").removesuffix("\r") for _, b in rows)
        reader = csv.reader(io.StringIO(text), delimiter=";", quotechar='"')
        recs = []
        while True:
            start = reader.line_num + first
            try:
                rec = next(reader)
            except StopIteration:
                break
            if rec:
                recs.append((start, rec))
        out[name] = recs
    return out


def test_report_quarantine_matches_plain_python(spark):
    d = os.path.join(DATA_ROOT, "sf0.01")
    expected = []
    for name, recs in numbered_records(os.path.join(d, "report_lines.parquet")).items():
        names = header(recs[0][1])
        idc = next((c for c in ("CNPJ_FUNDO", "CNPJ_FUNDO_CLASSE", "CNPJ_FUNDO_EXCL") if c in names), None)
        seen = set()
        for line_no, rec in recs[1:]:
            raw_id, raw_date = cell(rec, names, idc)[0], cell(rec, names, "DT_COMPTC")[0]
            c, day = cnpj(raw_id), date(raw_date)
            reason = "invalid_date" if day is None else "invalid_id" if not valid(c) else "duplicate" if (c, day) in seen else None
            if reason:
                expected.append((name, line_no, raw_id, raw_date, reason))
            else:
                seen.add((c, day))
    got = cleaning.quarantine_rejected_reports(RawFiles(read_table(spark, d, "report_lines"))).collect()
    assert Counter(map(tuple, got)) == Counter(expected)


def test_registry_quarantine_matches_plain_python(spark):
    d = os.path.join(DATA_ROOT, "sf0.01")
    expected, seen = [], set()
    recs_by_file = numbered_records(os.path.join(d, "registry_lines.parquet"))
    for name in sorted(recs_by_file):
        recs = recs_by_file[name]
        names = header(recs[0][1])
        for line_no, rec in recs[1:]:
            raw = cell(rec, names, "CNPJ_FUNDO")[0]
            c = cnpj(raw)
            reason = "invalid_id" if not valid(c) else "duplicate" if c in seen else None
            if reason:
                expected.append((name, line_no, raw, c, reason))
            else:
                seen.add(c)
    got = cleaning.quarantine_rejected_registry(RawFiles(read_table(spark, d, "registry_lines"))).collect()
    assert Counter(map(tuple, got)) == Counter(expected)


def test_coerced_measures_match_plain_python(spark):
    d = os.path.join(DATA_ROOT, "sf0.01")
    expected = []
    for name, records in files_of(os.path.join(d, "report_lines.parquet")).items():
        names = header(records[0])
        data = records[1:]
        for m in MEASURES:
            if m not in names:
                continue
            cells = [cell(rec, names, m)[0] for rec in data]
            nulls = sum(v is None for v in cells)
            coerced = sum(1 for v in cells if v is not None and measure(v) == 0 and not _parses(v))
            expected.append((name, m, len(data), nulls, coerced))
    got = cleaning.coerced_measures(RawFiles(read_table(spark, d, "report_lines"))).collect()
    assert Counter(map(tuple, got)) == Counter(expected)


def _parses(v):
    t = v.replace(",", ".").strip(" ")
    if not NUMBER.match(t):
        return False
    return abs(Decimal(t).quantize(Q12, rounding=ROUND_HALF_UP)) < LIMIT


def tagged_daily(path):
    """Cleaned report rows with file, first line and landing time, in plain Python."""
    landed = {r["file_name"]: r["landed_at"] for r in pq.read_table(path, columns=["file_name", "landed_at"]).to_pylist()}
    rows, valid_rows = [], []
    for name, recs in numbered_records(path).items():
        names = header(recs[0][1])
        idc = next((c for c in ("CNPJ_FUNDO", "CNPJ_FUNDO_CLASSE", "CNPJ_FUNDO_EXCL") if c in names), None)
        seen = set()
        for line_no, rec in recs[1:]:
            c, day = cnpj(cell(rec, names, idc)[0]), date(cell(rec, names, "DT_COMPTC")[0])
            if day is None or not valid(c):
                continue
            sub = cell(rec, names, "ID_SUBCLASSE")[0]
            valid_rows.append((name, c, day, sub))
            if (c, day) in seen:
                continue
            seen.add((c, day))
            vals = tuple(measure(cell(rec, names, m)[0]) if m in names else Decimal(0) for m in MEASURES)
            rows.append((name, line_no, landed[name], c, day, vals + (vals[3] - vals[4],)))
    return rows, valid_rows


def test_report_diagnostics_match_plain_python(spark):
    d = os.path.join(DATA_ROOT, "sf0.01")
    rows, valid_rows = tagged_daily(os.path.join(d, "report_lines.parquet"))
    rf = RawFiles(read_table(spark, d, "report_lines"))

    by_pair = defaultdict(list)
    for name, _, _, c, day, vals in rows:
        by_pair[(c, day)].append((name, vals))
    dups = {(c, day): (sorted({f for f, _ in v}), len(v), len({x for _, x in v}) == 1)
            for (c, day), v in by_pair.items() if len({f for f, _ in v}) >= 2}
    got = {(r["cnpj_fundo"], r["dt_comptc"]): (r["files"], r["copies"], r["same_values"])
           for r in cleaning.cross_file_duplicates(rf).collect()}
    assert got == dups

    order = sorted({(landed, name) for name, _, landed, _, _, _ in rows})
    file_max = defaultdict(lambda: None)
    for name, _, _, _, day, _ in rows:
        file_max[name] = day if file_max[name] is None else max(file_max[name], day)
    marks, running = {}, None
    for _, name in order:
        marks[name] = running
        running = file_max[name] if running is None else max(running, file_max[name])
    late = {(name, line_no): (marks[name] - day).days for name, line_no, _, _, day, _ in rows
            if marks[name] is not None and day < marks[name]}
    got_late = {(r["file_name"], r["line_no"]): r["days_late"] for r in cleaning.late_report_rows(rf).collect()}
    assert got_late == late

    groups = defaultdict(list)
    for name, c, day, sub in valid_rows:
        groups[(c, day)].append((name, sub))
    subs = {k: (len(v), len({f for f, _ in v}), len({s for _, s in v if s is not None})) for k, v in groups.items() if len(v) > 1}
    got_subs = {(r["cnpj_fundo"], r["dt_comptc"]): (r["records"], r["files"], r["subclasses"])
                for r in cleaning.subclass_report_counts(rf).collect()}
    assert got_subs == subs


def test_raw_text_queries_match_plain_python(spark):
    d = os.path.join(DATA_ROOT, "sf0.01")
    reg_path, rep_path = os.path.join(d, "registry_lines.parquet"), os.path.join(d, "report_lines.parquet")
    reg_recs, rep_recs = numbered_records(reg_path), numbered_records(rep_path)
    reg, rep = RawFiles(read_table(spark, d, "registry_lines")), RawFiles(read_table(spark, d, "report_lines"))

    scanned = Counter()
    for recs in (reg_recs, rep_recs):
        for name, rs in recs.items():
            for i, (line_no, rec) in enumerate(rs):
                fields = tuple(rec) if i == 0 else tuple(None if v in NA else v for v in rec)
                scanned[(name, line_no, i == 0, fields)] += 1
    got = Counter((r["file_name"], r["line_no"], r["is_header"], tuple(r["fields"]))
                  for r in reg.records.unionByName(rep.records).collect())
    assert got == scanned

    heads = {(name, i + 1, raw, header([raw])[0]) for recs in (reg_recs, rep_recs)
             for name, rs in recs.items() for i, raw in enumerate(rs[0][1])}
    got_heads = {tuple(r) for r in cleaning.header_names(reg).unionByName(cleaning.header_names(rep)).collect()}
    assert got_heads == heads

    ids, dates, id_cols = Counter(), set(), {}
    for name, rs in rep_recs.items():
        names = header(rs[0][1])
        idc = next((c for c in ("CNPJ_FUNDO", "CNPJ_FUNDO_CLASSE", "CNPJ_FUNDO_EXCL") if c in names), None)
        id_cols[name] = (idc, names.index(idc) + 1 if idc else None)
        for _, rec in rs[1:]:
            ids[cell(rec, names, idc)[0]] += 1
            dates.add(cell(rec, names, "DT_COMPTC")[0])
    assert {r["file_name"]: (r["id_column"], r["position"]) for r in cleaning.resolve_id_column(rep).collect()} == id_cols
    reg_ids = Counter()
    for name, rs in reg_recs.items():
        names = header(rs[0][1])
        for _, rec in rs[1:]:
            reg_ids[cell(rec, names, "CNPJ_FUNDO")[0]] += 1
    norm = {(raw, cnpj(raw), valid(cnpj(raw))) for raw in set(ids) | set(reg_ids)}
    assert {tuple(r) for r in cleaning.normalize_cnpj_values(rep, reg).collect()} == norm
    assert {tuple(r) for r in cleaning.parse_report_dates(rep).collect()} == {(raw, date(raw)) for raw in dates}
    assert cleaning.missing_columns(rep, reg).count() == 0

    def gate_row(keys, dataset, dup_check):
        n, nulls = sum(keys.values()), keys.get(None, 0)
        dup = n - len(keys)
        fail = "empty" if n == 0 else "null_keys" if nulls else "duplicate_keys" if dup_check and dup else None
        return (dataset, n, nulls, dup, fail is None, fail)

    from fundlake.operators.quality import gate

    got_gates = {tuple(gate(cleaning.raw_registry_cells(reg), "Cadastro Fundos", "CNPJ_FUNDO").first()),
                 tuple(gate(cleaning.raw_report_cells(rep), "Informe Diário", "CNPJ_FUNDO").first())}
    assert got_gates == {gate_row(reg_ids, "Cadastro Fundos", True), gate_row(ids, "Informe Diário", False)}

    classes = set()
    for name, rs in reg_recs.items():
        names = header(rs[0][1])
        for line_no, rec in rs[1:]:
            c, has_c = cell(rec, names, "CLASSE")
            t, has_t = cell(rec, names, "TP_FUNDO")
            if has_c and has_t:
                k = t if c is None or c in ("", "ND", PLACEHOLDER, "NONE", "nan") else c
            elif not has_c:
                k = t if has_t else PLACEHOLDER
            else:
                k = c
            classes.add((name, line_no, c, t, PLACEHOLDER if k is None else k))
    assert {tuple(r) for r in cleaning.resolve_fund_class(reg).collect()} == classes


def test_cross_file_winners_match_plain_python(spark, work):
    from fundlake.plans import pipelines

    d = os.path.join(DATA_ROOT, "sf0.01")
    rows, _ = tagged_daily(os.path.join(d, "report_lines.parquet"))
    first, latest = {}, {}
    for name, line_no, landed, c, day, vals in rows:
        k = (c, day)
        if k not in first or (name, line_no) < first[k][0]:
            first[k] = ((name, line_no), vals)
        if k not in latest or (landed, name) > latest[k][0]:
            latest[k] = ((landed, name), vals)
    rf = RawFiles(read_table(spark, d, "report_lines"))
    got = as_counter(pipelines.processed_daily(rf).collect())
    assert got == as_counter((c, day, *v) for (c, day), (_, v) in first.items())
    merged = pipelines.merge_report_corrections(spark, rf, f"{work}/merged.parquet").collect()
    assert as_counter(merged) == as_counter((c, day, *v, k[1]) for (c, day), (k, v) in latest.items())
