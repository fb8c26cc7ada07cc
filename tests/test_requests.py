"""Parameter sets and the request runner against a plain-Python brute force.

The brute force reads the tables with DuckDB and applies the rules line by
line; the patterns in the parameter sets use syntax that Python's ``re``
reads the same way as Java's regex engine.
"""

from __future__ import annotations

import re

import pytest

from loglens.plans import configs as C
from loglens.plans import requests as RQ
from tests.conftest import duck, tables_dir

DEF = dict(pattern="([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}", interval=1, start="00:00:00.000", end="23:59:59.666", red=1)
TIME = re.compile(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}")


def tms(s):
    if s is None or not TIME.fullmatch(s):
        return None
    return ((int(s[0:2]) * 60 + int(s[3:5])) * 60 + int(s[6:8])) * 1000 + int(s[9:12])


def as_int(v, d):
    if v is None or not re.fullmatch(r"\s*-?[0-9]+\s*", v):
        return d
    return int(v.strip())


def compiles(p):
    try:
        re.compile(p)
        return True
    except re.error:
        return False


def brute_configs(con):
    out = {}
    for cid, _name, pat, itv, st, en, _m, red, _loc in con.execute("SELECT * FROM analysis_configs").fetchall():
        pat = DEF["pattern"] if pat is None else pat
        st = DEF["start"] if st is None else st
        en = DEF["end"] if en is None else en
        i, r = as_int(itv, DEF["interval"]), as_int(red, DEF["red"])
        s_ms, e_ms = tms(st), tms(en)
        valid = compiles(pat) and i >= 1 and r >= 1 and s_ms is not None and e_ms is not None
        out[cid] = (cid, pat, i, s_ms, e_ms, r, valid)
    return out


def test_resolve_configs(spark):
    d = tables_dir("sf0.01")
    want = sorted(brute_configs(duck(d)).values())
    got = sorted(tuple(r) for r in C.resolve_analysis_configs(spark, d).collect())
    assert got == want


def parse(line):
    toks = line.rstrip(" ").split(" ")
    return toks, tms(toks[0]), (toks[2] if len(toks) >= 3 else None), toks[-1]


def fmt(ms):
    h, m, s, f = ms // 3600000, ms // 60000 % 60, ms // 1000 % 60, ms % 1000
    if ms % 60000 == 0:
        return f"{h:02d}:{m:02d}"
    if f == 0:
        return f"{h:02d}:{m:02d}:{s:02d}"
    return f"{h:02d}:{m:02d}:{s:02d}.{f:03d}"


def shifted(t, s, w):
    d = t - s
    b = int(d / w) if d >= 0 else -int(-d / w)
    return (s + (0 if b == 0 else b - 1) * w) % 86400000


def brute_runs(con):
    cfg = brute_configs(con)
    files = con.execute("SELECT file_id, path FROM log_files").fetchall()
    lines = {}
    for lid, fid, line in con.execute("SELECT DISTINCT ON (line_id) line_id, file_id, line FROM log_lines").fetchall():
        lines.setdefault(fid, []).append((lid, line))
    reqs = con.execute(
        "SELECT request_id, config_id, mode, input_path, output_path FROM job_requests ORDER BY requested_at, request_id"
    ).fetchall()
    ran_out, status, reports = set(), {}, {}
    for rid, cid, mode, inp, outp in reqs:
        c = cfg.get(cid) if cid is not None else None
        if c is None:
            c = (None, DEF["pattern"], 1, 0, tms(DEF["end"]), 1, True)
        if inp.endswith("/*"):
            pre = inp[:-1]
            fids = [f for f, p in files if p.startswith(pre) and "/" not in p[len(pre):]]
        else:
            fids = [f for f, p in files if p == inp]
        if mode not in ("1", "2", "3", "4"):
            status[rid] = ("unknown_mode", None, None)
        elif not c[6]:
            status[rid] = ("bad_config", None, None)
        elif outp in ran_out:
            status[rid] = ("output_exists", None, None)
        elif not fids:
            status[rid] = ("no_input", None, None)
        else:
            ran_out.add(outp)
            ls = [x for f in fids for x in lines.get(f, [])]
            status[rid] = ("ran", len(fids), len(ls))
            reports.update({(rid, k): v for k, v in brute_report(int(mode), c, ls).items()})
    return status, reports


def brute_report(mode, c, ls):
    _, pat, itv, s, e, _, _ = c
    rx = re.compile(pat)
    out = {}
    for _lid, line in ls:
        toks, t, lvl, pay = parse(line)
        hit = rx.search(pay) is not None
        if mode == 1 and t is not None and lvl is not None:
            out[lvl] = out.get(lvl, 0) + (1 if (s < t < e and hit) else 0)
        elif mode == 2 and lvl == "ERROR" and t is not None and hit:
            w = itv * 60000
            b = shifted(t, s, w)
            k = f"{fmt(b)} - {fmt((b + w) % 86400000)}"
            out[k] = out.get(k, 0) + 1
        elif mode == 3:
            for tok in toks:
                if tok in ("WARN", "DEBUG", "INFO", "ERROR"):
                    out[tok] = out.get(tok, 0) + 1
        elif mode == 4 and lvl is not None and hit:
            out[lvl] = max(out.get(lvl, 0), len(pay))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_runs_and_reports(spark, folder):
    d = tables_dir(folder)
    status, reports = brute_runs(duck(d))
    got = {r["request_id"]: (r["status"], r["files"], r["lines_in"]) for r in RQ.requested_job_runs(spark, d).collect()}
    assert got == status
    rows = {(r["request_id"], r["key"]): r["value"] for r in RQ.request_reports(spark, d).collect()}
    assert rows == reports


def test_restart_matches_one_run_and_never_reruns(spark, tmp_path):
    d = tables_dir("sf0.01")
    root = str(tmp_path / "runner")
    first = {r["request_id"]: r["status"] for r in RQ.run_requests(spark, d, root, stop_after_batches=2).collect()}
    assert "pending" in first.values()
    final = sorted(tuple(r) for r in RQ.run_requests(spark, d, root).collect())
    again = sorted(tuple(r) for r in RQ.run_requests(spark, d, root).collect())
    want = sorted(tuple(r) for r in RQ.requested_job_runs(spark, d).collect())
    assert final == want == again
    m = spark.read.parquet(f"{root}/manifest")
    assert m.count() == m.select("request_id").distinct().count() == sum(1 for r in want if r[1] == "ran")


def test_a_stopped_run_only_works_out_its_own_batches(spark, tmp_path, monkeypatch):
    d, root, work = tables_dir("sf0.01"), str(tmp_path / "runner"), []
    rows = RQ.request_report_rows
    monkeypatch.setattr(RQ, "request_report_rows", lambda s, *a: work.append({r["request_id"] for r in s.collect()}) or rows(s, *a))
    RQ.run_requests(spark, d, root, stop_after_batches=1)
    RQ.run_requests(spark, d, root)
    RQ.run_requests(spark, d, root)  # nothing is left to do
    assert len(work) == 2 and work[0] and work[1] and not work[0] & work[1]


def test_lines_are_added_up_before_they_leave_a_task(spark):
    requests, configs, files, lines = RQ._tables(spark, tables_dir("sf0.01"))
    statuses = RQ.request_statuses(requests, configs, files, lines)
    plan = RQ.request_report_rows(statuses, files, lines)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max(len" in plan and not re.search(r"keys=\[[^]]*uid#", plan)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_config_sweep_matches_brute_force(spark, folder):
    d = tables_dir(folder)
    con = duck(d)
    cfg = [c for c in brute_configs(con).values() if c[6]]
    lines = [parse(l) for (l,) in con.execute("SELECT DISTINCT ON (line_id) line FROM log_lines").fetchall()]
    timed = [(t, lvl, pay) for _toks, t, lvl, pay in lines if t is not None and lvl is not None]
    want = {}
    for cid, pat, _i, s, e, _r, _v in cfg:
        rx = re.compile(pat)
        for t, lvl, pay in timed:
            want[(cid, lvl)] = want.get((cid, lvl), 0) + (1 if s < t < e and rx.search(pay) else 0)
    got = {(r["config_id"], r["level"]): r["n"] for r in C.config_sweep_level_distribution(spark, d).collect()}
    assert got == want


def test_every_ran_request_has_a_folder_that_is_never_written_twice(spark, tmp_path):
    from pyspark.errors import AnalysisException

    d, out = tables_dir("sf0.01"), str(tmp_path / "runs")
    rows = RQ.request_reports(spark, d, out).collect()
    folders = {p.name for p in (tmp_path / "runs" / "reports").glob("request_id=*")}
    ran = {r["request_id"] for r in spark.read.parquet(f"{out}/reports/_folders").collect()}
    assert folders == {f"request_id={i}" for i in ran} and ran > {r["request_id"] for r in rows}
    written = spark.read.csv(f"{out}/reports/request_id=*")
    assert written.count() == len(rows)
    with pytest.raises(AnalysisException):
        RQ.requested_job_runs(spark, d, out)
    assert spark.read.csv(f"{out}/reports/request_id=*").count() == len(rows)


def test_a_report_folder_has_as_many_files_as_asked_for(spark, tmp_path):
    out = str(tmp_path / "runs")
    spark.createDataFrame(
        [(1, "ran", "3", 3), (2, "ran", "1", 5), (3, "no_input", "1", 2)],
        "request_id long, status string, mode string, num_reducers int",
    ).createOrReplaceTempView("settled")
    rows = [(1, "mode3", k, 1) for k in ("INFO", "WARN", "DEBUG", "ERROR")]
    rows = spark.createDataFrame(rows, "request_id long, report string, key string, value long")
    RQ.write_request_reports(spark.table("settled"), rows, out)
    files = {p.name: len(list(p.glob("part-*"))) for p in (tmp_path / "runs").glob("request_id=*")}
    assert files == {"request_id=1": 3, "request_id=2": 5}
    assert spark.read.csv(f"{out}/request_id=*").count() == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_written_folders_are_complete(spark, tmp_path, folder):
    d, out = tables_dir(folder), tmp_path / "runs"
    got = {r["request_id"]: (r["report_files"], r["report_rows"]) for r in RQ.request_report_files(spark, d, str(out)).collect()}
    rows = {r["request_id"]: r["count"] for r in RQ.request_reports(spark, d).groupBy("request_id").count().collect()}
    numbers = {k: c[5] for k, c in brute_configs(duck(d)).items()}
    asked = {r["request_id"]: numbers.get(r["config_id"], 1) for r in spark.read.parquet(f"{d}/job_requests.parquet").collect()}
    ran = {r["request_id"] for r in RQ.requested_job_runs(spark, d).where("status = 'ran'").collect()}
    assert got == {i: (asked[i], rows.get(i, 0)) for i in ran}
    assert all((out / "reports" / f"request_id={i}" / "_SUCCESS").exists() for i in ran)
