"""Feed-response jobs checked against a brute-force reading with Python's json."""

from __future__ import annotations

import json
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from immunolake import jobs
from immunolake.operators import feeds
from immunolake.schemas import FEED_FIELDS

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _classify(status, body):
    if status != 200:
        return "status", None, None
    if body is None or body.strip() == "":
        return "blank", None, None
    try:
        doc = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return "malformed", None, None
    if not isinstance(doc, dict):
        return "not_object", None, None
    if "value" in doc and doc["value"] is None:
        return "value_null", None, None
    if "value" in doc and not isinstance(doc["value"], list):
        return "value_not_array", None, None
    records = doc.get("value", [])
    return None, len(records), records


def _bodies(tables_dir):
    return pd.read_parquet(f"{tables_dir}/feed_bodies.parquet")


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_validate_matches_python_json(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r.fetch_id: (r.verdict, r.reason, r.n_records)
           for r in jobs.validate_feed_bodies(spark, tables_dir).collect()}
    for b in _bodies(tables_dir).itertuples():
        reason, n, _ = _classify(b.http_status, b.body)
        verdict = "invalid" if reason else ("empty" if n == 0 else "ok")
        assert got[b.fetch_id] == (verdict, reason, n), b.fetch_id


def test_validate_edge_bodies(spark):
    # Made-up responses covering every reason.
    rows = [
        (1, 200, '{"value": [{"Id": 1}]}', ("ok", None, 1)),
        (2, 200, "{}", ("empty", None, 0)),
        (3, 200, '{"value": []}', ("empty", None, 0)),
        (4, 200, '{"value": null}', ("invalid", "value_null", None)),
        (5, 200, "  \n ", ("invalid", "blank", None)),
        (6, 200, None, ("invalid", "blank", None)),
        (7, 200, "[]", ("invalid", "not_object", None)),
        (8, 200, '{"value": [{"Id": 1}', ("invalid", "malformed", None)),
        (9, 200, '{"value": "x"}', ("invalid", "value_not_array", None)),
        (10, 503, "<html>busy</html>", ("invalid", "status", None)),
        (11, 200, '{"value": {"a": 1}}', ("invalid", "value_not_array", None)),
        (12, 200, '"text"', ("invalid", "not_object", None)),
    ]
    df = spark.createDataFrame(
        [(i, 1, "X", None, None, s, b) for i, s, b, _ in rows],
        "fetch_id bigint, run_id bigint, indicator_code string, fetched_at timestamp_ntz, "
        "landed_at timestamp_ntz, http_status int, body string")
    got = {r.fetch_id: (r.verdict, r.reason, r.n_records)
           for r in feeds.validate_feed_bodies(df).collect()}
    for i, _, _, want in rows:
        assert got[i] == want, i


def test_parse_envelopes_keeps_text_as_written(spark, tables_dir):
    got = {(r.fetch_id, r.ordinal): r for r in jobs.parse_envelopes(spark, tables_dir).collect()}
    expected = 0
    for b in _bodies(tables_dir).itertuples():
        reason, n, records = _classify(b.http_status, b.body)
        if reason or not n:
            continue
        for i, rec in enumerate(records):
            expected += 1
            row = got[(b.fetch_id, i)]
            for f in FEED_FIELDS:
                v = rec.get(f)
                assert getattr(row, f) == (None if v is None else str(v)), (b.fetch_id, i, f)
            extra = {k: str(v) for k, v in rec.items() if k not in FEED_FIELDS}
            assert dict(row.extra) == extra
            assert row.indicator_code == b.indicator_code
    assert len(got) == expected


def test_quarantine_and_drift(spark, tables_dir):
    quarantined = set()
    drift = {}
    for b in _bodies(tables_dir).itertuples():
        reason, n, records = _classify(b.http_status, b.body)
        if reason or not n:
            continue
        raw = json.loads(b.body)
        for i, rec in enumerate(raw["value"]):
            for f in ["Id", "TimeDim", "NumericValue", "Low", "High"]:
                v = rec.get(f)
                if isinstance(v, str):
                    bad = not DECIMAL.match(v.strip())
                    key = (b.fetch_id, f)
                    t, nn = drift.get(key, (0, 0))
                    drift[key] = (t + 1, nn + int(bad))
                    if bad and f in ("Id", "TimeDim", "NumericValue"):
                        quarantined.add((b.fetch_id, i, f, b.indicator_code, v))
    got_q = {tuple(r) for r in jobs.quarantined_records(spark, tables_dir).collect()}
    assert got_q == quarantined
    got_d = {(r.fetch_id, r.field): (r.n_text, r.n_non_numeric)
             for r in jobs.record_type_drift(spark, tables_dir).collect()}
    assert got_d == drift


def test_run_reports(spark, tables_dir):
    runs = pd.read_parquet(f"{tables_dir}/fetch_runs.parquet")
    bodies = _bodies(tables_dir)
    verdicts = {}
    for b in bodies.itertuples():
        reason, n, _ = _classify(b.http_status, b.body)
        verdicts[b.fetch_id] = ("invalid" if reason else ("empty" if n == 0 else "ok"), n)
    counts = {(r.run_id, r.pos): (r.indicator_code, r.fetched, r.n_records)
              for r in jobs.ingest_counts(spark, tables_dir).collect()}
    resume = {(r.run_id, r.pos) for r in jobs.resume_stopped_runs(spark, tables_dir).collect()}
    for run in runs.itertuples():
        mine = bodies[bodies.run_id == run.run_id]
        for pos, code in enumerate(run.indicators):
            hits = mine[mine.indicator_code == code].sort_values("fetch_id")
            valid = [f for f in hits.fetch_id if verdicts[f][0] != "invalid"]
            n = verdicts[max(valid)][1] if valid else None
            assert counts[(run.run_id, pos)] == (code, len(hits) > 0, n)
            good = any(verdicts[f][0] != "invalid" for f in hits.fetch_id)
            if run.status in ("stopped", "failed"):
                assert ((run.run_id, pos) in resume) == (not good)
    assert len(counts) == sum(len(x) for x in runs.indicators)


def _token(v):
    if v is None:
        return "null"
    if isinstance(v, str):
        t = v.strip()
        return float(t) if DECIMAL.match(t) else "null"
    if isinstance(v, float) and v != v:
        return "nan"
    return float(v)


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_feed_diff_matches_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    raw = pq.read_table(f"{tables_dir}/raw_observations.parquet",
                        columns=["Id", "NumericValue", "indicator_code"]).to_pylist()
    best = {}
    for b in _bodies(tables_dir).itertuples():
        reason, n, records = _classify(b.http_status, b.body)
        if reason:
            continue
        key = (b.fetched_at, b.fetch_id)
        if b.indicator_code not in best or key > best[b.indicator_code][0]:
            best[b.indicator_code] = (key, b.fetch_id, json.loads(b.body).get("value", []))
    expected = {}
    for code, (_, fetch_id, records) in best.items():
        new = {}
        for rec in records:
            rid = rec.get("Id")
            text = str(rid).strip() if rid is not None else ""
            if not re.match(r"^[+-]?[0-9]+$", text):
                continue
            new.setdefault(int(text), set()).add(_token(rec.get("NumericValue")))
        old = {}
        for r in raw:
            if r["indicator_code"] == code:
                old.setdefault(int(r["Id"]), set()).add(_token(r["NumericValue"]))
        shared = set(new) & set(old)
        changed = sum(1 for i in shared if new[i] != old[i])
        expected[code] = (fetch_id, len(set(new) - set(old)), len(set(old) - set(new)), changed,
                          len(shared) - changed)
    got = {r.indicator_code: (r.fetch_id, r.n_added, r.n_removed, r.n_changed, r.n_unchanged)
           for r in jobs.feed_diff(spark, tables_dir).collect()}
    assert got == expected


def test_late_landings_brute_force(spark):
    import datetime as dt
    import random
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 10, 1)
    rows = []
    landed = t0
    for fid in range(1, 80):
        # Made-up landing log: landing order is fetch_id; a few land days late.
        landed = landed + dt.timedelta(minutes=rnd.randint(1, 90))
        late = rnd.random() < 0.1
        fetched = landed - dt.timedelta(days=rnd.randint(1, 3) if late else 0,
                                        seconds=rnd.randint(1, 50))
        rows.append((fid, 1, "A", fetched, landed, 200, "{}"))
    df = spark.createDataFrame(rows, "fetch_id bigint, run_id bigint, indicator_code string, "
                                     "fetched_at timestamp_ntz, landed_at timestamp_ntz, "
                                     "http_status int, body string")
    expected = {}
    for fid, _, _, fetched, landed_at, _, _ in rows:
        n = sum(1 for f2, _, _, fe2, _, _, _ in rows if f2 < fid and fe2 > fetched)
        if n:
            expected[fid] = (n, (landed_at - fetched).total_seconds())
    got = {r.fetch_id: (r.n_overtaken, r.delay_seconds) for r in feeds.late_landings(df).collect()}
    assert got == expected and expected


def test_times_do_not_depend_on_session_zone(spark):
    from immunolake.operators.profiling import record_instant
    from pyspark.sql import functions as F
    import datetime as dt
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2025-09-18T11:52:00.5+02:00",), ("2026-04-05T01:19:25",)],
                                   "d string")
        got = [r[0] for r in df.select(record_instant(F.col("d"))).collect()]
        assert got == [dt.datetime(2025, 9, 18, 9, 52, 0, 500000),
                       dt.datetime(2026, 4, 5, 1, 19, 25)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_merge_feed_records_against_python(spark, tables_dir):
    raw = pq.read_table(f"{tables_dir}/raw_observations.parquet",
                        columns=["Id"]).to_pylist()
    runs = pd.read_parquet(f"{tables_dir}/fetch_runs.parquet")
    latest = {}
    for b in _bodies(tables_dir).itertuples():
        reason, n, records = _classify(b.http_status, b.body)
        if reason or not n:
            continue
        for i, rec in enumerate(json.loads(b.body)["value"]):
            rid = rec.get("Id")
            text = str(rid).strip() if rid is not None else ""
            if not re.match(r"^[+-]?[0-9]+$", text):
                continue
            key = (b.fetched_at, b.fetch_id, i)
            if int(text) not in latest or key > latest[int(text)][0]:
                latest[int(text)] = (key, b.indicator_code, b.fetched_at, rec)
    got = {r.Id: r for r in jobs.merge_feed_records(spark, tables_dir).collect()}
    assert set(got) == {r["Id"] for r in raw} | set(latest)
    for rid, row in got.items():
        if rid in latest:
            _, code, fetched_at, rec = latest[rid]
            assert row.record_source == "feed"
            assert row.indicator_code == code and row.ingestion_timestamp == fetched_at
            v = rec.get("NumericValue")
            want = float(v.strip()) if isinstance(v, str) and DECIMAL.match(v.strip()) else (
                None if v is None or isinstance(v, str) else float(v))
            assert row.NumericValue == want or (want is None and row.NumericValue is None)
        else:
            assert row.record_source == "bronze"
    assert len(runs) > 0


def test_run_report_and_extra_keys_against_python(spark, tables_dir):
    runs = pd.read_parquet(f"{tables_dir}/fetch_runs.parquet")
    bodies = _bodies(tables_dir)
    verdict = {}
    for b in bodies.itertuples():
        reason, n, _ = _classify(b.http_status, b.body)
        verdict[b.fetch_id] = ("invalid" if reason else ("empty" if n == 0 else "ok"), n)
    got = {r.run_id: r for r in jobs.ingest_run_report(spark, tables_dir).collect()}
    for run in runs.itertuples():
        mine = bodies[bodies.run_id == run.run_id]
        vs = [verdict[f] for f in mine.fetch_id]
        r = got[run.run_id]
        assert (r.n_requested, r.n_fetched) == (len(run.indicators), len(mine))
        assert (r.n_ok, r.n_empty, r.n_invalid) == tuple(
            sum(1 for v, _ in vs if v == k) for k in ("ok", "empty", "invalid"))
        assert r.n_records == sum(n for v, n in vs if v == "ok")
        good = {c for c, f in zip(mine.indicator_code, mine.fetch_id) if verdict[f][0] != "invalid"}
        assert r.applicable == all(c in good for c in run.indicators)
        if pd.isna(run.finished_at):
            assert r.duration_seconds is None
        else:
            assert r.duration_seconds == pytest.approx(
                (run.finished_at - run.started_at).total_seconds())
    extra = {}
    for b in bodies.itertuples():
        reason, n, records = _classify(b.http_status, b.body)
        if reason or not n:
            continue
        for rec in records:
            for k in rec:
                if k not in FEED_FIELDS:
                    e = extra.setdefault((b.indicator_code, k), [0, set(), None])
                    e[0] += 1
                    e[1].add(b.fetch_id)
                    e[2] = b.fetched_at if e[2] is None else min(e[2], b.fetched_at)
    got_e = {(r.indicator_code, r.field): (r.n_records, r.n_bodies, r.first_fetched)
             for r in jobs.extra_keys_profile(spark, tables_dir).collect()}
    assert got_e == {k: (v[0], len(v[1]), v[2].to_pydatetime()) for k, v in extra.items()}


def test_parse_envelopes_keeps_large_and_small_numbers_as_written(spark):
    # Made-up response whose numbers need exponent handling.
    values = [12345678.5, 1e7, 5e-4, 1.5e-05, 93.0, 1e20]
    text = json.dumps({"value": [{"Id": i, "NumericValue": v, "Value": "1.5E7"}
                                 for i, v in enumerate(values)]})
    bodies = spark.createDataFrame(
        [(1, 1, "X", None, None, 200, text)],
        "fetch_id bigint, run_id bigint, indicator_code string, fetched_at timestamp_ntz, "
        "landed_at timestamp_ntz, http_status int, body string")
    runs = spark.createDataFrame([(1, None, None, "succeeded", ["X"])],
                                 "run_id bigint, started_at timestamp_ntz, "
                                 "finished_at timestamp_ntz, status string, "
                                 "indicators array<string>")
    got = {r.ordinal: (r.NumericValue, r.Value) for r in feeds.parse_envelopes(bodies, runs).collect()}
    assert got == {i: (repr(v), "1.5E7") for i, v in enumerate(values)}
