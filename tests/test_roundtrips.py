"""Queries without a SQL statement, checked against brute force or exact round trips."""

import base64
import collections
import json

import pytest
from pyspark.sql import functions as F

import bagcompare as B
import brute
from voxflow import schemas
from voxflow.plans import reports, results, routing
from voxflow.sources import tables


def bag(rows):
    return collections.Counter(rows)


def _parsed_rows(spark, folder):
    out = []
    for r in tables.parsed_messages(spark, folder).collect():
        if r["topic"] not in schemas.RESULT_TOPICS or r["value"] is None:
            continue
        try:
            text = bytes(r["value"]).decode("utf-8")
            obj = brute.parse_nan_json(text)
        except Exception:
            continue
        if not isinstance(obj, dict) or not text.rstrip().endswith("}"):
            continue
        if any(k not in schemas.PARSED_FIELDS for k in obj):
            continue
        if any(obj.get(k) is not None and not isinstance(obj.get(k), str) for k in ("id", "textCommand", "language")):
            continue
        p = obj.get("probability")
        if p is not None and (isinstance(p, (bool, str, list, dict))):
            continue
        out.append((r, obj))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_format_result_lines(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    want = set()
    for r, o in _parsed_rows(spark, folder):
        p = o.get("probability")
        line = (f"Topic: {r['topic']}\nResult: ParsedVoiceCommand(id={o.get('id') if o.get('id') is not None else 'null'}, "
                f"textCommand={o.get('textCommand') if o.get('textCommand') is not None else 'null'}, "
                f"probability={brute.java_double(None if p is None else float(p))}, "
                f"language={o.get('language') if o.get('language') is not None else 'null'})\n")
        want.add((r["topic"], r["partition"], r["offset"], line))
    got = {tuple(x) for x in results.format_result_lines(spark, folder).collect()}
    assert got == want


def test_encode_parsed_results_round_trip(spark, small):
    enc = {(r["topic"], r["partition"], r["offset"]): r for r in results.encode_parsed_results(spark, small).collect()}
    src = {(r["topic"], r["partition"], r["offset"]): r for r in results.read_result_topics(spark, small).collect()}
    assert enc.keys() == src.keys()
    for k, row in enc.items():
        obj = brute.parse_nan_json(row["value"])
        assert list(obj) == list(schemas.PARSED_FIELDS)
        s = src[k]
        for f in ("id", "textCommand", "language"):
            assert obj[f] == s[f]
        p, q = obj["probability"], s["probability"]
        assert (p is None and q is None) or (p != p and q != q) or p == q
        assert row["key"] == s["key"]


def _scan_brute(spark, folder):
    accepted, rejected = collections.Counter(), {}
    order = ["malformed", "unknown_field", "bad_type", "bad_base64"]
    for f in tables.command_files(spark, folder).collect():
        text = f["content"]
        if text.startswith("﻿"):
            text = text[1:]
        text = text.strip(" \t\r\n")
        name = f["path"].rsplit("/", 1)[-1]
        elems, reasons = [], []
        if text == "":
            elems = []
        elif name.endswith(".json"):
            try:
                doc = json.loads(text)
                elems = doc if isinstance(doc, list) else None
            except Exception:
                elems = None
        elif name.endswith(".jsonl"):
            elems = []
            for line in text.splitlines():
                if not line.strip():
                    continue
                try:
                    elems.append(json.loads(line))
                except Exception:
                    elems.append(None)
        if elems is None:
            rejected[f["path"]] = "malformed"
            continue
        for e in elems:
            if not isinstance(e, dict):
                reasons.append("malformed")
            elif any(k not in schemas.COMMAND_FIELDS for k in e):
                reasons.append("unknown_field")
            elif any(v is not None and not isinstance(v, str) for v in e.values()):
                reasons.append("bad_type")
            elif not brute.command_element_ok(e, require_audio=False):
                reasons.append("bad_base64")
        if reasons:
            rejected[f["path"]] = min(reasons, key=order.index)
            continue
        for i, e in enumerate(elems):
            accepted[(f["path"], i) + brute.command_row(e)] += 1
    return accepted, rejected


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_unbatch_array_messages(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    want = collections.Counter()
    for r in tables.voice_messages(spark, folder).collect():
        if r["value"] is None:
            continue
        try:
            text = bytes(r["value"]).decode("utf-8")
            doc = json.loads(text)
        except Exception:
            continue
        elems = [doc] if isinstance(doc, dict) else doc if isinstance(doc, list) else []
        key = None if r["key"] is None else bytes(r["key"]).decode()
        for i, e in enumerate(elems):
            if brute.command_element_ok(e, require_audio=False):
                want[(r["partition"], r["offset"], i, key) + brute.command_row(e)] += 1
    got = bag(tuple(bytes(x) if isinstance(x, (bytearray, memoryview)) else x for x in r)
              for r in routing.unbatch_array_messages(spark, folder).collect())
    assert got == want


def test_latest_result_per_command(spark, small):
    from voxflow.streaming import jobs
    best = {}
    for r in results.read_result_topics(spark, small).collect():
        if r["id"] is None:
            continue
        k = (r["timestamp"], r["topic"], r["partition"], r["offset"])
        if r["id"] not in best or k > best[r["id"]][0]:
            best[r["id"]] = (k, r)
    got = {r["id"]: r for r in jobs.latest_result_per_command(spark, small).collect()}
    assert got.keys() == best.keys()
    for i, (_, r) in best.items():
        assert (got[i]["topic"], got[i]["partition"], got[i]["offset"]) == (r["topic"], r["partition"], r["offset"])


def test_latest_upsert_is_order_independent(spark, small, tmp_path):
    from voxflow.streaming.jobs import compact_latest, read_latest, upsert_latest
    rows = results.read_result_topics(spark, small)
    a, b = rows.randomSplit([0.5, 0.5], seed=7)
    upsert_latest(spark, str(tmp_path / "t1"), b, 0)
    upsert_latest(spark, str(tmp_path / "t1"), a, 1)
    upsert_latest(spark, str(tmp_path / "t2"), rows, 0)
    one = sorted(tuple(r) for r in read_latest(spark, str(tmp_path / "t1")).collect())
    two = sorted(tuple(r) for r in read_latest(spark, str(tmp_path / "t2")).collect())
    assert one == two
    compact_latest(spark, str(tmp_path / "t1"))
    upsert_latest(spark, str(tmp_path / "t1"), a, 2)
    assert sorted(tuple(r) for r in read_latest(spark, str(tmp_path / "t1")).collect()) == two


def test_latest_stream_in_several_batches(spark, small, tmp_path):
    from voxflow.streaming import jobs
    landing = str(tmp_path / "landing")
    (tables.parsed_messages(spark, small)
     .repartitionByRange(4, F.col("offset").desc()).write.parquet(landing))
    got = sorted(tuple(r) for r in jobs.latest_result_table(spark, landing, str(tmp_path / "run"), "*.parquet", 1).collect())
    want = sorted(tuple(r) for r in results.latest_per_id(results.read_result_topics(spark, small)).collect())
    assert got == want


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = f"{data_root}/odd"
    exact = {}
    for r in tables.voice_messages(spark, folder).collect():
        if r["key"] is not None:
            exact.setdefault(r["timestamp"].date(), set()).add(bytes(r["key"]))
    got = {r["day"]: r["devices"] for r in reports.approx_distinct_devices_daily(spark, folder).collect()}
    for day, keys in exact.items():
        assert abs(got[day] - len(keys)) <= 0.05 * len(keys)


def test_payload_quantiles_ranks(spark, data_root):
    folder = f"{data_root}/odd"
    sizes = collections.defaultdict(list)
    for r in routing.decode_voice_messages(spark, folder).collect():
        if r["error"] is None:
            sizes[r["audioCodec"]].append(len(r["audio"]))
    for row in reports.payload_size_quantiles(spark, folder).collect():
        xs = sorted(sizes[row["audioCodec"]])
        n = len(xs)
        assert row["records"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert v in xs
            lo, hi = xs.index(v), n - 1 - xs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_sample_size_bound(spark, data_root):
    folder = f"{data_root}/odd"
    n = routing.unrecognized_commands(spark, folder).count()
    k = reports.sample_unrecognized_for_review(spark, folder).count()
    assert abs(k - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5


def test_outcomes_partition_input(spark, data_root):
    folder = f"{data_root}/odd"
    counts = {r["outcome"]: r["records"] for r in routing.routing_outcome_counts(spark, folder).collect()}
    assert set(counts) == set(schemas.OUTCOMES)
    assert sum(counts.values()) == tables.voice_messages(spark, folder).count()


def test_streaming_equals_batch(spark, small):
    from voxflow.streaming import jobs
    batch = bag(tuple(r) for r in routing.route_voice_commands(spark, small).collect())
    stream = bag(tuple(r) for r in jobs.route_voice_commands_stream(spark, small).collect())
    assert stream == batch


def test_stream_source_equals_table(spark, small):
    from voxflow.streaming import jobs
    want = bag(tuple(r) for r in tables.voice_messages(spark, small).collect())
    got = bag(tuple(r) for r in jobs.stream_voice_source(spark, small).collect())
    assert got == want


def test_routed_sink_destinations(spark, small):
    got = routing.routed_sink(spark, small).collect()
    want = [tuple(r) for r in routing.route_voice_commands_frame(spark, small).collect()]
    back = collections.Counter()
    for r in got:
        o = json.loads(r["value"], parse_constant=lambda c: float("nan"))
        assert list(o) == list(schemas.PARSED_FIELDS)
        back[(r["topic"], r["key"], o["id"], o["textCommand"], o["probability"], o["language"])] += 1
    assert back == bag((t, k, i, x, p, lang) for t, k, _, _, i, x, p, lang in want)


def test_resume_after_stop(spark, small, tmp_path):
    from voxflow.streaming import jobs
    landing = str(tmp_path / "landing")
    tables.voice_messages(spark, small).repartitionByRange(6, "partition", "offset").write.parquet(landing)
    read = []
    got = bag(tuple(r) for r in jobs.resume_routing(spark, landing, str(tmp_path / "run"), "*.parquet", 1,
                                                    input_rows=read).collect())
    want = bag(tuple(r) for r in routing.route_voice_commands_frame(spark, small).collect())
    assert got == want
    # Two runs, several batches, and every input row read exactly once across them.
    assert len(read) >= 2 and sum(read) == tables.voice_messages(spark, small).count()


def test_streaming_dedupe_is_order_independent(spark, small, tmp_path):
    from voxflow.plans import reports
    from voxflow.streaming import jobs
    landing = str(tmp_path / "landing")
    # Newest offsets first, so retries arrive before the records they copy.
    (tables.voice_messages(spark, small)
     .repartitionByRange(5, F.col("offset").desc()).write.parquet(landing))
    run = str(tmp_path / "run")
    jobs.run_to_end(jobs.start_dedupe(jobs.folder_messages(spark, landing, "*.parquet", 1), run))
    got = bag(tuple(r) for r in jobs.deduped_table(spark, run).collect())
    want = bag(tuple(r) for r in reports.dedupe_retried_messages(spark, small).collect())
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_result_topics_split_into_valid_and_quarantined(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    keys = lambda df: bag((r["topic"], r["partition"], r["offset"]) for r in df.collect())
    total = keys(tables.parsed_messages(spark, folder).filter(F.col("topic").isin(*schemas.RESULT_TOPICS)))
    valid = keys(results.read_result_topics(spark, folder))
    bad = keys(results.quarantine_result_topics(spark, folder))
    assert valid + bad == total
    assert not (set(valid) & set(bad)) or all(total[k] > 1 for k in set(valid) & set(bad))


def test_dedupe_stream_registered_job(spark, small):
    from voxflow.plans import reports
    from voxflow.streaming import jobs
    got = bag(tuple(r) for r in jobs.dedupe_retried_messages_stream(spark, small).collect())
    want = bag(tuple(r) for r in reports.dedupe_retried_messages(spark, small).collect())
    assert got == want


def test_clip_folder_watcher(spark, tmp_path):
    from voxflow.streaming import jobs
    folder = tmp_path / "clips"
    # Made-up clip files: two taken, one with the wrong case, one hidden.
    for rel, body in [("lang=en-US/day=1/a.flac", b"fLaC95hi there"), ("lang=es-AR/day=1/b.flac", b"fLaC10x" * 3),
                      ("unsorted/c.FLAC", b"fLaC99no"), ("lang=en-US/day=1/._d.flac", b"junk")]:
        (folder / rel).parent.mkdir(parents=True, exist_ok=True)
        (folder / rel).write_bytes(body)
    got = jobs.ingest_stream(spark, str(folder), str(tmp_path / "run"), files_per_batch=1, stop_after=1, source="files")
    rows = {r["path"].rsplit("/", 1)[-1]: r for r in got.collect()}
    assert set(rows) == {"a.flac", "b.flac"}
    assert rows["a.flac"]["language"] == "en-US" and bytes(rows["b.flac"]["audio"]) == b"fLaC10x" * 3


def test_translation_review_sample(spark, data_root):
    folder = f"{data_root}/odd"
    n = routing.translate_selected(spark, folder).count()
    rows = reports.translation_review_sample(spark, folder).collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5
    for r in rows:
        assert r["translated_text"] == f"[{r['source_language']}] {r['source_text']}"


def test_streaming_quarantine_equals_batch(spark, data_root, tmp_path):
    from voxflow.plans.routing import read_quarantine
    from voxflow.streaming import jobs
    folder = f"{data_root}/odd"
    landing = str(tmp_path / "landing")
    tables.voice_messages(spark, folder).repartitionByRange(4, "partition", "offset") \
        .write.parquet(landing)
    out = str(tmp_path / "out")
    jobs.run_to_end(jobs.start_routing(jobs.folder_messages(spark, landing, "*.parquet", 1), out, str(tmp_path / "ck")))
    got = bag(tuple(r) for r in read_quarantine(spark, out).collect())
    want = bag(tuple(r) for r in routing.quarantine_voice_messages(spark, folder).collect())
    assert got == want and sum(got.values()) > 0


def test_consumer_quarantines_once_across_restart(spark, data_root, tmp_path):
    from voxflow.streaming import jobs
    folder = f"{data_root}/odd"
    landing = str(tmp_path / "landing")
    tables.parsed_messages(spark, folder).repartitionByRange(5, "topic", "partition", "offset") \
        .write.parquet(landing)
    run = str(tmp_path / "run")
    valid = jobs.follow_results(spark, landing, run, "*.parquet", files_per_batch=1, stop_after=1)
    assert bag(B.rows_of_spark(valid)) == bag(B.rows_of_spark(results.read_result_topics(spark, folder)))
    bad = spark.read.parquet(f"{run}/out").filter(F.col("destination") == "quarantine")
    got = bag((r["topic"], r["partition"], r["offset"], r["reason"]) for r in bad.collect())
    want = bag((r["topic"], r["partition"], r["offset"], r["reason"])
               for r in results.quarantine_result_topics(spark, folder).collect())
    assert got == want and sum(got.values()) > 0


def test_streaming_dedupe_with_watermark(spark, small, tmp_path):
    from voxflow.plans import reports
    from voxflow.streaming import jobs
    landing = str(tmp_path / "landing")
    tables.voice_messages(spark, small).repartitionByRange(3, "offset").write.parquet(landing)
    run = str(tmp_path / "run")
    q = jobs.start_dedupe(jobs.folder_messages(spark, landing, "*.parquet", 1), run, watermark="400 days")
    jobs.run_to_end(q)
    got = bag(tuple(r) for r in jobs.deduped_table(spark, run).collect())
    assert got == bag(tuple(r) for r in reports.dedupe_retried_messages(spark, small).collect())


def test_folder_read_lists_only_clips(spark, tmp_path):
    from voxflow.sources import files
    (tmp_path / "a.flac").write_bytes(b"fLaC95hello there")   # made-up clip
    (tmp_path / "b.wav").write_bytes(b"RIFF....")
    (tmp_path / "c.flac.part").write_bytes(b"fLaC")
    names = sorted(r["path"].rsplit("/", 1)[-1] for r in files.read_audio_folder(spark, str(tmp_path)).collect())
    assert names == ["a.flac"]
