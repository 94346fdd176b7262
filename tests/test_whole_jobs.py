"""Jobs that span several tables or runs, against plain restatements of their rules."""

import base64
import collections
import json
import re

import pytest

from helpers import command_value, messages
from voxflow import schemas
from voxflow.operators import services
from voxflow.plans import clips, erasure, recovery, results, routing
from voxflow.sources import tables
from voxflow.streaming import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def bag(df, *columns):
    return collections.Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def stub_route(id_, audio, language):
    """Topic and result of a valid command with the stand-in services, or None."""
    if audio is None or len(audio) <= 10 or not re.fullmatch(rb"[0-9]{2}", audio[4:6]):
        return None
    p, text = int(audio[4:6]) / 100, audio[6:].decode("utf-8", "replace")
    if p <= 0.85:
        return schemas.UNRECOGNIZED_TOPIC, id_, text, p, language
    if language is None:
        return None
    if language.startswith("en"):
        return schemas.RECOGNIZED_TOPIC, id_, text, p, language
    return schemas.RECOGNIZED_TOPIC, id_, f"[{language}] {text}", p, "en-US"


def repair(element):
    """The fields of a repaired command, or None."""
    fields = [element.get(n) for n in ("id", "audioCodec", "language")]
    audio = element.get("audio")
    if any(f is not None and not isinstance(f, str) for f in fields):
        return None
    if isinstance(audio, list) and all(type(n) is int and -128 <= n <= 255 for n in audio):
        return fields[0], bytes(n % 256 for n in audio), fields[2]
    if not isinstance(audio, str) or not re.fullmatch("[A-Za-z0-9+/]*={0,2}", audio) or len(audio) % 4:
        return None
    return fields[0], base64.b64decode(audio), fields[2]


def redriven(rows):
    want = collections.Counter()
    for r in rows:
        try:
            value = json.loads(bytes(r.value or b"").decode("utf-8"))
        except ValueError:
            continue
        for i, element in enumerate([value] if isinstance(value, dict) else value if isinstance(value, list) else []):
            command = repair(element) if isinstance(element, dict) else None
            found = stub_route(*command) if command else None
            if found:
                want[(found[0], r.key, r.partition, r.offset, i, *found[1:])] += 1
    return want


def test_repaired_messages_are_routed(spark, folder):
    got = bag(recovery.redrive_quarantined_messages(spark, folder))
    assert got == redriven(routing.quarantine_voice_messages(spark, folder).collect()) and got


def test_erasing_a_device(spark, folder, tmp_path):
    device = "dev-5e1f0c9a7b32d804"
    counts = {r.source: (r.records, r.erased) for r in erasure.erase_device(spark, folder, str(tmp_path / "once"), device).collect()}
    voice = routing.decode_messages(tables.voice_messages(spark, folder)).collect()
    parsed = results.decode_result_messages(tables.parsed_messages(spark, folder)).collect()
    ids = {r.id for r in voice + parsed if r.key == device and r.error is None and r.id is not None}

    def gone(rows):
        return sum(r.key == device or r.key in ids or r.error is None and r.id in ids for r in rows)
    known, calls = tables.transcripts(spark, folder).collect(), tables.transcription_calls(spark, folder).collect()
    assert counts == {"voice_messages": (len(voice), gone(voice)), "parsed_messages": (len(parsed), gone(parsed)),
                      "transcripts": (len(known), sum(r.id in ids for r in known)),
                      "transcription_calls": (len(calls), sum(r.commandId in ids for r in calls))}
    again = erasure.erase_device(spark, str(tmp_path / "once"), str(tmp_path / "twice"), device)
    assert {r.erased for r in again.collect()} == {0}
    kept = tables.voice_messages(spark, str(tmp_path / "once"))
    assert not bag(kept) - bag(tables.voice_messages(spark, folder))


def test_clips_reach_their_results(spark, folder):
    want = collections.Counter()
    for r in tables.audio_files(spark, folder).collect():
        name = r.path.rsplit("/", 1)[1]
        tag = re.search("/lang=([^/]*)/", r.path)
        found = stub_route(None, bytes(r.content), tag and tag.group(1))
        if name.endswith(".flac") and name[0] not in "._" and found:
            want[(r.path, found[0], *found[2:])] += 1
    got = clips.process_clip_folder(spark, folder)
    assert bag(got, "path", "topic", "textCommand", "probability", "language") == want
    assert got.filter("key <> id OR id IS NULL").count() == 0 and got.select("id").distinct().count() == got.count()


def test_answers_as_of_the_record(spark, folder):
    answers = collections.defaultdict(list)
    for c in tables.transcription_calls(spark, folder).collect():
        if None not in (c.endTime, c.textCommand, c.probability):
            answers[c.commandId].append((c.endTime, c.callId, c.textCommand, c.probability))
    want = collections.Counter()
    for r in routing.decode_messages(tables.voice_messages(spark, folder)).collect():
        if r.error is None and len(r.audio) > 10:
            before = [a for a in answers[r.id] if a[0] <= r.timestamp]
            _, call, text, p = max(before) if before else (None, None, "call john", 0.37)
            if p > 0.85 and r.language is None:
                continue
            topic, language = (schemas.RECOGNIZED_TOPIC if p > 0.85 else schemas.UNRECOGNIZED_TOPIC), r.language
            if p > 0.85 and not language.startswith("en"):
                text, language = f"[{language}] {text}", "en-US"
            want[topic, r.key, r.partition, r.offset, r.id, text, str(p), language, call] += 1
    got = routing.route_commands_by_call_log(spark, folder).collect()
    assert collections.Counter((*r[:6], str(r[6]), *r[7:]) for r in got) == want


def test_streamed_services_of_the_caller(spark, folder):
    want = collections.Counter()
    for r in routing.route_commands_by_lookup(spark, folder).collect():
        tag = re.match(r"\[([^\]]*)\] ", r.textCommand or "")
        if r.topic == schemas.RECOGNIZED_TOPIC and tag and r.language == "en-US":
            r = (*r[:5], "call juan", r.probability, tag.group(1))
        want[repr(tuple(r))] += 1
    got = collections.Counter(repr(tuple(r)) for r in jobs.route_stream_with_services(spark, folder).collect())
    assert got == want


def test_invalid_record_stops_the_stream_and_is_passed(spark, folder, tmp_path):
    run, landing = str(tmp_path / "run"), str(tmp_path / "landing")
    table = tables.voice_messages(spark, folder)
    table.repartitionByRange(4, "partition", "offset").write.parquet(landing)
    stopped = jobs.route_past_invalid_records(spark, landing, run, "*.parquet", 1)
    bad = bag(routing.quarantine_voice_messages(spark, folder), "partition", "offset", "reason")
    assert tuple(re.match(r"invalid record at partition (\d+) offset (\d+): (\w+)$", stopped).groups()) in {tuple(map(str, k)) for k in bad}
    assert bag(jobs.read_routed_results(spark, f"{run}/out")) == bag(routing.route_voice_commands(spark, folder))
    assert bag(routing.read_quarantine(spark, f"{run}/out"), "partition", "offset", "reason") == bad


def test_valid_stream_is_not_stopped(spark, tmp_path):
    landing = str(tmp_path / "landing")
    messages(spark, [command_value("a", b"fLaC90call john")]).write.parquet(landing)
    assert jobs.route_past_invalid_records(spark, landing, str(tmp_path / "run")) is None
    assert jobs.read_routed_results(spark, str(tmp_path / "run/out")).count() == 1


def test_other_failures_of_a_stream_are_raised(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "part.parquet").write_bytes(b"made up for the test, not Parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        jobs.route_past_invalid_records(spark, str(tmp_path / "landing"), str(tmp_path / "run"))


def test_fixed_translator_keeps_other_fields(spark):
    df = spark.createDataFrame([("a", "hola", 0.9, "es")], schemas.PARSED)
    found = services.apply_service(df, services.FixedTranslator("hi"), {n: n for n in df.columns}, prefix="x_")
    assert found.select("x_id", "x_textCommand", "x_probability", "x_language").first() == ("a", "hi", 0.9, "es")
