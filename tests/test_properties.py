"""Invariants: partitioning does not change results; decoding undoes encoding."""

import base64
import collections
import json

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voxflow import schemas
from voxflow.functions import codec
from voxflow.plans.routing import decode_messages, route_records, routed_results
from voxflow.sources import tables
from helpers import messages


def test_results_do_not_depend_on_partitioning(spark, data_root):
    msgs = tables.voice_messages(spark, f"{data_root}/odd")
    runs = []
    for n in (1, 3, 7):
        out = routed_results(route_records(decode_messages(msgs.repartition(n))))
        runs.append(collections.Counter(tuple(r) for r in out.collect()))
    assert runs[0] == runs[1] == runs[2]


# Generated text covers escapes, quotes, emoji, zero-width and combining characters.
TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
                 st.sampled_from(['"q"', "a\\\\b", "​", "é", "\U0001F600", "", " en-US"]))
COMMAND = st.fixed_dictionaries({"id": TEXT, "audio": st.binary(max_size=40), "audioCodec": TEXT, "language": TEXT})


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(COMMAND, min_size=1, max_size=30))
def test_command_codec_round_trip(spark, commands):
    values = [json.dumps({**c, "audio": base64.b64encode(c["audio"]).decode()}, ensure_ascii=False).encode()
              for c in commands]
    decoded = decode_messages(messages(spark, values)).orderBy("offset").collect()
    for c, row in zip(commands, decoded):
        assert row["error"] is None
        assert (row["id"], bytes(row["audio"]), row["audioCodec"], row["language"]) == \
            (c["id"], c["audio"], c["audioCodec"], c["language"])
    again = decode_messages(messages(spark, values)).select(
        "offset", codec.encode_command(F.col("id"), F.col("audio"), F.col("audioCodec"), F.col("language"))
        .alias("json")).orderBy("offset").collect()
    for c, row in zip(commands, again):
        obj = json.loads(row["json"])
        assert list(obj) == list(schemas.COMMAND_FIELDS)
        assert base64.b64decode(obj["audio"]) == c["audio"] and obj["id"] == c["id"]


PARSED = st.fixed_dictionaries({
    "id": TEXT, "textCommand": TEXT, "language": TEXT,
    "probability": st.one_of(st.none(), st.floats(allow_infinity=False), st.just(float("nan")))})


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(PARSED, min_size=1, max_size=30))
def test_parsed_codec_round_trip(spark, records):
    rows = [(r["id"], r["textCommand"], r["probability"], r["language"]) for r in records]
    df = spark.createDataFrame(rows, schemas.PARSED).withColumn("n", F.monotonically_increasing_id())
    enc = df.select("n", codec.encode_parsed(F.col("id"), F.col("textCommand"), F.col("probability"),
                                             F.col("language")).alias("value"))
    back = codec.decode_parsed(enc, "value").orderBy("n").collect()
    for r, b in zip(records, back):
        assert b["error"] is None
        assert (b["id"], b["textCommand"], b["language"]) == (r["id"], r["textCommand"], r["language"])
        p, q = r["probability"], b["probability"]
        assert (p is None and q is None) or (p != p and q != q) or p == q


def _expected_outcome(value):
    """Plain-Python statement of the routing rules for one message value."""
    import re
    if value is None or value == b"":
        return "quarantined", "no_record"
    try:
        text = value.decode("utf-8")
        doc = json.loads(text)
    except Exception:
        return "quarantined", "malformed"
    if doc is None:
        return "quarantined", "no_record"
    if not isinstance(doc, dict) or not text.rstrip(" \t\r\n").endswith("}"):
        return "quarantined", "malformed"
    if any(k not in schemas.COMMAND_FIELDS for k in doc):
        return "quarantined", "unknown_field"
    if any(v is not None and not isinstance(v, str) for v in doc.values()):
        return "quarantined", "bad_type"
    a = doc.get("audio")
    if a is not None and not (re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", a) and len(a) % 4 == 0):
        return "quarantined", "bad_base64"
    if a is None:
        return "quarantined", "null_audio"
    audio = base64.b64decode(a)
    if len(audio) <= 10:
        return "dropped_short", None
    d = audio[4:6]
    if not (len(d) == 2 and d.isascii() and d.isdigit()):
        return "quarantined", "null_probability"
    if not int(d) / 100.0 > 0.85:
        return "unrecognized", None
    lang = doc.get("language")
    if lang is None:
        return "quarantined", "null_language"
    return ("recognized_english", None) if lang.startswith("en") else ("recognized_translated", None)


# Generated messages: valid commands with clips of every size around the limit,
# digit or junk confidence bytes, assorted tags, plus broken values.
CLIP = st.builds(lambda digits, body: b"fLaC" + digits + body,
                 st.one_of(st.sampled_from([b"85", b"86", b"99", b"00", b"9x", b"\xff\xfe"]),
                           st.binary(min_size=0, max_size=2)),
                 st.binary(max_size=12))
LANG = st.sampled_from([None, "en", "en-US", "EN-US", " en-US", "", "es-AR", "enm"])
GOOD = st.builds(lambda clip, lang, ident: json.dumps(
    {"id": ident, "audio": base64.b64encode(clip).decode(), "audioCodec": "FLAC", "language": lang}).encode(),
    CLIP, LANG, st.one_of(st.none(), st.text(max_size=5)))
BROKEN = st.sampled_from([None, b"", b"null", b"{", b"[]", b"{}", b'{"id":"a","audio":"QQ"}',
                          b'{"id":"a","audio":"QUFB","x":1}', b'{"id":1,"audio":"QUFB"}', b"{'id':'a'}"])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.one_of(GOOD, BROKEN), min_size=1, max_size=40))
def test_routing_matches_plain_rules(spark, values):
    labelled = route_records(decode_messages(messages(spark, values)))
    got = {r["offset"]: (r["outcome"], r["reason"]) for r in labelled.select("offset", "outcome", "reason").collect()}
    assert got == {i: _expected_outcome(v) for i, v in enumerate(values)}
