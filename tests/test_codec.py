"""Strict decoding of command messages (values below are made up for the tests)."""

import pytest

from voxflow.functions import codec
from voxflow.plans.routing import decode_messages
from helpers import messages

CASES = [
    (b'{"id":"a","audio":"QUFBQUFBQUFBQUFB"}', None, 12),
    (b'{"id":"a","audio":"QUFBQUFBQUFB"}', None, 9),
    (b'{"id":"a","audio":""}', None, 0),
    (b'  { "audio" : "QQ==" , "id" : "a" }  ', None, 1),
    (b'{"id":"a","audio":"!!!"}', "bad_base64", None),
    (b'{"id":"a","audio":"QQ="}', "bad_base64", None),
    (b'{"id":"a","audio":"QQ==","x":1}', "unknown_field", None),
    (b'{"id":"a","Audio":"QQ=="}', "unknown_field", None),
    (b"{'id':'a'}", "malformed", None),
    (b"{", "malformed", None),
    (b'[{"id":"a"}]', "malformed", None),
    (b'{"id":"a","audio":"QQ=="} trailing', "malformed", None),
    (b'{"id":"a","audio":"QQ=="} {"id":"b"}', "malformed", None),
    (b'{"id":"a","audio":"QQ=="}}', "malformed", None),
    (b'{"id":"a","audio":"QQ=="} x }', "malformed", None),
    (b'{"id":"a","audio":"QQ=="},{"id":"b"}', "malformed", None),
    (b"null x", "malformed", None),
    (b'{"id":"a","audio":"QUJ\\n"}', "bad_base64", None),
    (b'"text"', "malformed", None),
    (b'\xff\xfe{}', "malformed", None),
    (b"{}", "null_audio", None),
    (b'{"id":"a","audio":null}', "null_audio", None),
    (b'{"id":"a","audio":[65,65]}', "bad_type", None),
    (b'{"id":7,"audio":"QQ=="}', "bad_type", None),
    (b"null", "no_record", None),
    (b" null ", "no_record", None),
    (b"", "no_record", None),
    (None, "no_record", None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = decode_messages(messages(spark, [v for v, _, _ in CASES]))
    return {r["offset"]: r for r in df.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_decode_case(decoded, i):
    value, error, size = CASES[i]
    row = decoded[i]
    assert row["error"] == error, value
    if error is None:
        assert len(row["audio"]) == size
    else:
        assert row["id"] is None and row["audio"] is None


def test_decode_keeps_text_exact(spark):
    value = '{"id":"x\\u00e9\\/y","audio":"QQ==","language":"én","audioCodec":null}'.encode()
    row = decode_messages(messages(spark, [value], keys=[None])).collect()[0]
    assert row["id"] == "xé/y"
    assert row["language"] == "én"
    assert row["audioCodec"] is None
    assert row["key"] is None


def test_unknown_fields_can_be_allowed(spark):
    # Made-up values: an extra numeric field, and a wrong-case name.
    values = [b'{"id":"a","audio":"QQ==","sampleRateHertz":16000}', b'{"id":"a","Audio":"QQ=="}']
    strict = {r["offset"]: r["error"] for r in decode_messages(messages(spark, values)).collect()}
    lax = {r["offset"]: r["error"] for r in decode_messages(messages(spark, values), allow_unknown_fields=True).collect()}
    assert strict == {0: "unknown_field", 1: "unknown_field"}
    assert lax == {0: None, 1: "null_audio"}


def test_oversized_junk_is_malformed_and_an_oversized_command_fails_the_job(spark, monkeypatch):
    # A small limit stands for the real one. Spark can't parse the last value, but it starts as an object.
    monkeypatch.setattr(codec, "VARIANT_BYTES", 8)
    junk = [b'{"id":"a","audio":"QQQQQQQQ', b"not JSON at all", b'{"id":"a","audio":"QQ=="', b"\xff\xfe" * 8]
    assert {r["error"] for r in decode_messages(messages(spark, junk)).collect()} == {"malformed"}
    with pytest.raises(Exception, match="record too large to parse"):
        decode_messages(messages(spark, [b'{"id":"a","audio":"QQ=="} more'])).collect()
