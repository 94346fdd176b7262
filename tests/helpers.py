"""Builders for small message tables made up for the tests."""

import base64
import datetime as dt
import json

from voxflow import schemas

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def clip(probability_digits: str, text: str) -> bytes:
    """A stand-in clip: fLaC, two confidence digits, UTF-8 text."""
    return b"fLaC" + probability_digits.encode() + text.encode()


def command_value(id_, audio: bytes | None, language="en-US", codec="FLAC") -> bytes:
    doc = {"id": id_, "audio": None if audio is None else base64.b64encode(audio).decode(),
           "audioCodec": codec, "language": language}
    return json.dumps(doc).encode()


def messages(spark, values, keys=None):
    rows = []
    for i, v in enumerate(values):
        k = keys[i] if keys is not None else f"k{i}".encode()
        rows.append((k, v, schemas.INPUT_TOPIC, 0, i, T0 + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, schemas.MESSAGE)
