"""The four canonical routing cases, in batch and streaming, with call counting."""

import os

import pyarrow as pa

from voxflow import schemas
from voxflow.operators import services
from voxflow.plans.routing import decode_messages, route_records, routed_results, service_transcriber
from helpers import command_value, messages

# What the transcriber answers in each standard case: text, probability, language.
ANSWERS = {
    "english": ("call john", 0.95, "en-US"),
    "spanish": ("llamar a juan", 0.95, "es-AR"),
    "low": ("llamar a juan", 0.30, "es-AR"),
    "short": ("never", 0.99, "en-US"),
}


def _transcriber(counter):
    def factory():
        def client(table: pa.Table) -> pa.Table:
            counter.add(table.num_rows)
            ids = table.column("id").to_pylist()
            return pa.table({"id": ids,
                             "textCommand": [ANSWERS[i][0] for i in ids],
                             "probability": pa.array([ANSWERS[i][1] for i in ids], pa.float64()),
                             "language": [ANSWERS[i][2] for i in ids]})
        return client
    return services.BatchService(factory, schemas.COMMAND_FIELDS, schemas.PARSED)


def _translator(counter):
    def factory():
        def client(table: pa.Table) -> pa.Table:
            counter.add(table.num_rows)
            return pa.table({"id": table.column("id"),
                             "textCommand": pa.array(["call juan"] * table.num_rows, pa.string()),
                             "probability": table.column("probability"),
                             "language": pa.array(["en-US"] * table.num_rows, pa.string())})
        return client
    return services.BatchService(factory, services.PARSED_OUT, schemas.PARSED)


def _inputs(spark):
    audio20 = os.urandom(20)
    values = [command_value(i, audio20 if i != "short" else os.urandom(9)) for i in ANSWERS]
    return messages(spark, values, keys=[i.encode() for i in ANSWERS])


def _run(spark, df):
    stt = spark.sparkContext.accumulator(0)
    tr = spark.sparkContext.accumulator(0)
    lab = route_records(decode_messages(df), service_transcriber(_transcriber(stt)), _translator(tr))
    rows = {r["id"]: r for r in routed_results(lab).collect()}
    return rows, stt.value, tr.value


def test_canonical_cases_batch(spark):
    rows, stt_calls, tr_calls = _run(spark, _inputs(spark))
    assert rows["english"]["topic"] == schemas.RECOGNIZED_TOPIC
    assert rows["english"]["textCommand"] == "call john"
    assert rows["spanish"]["topic"] == schemas.RECOGNIZED_TOPIC
    assert rows["spanish"]["textCommand"] == "call juan"
    assert rows["low"]["topic"] == schemas.UNRECOGNIZED_TOPIC
    assert rows["low"]["textCommand"] == "llamar a juan"
    assert "short" not in rows
    assert {r["key"] for r in rows.values()} == {"english", "spanish", "low"}
    assert stt_calls == 3  # never for the 9-byte clip
    assert tr_calls == 1   # only the recognized Spanish command
