"""Routing boundaries: threshold, NaN, null, language prefixes, translator-owned output."""

import pyarrow as pa
import pytest

from voxflow import schemas
from voxflow.operators import services
from voxflow.plans.routing import decode_messages, route_records, service_transcriber
from helpers import command_value, messages

# Made-up cases: (audio bytes, transcribed probability, transcribed language, outcome, reason)
CASES = [
    (0, 0.95, "en-US", schemas.OUTCOME_DROPPED, None),
    (10, 0.95, "en-US", schemas.OUTCOME_DROPPED, None),
    (11, 0.95, "en-US", schemas.OUTCOME_ENGLISH, None),
    (20, 0.85, "en-US", schemas.OUTCOME_UNRECOGNIZED, None),
    (20, 0.8500000000000001, "en-US", schemas.OUTCOME_ENGLISH, None),
    (20, 1.5, "en-US", schemas.OUTCOME_ENGLISH, None),
    (20, float("nan"), "en-US", schemas.OUTCOME_UNRECOGNIZED, None),
    (20, None, "en-US", schemas.OUTCOME_QUARANTINED, schemas.ERR_NULL_PROBABILITY),
    (20, 0.95, "en", schemas.OUTCOME_ENGLISH, None),
    (20, 0.95, "en-GB", schemas.OUTCOME_ENGLISH, None),
    (20, 0.95, "enm", schemas.OUTCOME_ENGLISH, None),
    (20, 0.95, "EN-US", schemas.OUTCOME_TRANSLATED, None),
    (20, 0.95, " en-US", schemas.OUTCOME_TRANSLATED, None),
    (20, 0.95, "", schemas.OUTCOME_TRANSLATED, None),
    (20, 0.95, None, schemas.OUTCOME_QUARANTINED, schemas.ERR_NULL_LANGUAGE),
    (20, 0.30, None, schemas.OUTCOME_UNRECOGNIZED, None),
]


def _service():
    def factory():
        def client(table):
            n = [int(i) for i in table.column("id").to_pylist()]
            return pa.table({"id": table.column("id"),
                             "textCommand": pa.array([f"t{i}" for i in n], pa.string()),
                             "probability": pa.array([CASES[i][1] for i in n], pa.float64()),
                             "language": pa.array([CASES[i][2] for i in n], pa.string())})
        return client
    return services.BatchService(factory, schemas.COMMAND_FIELDS, schemas.PARSED)


@pytest.fixture(scope="module")
def labelled(spark):
    values = [command_value(str(i), b"x" * size) for i, (size, *_rest) in enumerate(CASES)]
    lab = route_records(decode_messages(messages(spark, values)), service_transcriber(_service()))
    return {int(r["offset"]): r for r in lab.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_outcome(labelled, i):
    row = labelled[i]
    assert (row["outcome"], row["reason"]) == CASES[i][3:], CASES[i]


def test_translated_rows_keep_probability(labelled):
    row = labelled[11]
    assert row["language"] == "en-US" and row["textCommand"] == "[EN-US] t11"
    assert row["probability"] == 0.95


def test_unrecognized_null_language_is_published(labelled):
    row = labelled[15]
    assert row["topic"] == schemas.UNRECOGNIZED_TOPIC and row["language"] is None


def test_fail_policy_names_partition_and_offset(spark):
    from voxflow.plans.routing import fail_on_quarantine, routed_results
    values = [command_value("ok", b"fLaC95hello world"), b"{not json"]
    lab = fail_on_quarantine(route_records(decode_messages(messages(spark, values))))
    with pytest.raises(Exception, match="partition 0 offset 1"):
        routed_results(lab).collect()


def test_fail_policy_passes_clean_input(spark):
    from voxflow.plans.routing import fail_on_quarantine, routed_results
    values = [command_value("ok", b"fLaC95hello world"), command_value("s", b"short")]
    lab = fail_on_quarantine(route_records(decode_messages(messages(spark, values))))
    assert [r["id"] for r in routed_results(lab).collect()] == ["ok"]
