"""Each query against its DuckDB statement, as bags of rows, on two data sets."""

import pytest

import bagcompare as B
from voxflow.plans import models, reports, results, routing
from voxflow.streaming import jobs as streaming
from voxflow.plans.sql import ORACLES as BATCH
from voxflow.streaming.sql import ORACLES as STREAMING

ORACLES = {**BATCH, **STREAMING}

JOBS = {
    "decode_voice_messages": routing.decode_voice_messages,
    "filter_payload": routing.filter_payload,
    "rekey_commands_by_id": routing.rekey_commands_by_id,
    "transcribe_commands": routing.transcribe_commands,
    "route_confidence": routing.route_confidence,
    "route_language": routing.route_language,
    "route_labels": routing.route_labels,
    "translate_selected": routing.translate_selected,
    "route_voice_commands": routing.route_voice_commands,
    "recognized_commands": routing.recognized_commands,
    "unrecognized_commands": routing.unrecognized_commands,
    "replay_from_timestamp": routing.replay_from_timestamp,
    "quarantine_voice_messages": routing.quarantine_voice_messages,
    "outcome_per_record": routing.outcome_per_record,
    "routing_outcome_counts": routing.routing_outcome_counts,
    "outcome_counts_by_language": reports.outcome_counts_by_language,
    "device_daily_outcomes": reports.device_daily_outcomes,
    "recognition_rate_hourly": reports.recognition_rate_hourly,
    "threshold_sensitivity": reports.threshold_sensitivity,
    "language_tag_audit": reports.language_tag_audit,
    "translation_volume_daily": reports.translation_volume_daily,
    "low_confidence_top_texts": reports.low_confidence_top_texts,
    "reused_command_ids": reports.reused_command_ids,
    "short_clip_devices": reports.short_clip_devices,
    "quarantine_reason_counts": reports.quarantine_reason_counts,
    "payload_size_histogram": reports.payload_size_histogram,
    "top_message_keys": reports.top_message_keys,
    "partition_offset_ranges": reports.partition_offset_ranges,
    "late_arrival_report": reports.late_arrival_report,
    "retry_duplicates": reports.retry_duplicates,
    "dedupe_retried_messages": reports.dedupe_retried_messages,
    "enrich_lookup": routing.enrich_lookup_job,
    "unmatched_lookup_ids": routing.unmatched_lookup_ids,
    "route_commands_by_lookup": routing.route_commands_by_lookup,
    "read_result_topics": results.read_result_topics,
    "recognized_below_threshold": results.recognized_below_threshold,
    "ids_in_both_topics": results.ids_in_both_topics,
    "result_topic_hourly_counts": results.result_topic_hourly_counts,
    "confidence_histogram": results.confidence_histogram,
    "stream_voice_source": streaming.stream_voice_source,
    "route_voice_commands_stream": streaming.route_voice_commands_stream,
    "follow_result_topics": streaming.follow_result_topics,
    "latest_result_per_command": streaming.latest_result_per_command,
    "transcribe_with_speech_model": models.transcribe_with_speech_model,
    "translate_with_model": models.translate_with_model,
    "dedupe_retried_messages_stream": streaming.dedupe_retried_messages_stream,
    "unbatch_array_messages": routing.unbatch_array_messages,
    "quarantine_result_topics": results.quarantine_result_topics,
    "service_load_hourly": reports.service_load_hourly,
}

# Queries staged outside the library; their statements are checked through the entry file.
STAGED = {"resume_voice_commands", "ingest_audio_stream"}


def test_every_statement_has_a_job():
    assert set(ORACLES) == set(JOBS) | STAGED


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_statement(spark, data_root, dataset, name):
    folder = f"{data_root}/{dataset}"
    con = B.duck(folder)
    got = B.rows_of_spark(JOBS[name](spark, folder))
    want = B.rows_of_duck(con, ORACLES[name])
    assert not B.diff(got, want), B.diff(got, want)
