"""Plan checks: the routing job is linear, scans are pruned, services appear once."""

import collections
import contextlib
import io


from voxflow.plans import models, routing
from voxflow.plans.routing import decode_messages, route_records, routed_results
from voxflow.sources import tables


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_routing_job_has_no_shuffle(spark, small):
    msgs = tables.voice_messages(spark, small)
    text = plan(routed_results(route_records(decode_messages(msgs))))
    assert "Exchange" not in text
    assert "ReadSchema: struct<key:binary,value:binary,partition:int,offset:bigint>" in text


def test_result_filter_does_not_recompute_routing(spark, small):
    msgs = tables.voice_messages(spark, small)
    text = plan(routed_results(route_records(decode_messages(msgs))))
    # One JSON parse and one routing pass; the topic filter sits above the fence.
    assert text.count("from_json") == 1


def test_window_filter_reaches_the_scan(spark, small):
    msgs = routing.window_messages(tables.voice_messages(spark, small),
                                   "2026-03-08 00:00:00", "2026-03-15 00:00:00")
    text = plan(routed_results(route_records(decode_messages(msgs))))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text


def test_batch_model_runs_once_in_the_plan(spark, small):
    text = plan(models.transcribe_with_speech_model(spark, small))
    assert text.count("- MapInArrow (") == 1


def test_translation_model_sees_only_masked_rows(spark, small):
    calls = spark.sparkContext.accumulator(0)

    class Counting(models.StandInTranslator):
        def translate(self, batch):
            calls.add(batch.num_rows)
            return super().translate(batch)

    rows = models.translate_with_model(spark, small, load=Counting).count()
    assert rows == routing.translate_selected(spark, small).count()
    assert calls.value == rows


def test_model_path_equals_expression_path(spark, small):
    a = sorted(tuple(r) for r in models.transcribe_with_speech_model(spark, small).collect())
    b = sorted(tuple(r) for r in routing.transcribe_commands(spark, small).collect())
    assert a == b


def test_lookup_join_is_not_forced_to_broadcast(spark, small):
    lookup = routing.lookup_transcriber(tables.transcripts(spark, small))
    text = plan(routed_results(route_records(decode_messages(tables.voice_messages(spark, small)), lookup)))
    assert "broadcast(" not in text.lower().replace("broadcasthashjoin", "")
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text


def test_retry_groups_combine_before_shuffling(spark, small):
    from voxflow.plans import reports
    text = plan(reports.retry_duplicates(spark, small))
    tree = text.split("\n\n")[0]
    # Every exchange sits on top of a partial aggregate: copies fold inside each task first.
    lines = [ln.strip(" +-*") for ln in tree.splitlines()]
    for i, ln in enumerate(lines):
        if ln.startswith("Exchange"):
            below = [x for x in lines[i + 1:] if not x.startswith("Sort (")][0]
            assert below.startswith(("HashAggregate", "SortAggregate")), tree
    assert "partial_min" in text


def test_lookup_salts_unmatchable_rows(spark, small):
    text = plan(routing.enrich_lookup_job(spark, small))
    assert "_lookup_salt" in text


def test_window_bounds_are_utc_in_any_session_zone(spark, small):
    msgs = tables.voice_messages(spark, small)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = routing.window_messages(msgs, "2026-03-08 00:00:00", "2026-03-15 00:00:00").count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    utc = routing.window_messages(msgs, "2026-03-08 00:00:00", "2026-03-15 00:00:00").count()
    assert la == utc


def test_batch_services_called_once_per_row_in_the_full_job(spark, data_root):
    import pyarrow as pa
    from voxflow import schemas
    from voxflow.operators import services
    from voxflow.plans.routing import service_transcriber

    folder = f"{data_root}/odd"
    heard = spark.sparkContext.accumulator(0)
    translated = spark.sparkContext.accumulator(0)

    def counting(fn, acc):
        def factory():
            def client(table: pa.Table) -> pa.Table:
                acc.add(table.num_rows)
                return fn(table)
            return client
        return factory

    stt = services.BatchService(counting(services.stub_transcribe_table, heard), schemas.COMMAND_FIELDS, schemas.PARSED)
    tr = services.BatchService(counting(services.stub_translate_table, translated), services.PARSED_OUT, schemas.PARSED)
    msgs = tables.voice_messages(spark, folder)
    out = routed_results(route_records(decode_messages(msgs), service_transcriber(stt), tr))
    got = collections.Counter(tuple(r) for r in out.collect())
    want = collections.Counter(tuple(r) for r in routing.route_voice_commands_frame(spark, folder).collect())
    assert got == want
    assert heard.value == routing.transcribe_commands(spark, folder).count()
    assert translated.value == routing.translate_selected(spark, folder).count()


def test_replay_filters_in_the_scan_and_shuffles_nothing(spark, small):
    msgs = routing.window_messages(tables.voice_messages(spark, small), "2026-03-08 00:00:00", "2026-03-15 00:00:00")
    text = plan(decode_messages(msgs))
    assert "Exchange" not in text and "GreaterThanOrEqual(timestamp" in text


def test_no_audio_returns_from_the_model(spark, small):
    text = plan(models.transcribe_with_speech_model(spark, small))
    returned = text.split(") MapInArrow", 1)[1].split("Arguments:", 1)[1].split("\n", 1)[0]
    assert "t_textCommand" in returned and "audio#" not in returned.split("], ")[-1]
