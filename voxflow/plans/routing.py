"""The routing job: decode, drop short clips, transcribe, route, translate.

``route_records`` builds the whole job as one linear plan that labels every
input record with its outcome. Nothing is forked: the transcriber sees each
surviving record once, the translator only recognized non-English rows, and
the result topics, the quarantine output and every report are projections
of the same labelled frame. The job itself never shuffles: records are
independent and keep their partitioning from the scan to the sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import schemas
from voxflow.functions import codec
from voxflow.functions.plan import select_where
from voxflow.operators import routing, services, transforms
from voxflow.operators.lookup import DEFAULT_PROBABILITY, DEFAULT_TEXT, enrich_lookup
from voxflow.operators.running import latest_before
from voxflow.sources import tables

Transcribe = Callable[[DataFrame, Column], DataFrame]

#: The error that ends a job under the failing policy: partition, offset and reason.
INVALID_RECORD = "invalid record at partition %s offset %s: %s"

RESULT_COLUMNS = ("topic", "key", "partition", "offset", "id", "textCommand", "probability", "language")
BRANCH_COLUMNS = ("key", "partition", "offset", "id", "textCommand", "probability", "language")


def decode_messages(messages: DataFrame, allow_unknown_fields: bool = False) -> DataFrame:
    """Decode input-topic records: keeps partition, offset, timestamp and the
    raw value, shows the key as UTF-8 text and adds the command fields and
    ``error`` (see ``codec.decode_commands``)."""
    base = messages.select("partition", "offset", "timestamp", "value",
                           codec.utf8_text(F.col("key")).alias("key"))
    return codec.decode_commands(base, "value", allow_unknown_fields)


def service_transcriber(service: services.ColumnService | services.BatchService) -> Transcribe:
    """Wrap a transcription service as a step adding ``t_*`` columns to masked rows."""
    def run(df: DataFrame, mask: Column) -> DataFrame:
        inputs = {"id": "id", "audio": "audio", "audioCodec": "audioCodec", "language": "language"}
        return services.apply_service(df, service, inputs, mask, prefix="t_", drop=("audio",))
    return run


def lookup_transcriber(transcripts: DataFrame, default_text: str = DEFAULT_TEXT,
                       default_probability: float = DEFAULT_PROBABILITY) -> Transcribe:
    """Transcribe by looking up known transcripts by command id.

    Unknown and null ids get the default answer; id and language come from
    the command; the audio is not read beyond its length.
    """
    def run(df: DataFrame, mask: Column) -> DataFrame:
        staged = df.withColumn("_mask", mask)
        enriched = enrich_lookup(staged, transcripts, "id", F.col("_mask"), default_text, default_probability)
        on = F.col("_mask")
        return enriched.select(
            *[c for c in df.columns],
            F.when(on, F.col("id")).alias("t_id"),
            F.when(on, F.col("textCommand")).alias("t_textCommand"),
            F.when(on, F.col("probability")).alias("t_probability"),
            F.when(on, F.col("language")).alias("t_language"))
    return run


def call_log_transcriber(calls: DataFrame, default_text: str = DEFAULT_TEXT,
                         default_probability: float = DEFAULT_PROBABILITY) -> Transcribe:
    """Transcribe as of the past: by the latest answer that the service had given before the record's time.

    An answer is a call with an end, a text and a probability; of answers that ended at the same time, the
    one with the greatest call id counts. Commands without one get the default answer. Adds ``t_callId``.
    """
    answers = calls.filter("endTime IS NOT NULL AND textCommand IS NOT NULL AND probability IS NOT NULL").select(
        F.col("commandId").alias("id"), F.col("endTime").alias("timestamp"), "callId", "textCommand", "probability")

    def run(df: DataFrame, mask: Column) -> DataFrame:
        asked = select_where(df, mask & F.col("id").isNotNull(), "id", "timestamp")
        found = latest_before(asked, answers, "id", "timestamp", ["callId", "textCommand", "probability"])
        found = found.filter("callId IS NOT NULL").withColumn("_salt", F.lit(0)).withColumnsRenamed(
            {"id": "_id", "timestamp": "_time", "textCommand": "_text", "probability": "_probability", "callId": "t_callId"})
        # Rows that can't have an answer are spread over the shuffle.
        staged = df.withColumn("_mask", mask).withColumn("_asks", F.when(F.col("_mask"), F.col("id"))).withColumn(
            "_spread", F.when(F.col("_asks").isNull(), 1 + F.pmod(F.hash("partition", "offset"), F.lit(1024))).otherwise(0))
        joined = staged.join(found, (F.col("_asks") == F.col("_id")) & (F.col("timestamp") == F.col("_time"))
                             & (F.col("_spread") == F.col("_salt")), "left")
        hit, on = F.col("t_callId").isNotNull(), F.col("_mask")
        return joined.select(
            *df.columns, F.when(on, F.col("id")).alias("t_id"),
            F.when(on, F.when(hit, F.col("_text")).otherwise(F.lit(default_text))).alias("t_textCommand"),
            F.when(on, F.when(hit, F.col("_probability")).otherwise(F.lit(default_probability))).alias("t_probability"),
            F.when(on, F.col("language")).alias("t_language"), "t_callId")
    return run


def route_records(decoded: DataFrame, transcribe: Transcribe | None = None,
                  translator: services.ColumnService | services.BatchService | Transcribe | None = None,
                  threshold: float = schemas.THRESHOLD, min_audio_bytes: int = schemas.MIN_AUDIO_BYTES,
                  english_prefix: str = schemas.ENGLISH_PREFIX, carry: tuple[str, ...] = ()) -> DataFrame:
    """Label every decoded record with its outcome and its routed result.

    Columns: partition, offset, key, timestamp, value, declared_language,
    audio_codec, audio_bytes, outcome, reason, route, topic, and the result
    fields id, textCommand, probability, language (after translation). ``carry`` names further columns
    to keep, of the records or those that the transcriber adds. A translator may also be a step that
    adds ``x_*`` columns to masked rows.
    """
    transcribe = transcribe or service_transcriber(services.StubTranscriber())
    translator = translator or services.StubTranslator()
    staged = decoded.withColumns({
        "audio_bytes": F.expr("octet_length(`audio`)"),
        "_eligible": F.expr(f"coalesce(`error` IS NULL AND octet_length(`audio`) > {int(min_audio_bytes)}, false)")})
    heard = transcribe(staged, F.col("_eligible"))
    t, lang = f"{float(threshold)!r}D", codec.sql_str(english_prefix)
    route = F.expr(f"""CASE WHEN NOT `_eligible` THEN NULL
        WHEN `t_probability` IS NULL THEN '{schemas.ROUTE_NULL_PROBABILITY}'
        WHEN NOT coalesce(`t_probability` > {t} AND NOT isnan(`t_probability`), false)
          THEN '{schemas.BRANCH_NOT_RECOGNIZED}'
        WHEN `t_language` IS NULL THEN '{schemas.ROUTE_NULL_LANGUAGE}'
        WHEN coalesce(startswith(`t_language`, {lang}), false) THEN '{schemas.BRANCH_LANG_EN}'
        ELSE '{schemas.BRANCH_LANG_OTHER}' END""")
    labelled = heard.select(*[c for c in heard.columns if c != "audio"], route.alias("route"))
    other = F.col("route") == schemas.BRANCH_LANG_OTHER
    heard_fields = {"id": "t_id", "textCommand": "t_textCommand", "probability": "t_probability",
                    "language": "t_language"}
    if isinstance(translator, services.ColumnService):
        # An expression translator is evaluated in the final projection, for lang-other rows only.
        answers = translator.outputs(heard_fields)
        translated = labelled
    else:
        translated = (translator(labelled, other) if callable(translator)
                      else services.apply_service(labelled, translator, heard_fields, other, prefix="x_"))
        answers = {n: F.col("x_" + n) for n in heard_fields}

    outcome = F.expr(f"""CASE WHEN `error` IS NOT NULL THEN '{schemas.OUTCOME_QUARANTINED}'
        WHEN NOT `_eligible` THEN '{schemas.OUTCOME_DROPPED}'
        WHEN `route` IN ('{schemas.ROUTE_NULL_PROBABILITY}', '{schemas.ROUTE_NULL_LANGUAGE}')
          THEN '{schemas.OUTCOME_QUARANTINED}'
        WHEN `route` = '{schemas.BRANCH_NOT_RECOGNIZED}' THEN '{schemas.OUTCOME_UNRECOGNIZED}'
        WHEN `route` = '{schemas.BRANCH_LANG_EN}' THEN '{schemas.OUTCOME_ENGLISH}'
        ELSE '{schemas.OUTCOME_TRANSLATED}' END""")
    reason = F.expr(f"""coalesce(`error`, CASE
        WHEN `route` = '{schemas.ROUTE_NULL_PROBABILITY}' THEN '{schemas.ERR_NULL_PROBABILITY}'
        WHEN `route` = '{schemas.ROUTE_NULL_LANGUAGE}' THEN '{schemas.ERR_NULL_LANGUAGE}' END)""")
    topic = F.expr(f"""CASE WHEN `route` IN ('{schemas.BRANCH_LANG_EN}', '{schemas.BRANCH_LANG_OTHER}')
          THEN '{schemas.RECOGNIZED_TOPIC}'
        WHEN `route` = '{schemas.BRANCH_NOT_RECOGNIZED}' THEN '{schemas.UNRECOGNIZED_TOPIC}' END""")

    def pick(name: str) -> Column:
        return F.when(other, answers[name]).otherwise(F.col(heard_fields[name]))

    return translated.select(
        "partition", "offset", "key", "timestamp", "value",
        F.col("language").alias("declared_language"), F.col("audioCodec").alias("audio_codec"),
        "audio_bytes", outcome.alias("outcome"), reason.alias("reason"), "route", topic.alias("topic"),
        pick("id").alias("id"), pick("textCommand").alias("textCommand"),
        pick("probability").alias("probability"), pick("language").alias("language"),
        F.col("t_textCommand").alias("heard_text"), F.col("t_probability").alias("heard_probability"),
        F.col("t_language").alias("heard_language"), *carry)


def routed_results(labelled: DataFrame) -> DataFrame:
    """Rows published to the two result topics."""
    return select_where(labelled, F.col("topic").isNotNull(), *RESULT_COLUMNS)


def quarantined(labelled: DataFrame) -> DataFrame:
    """Records set aside, with their raw value and reason."""
    return select_where(labelled, F.col("outcome") == schemas.OUTCOME_QUARANTINED,
                        "partition", "offset", "key", "value", "reason")


def fail_on_quarantine(labelled: DataFrame) -> DataFrame:
    """Error policy 'fail': the first quarantined record found ends the job.

    The check sits in a filter predicate, so it runs on every record before
    the row can reach a sink, and cannot be pruned away.
    """
    bad = F.col("outcome") == schemas.OUTCOME_QUARANTINED
    message = F.format_string(INVALID_RECORD, F.col("partition"), F.col("offset"), F.col("reason"))
    return select_where(labelled, F.when(bad, F.raise_error(message)).otherwise(F.lit(True)), *labelled.columns)


def apply_error_policy(labelled: DataFrame, on_error: str) -> DataFrame:
    """Set invalid records aside (``"quarantine"``) or let the first one end the job (``"fail"``)."""
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return fail_on_quarantine(labelled) if on_error == "fail" else labelled


# ---------------------------------------------------------------- jobs over a tables folder

def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return route_records(decode_messages(tables.voice_messages(spark, base)))


def decode_voice_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every input record decoded into command columns, or an error reason."""
    d = decode_messages(tables.voice_messages(spark, base))
    return d.select("partition", "offset", "key", "id", "audio", "audioCodec", "language", "error")


def filter_payload(spark: SparkSession, base: str) -> DataFrame:
    """Valid commands whose decoded audio has more than 10 bytes."""
    d = decode_messages(tables.voice_messages(spark, base))
    keep = F.col("error").isNull() & routing.payload_large_enough(F.col("audio"))
    return select_where(d, keep, "partition", "offset", "key", "id", "audio", "audioCodec", "language")


def transcribe_with(df: DataFrame, service) -> DataFrame:
    """Apply a transcription service to every row of a command frame."""
    t = services.apply_service(df, service, {n: n for n in schemas.COMMAND_FIELDS}, None, prefix="t_", drop=("audio",))
    return t.select("partition", "offset", "key", F.col("t_id").alias("id"),
                    F.col("t_textCommand").alias("textCommand"),
                    F.col("t_probability").alias("probability"), F.col("t_language").alias("language"))


def transcribe_commands(spark: SparkSession, base: str) -> DataFrame:
    """The stub transcriber applied once to each command that passed the size filter."""
    return transcribe_with(filter_payload(spark, base), services.StubTranscriber())


def route_confidence(spark: SparkSession, base: str) -> DataFrame:
    """Confidence branch of each transcribed command; null probabilities are set aside."""
    t = transcribe_commands(spark, base)
    return (t.filter(F.col("probability").isNotNull())
            .select("partition", "offset", "id", "probability",
                    routing.confidence_branch(F.col("probability")).alias("branch")))


def route_language(spark: SparkSession, base: str) -> DataFrame:
    """Language branch of recognized commands; null languages are set aside."""
    t = transcribe_commands(spark, base)
    return (t.filter(routing.is_recognized(F.col("probability")) & F.col("language").isNotNull())
            .select("partition", "offset", "id", "language",
                    routing.language_branch(F.col("language")).alias("branch")))


def route_labels(spark: SparkSession, base: str) -> DataFrame:
    """One route label per transcribed command (nested split, first match wins)."""
    t = transcribe_commands(spark, base)
    return t.select("partition", "offset", "id",
                    routing.route_label(F.col("probability"), F.col("language")).alias("route"))


def translate_selected(spark: SparkSession, base: str) -> DataFrame:
    """Stub translation of the recognized non-English commands only."""
    return select_where(_labelled(spark, base), F.col("route") == schemas.BRANCH_LANG_OTHER,
                        "partition", "offset", "key", "id", "textCommand", "probability", "language")


def recognized_commands(spark: SparkSession, base: str) -> DataFrame:
    """Merged English and translated branches of the recognized topic."""
    return select_where(_labelled(spark, base), F.col("topic") == schemas.RECOGNIZED_TOPIC, *BRANCH_COLUMNS)


def unrecognized_commands(spark: SparkSession, base: str) -> DataFrame:
    """Transcribed commands at or below the threshold, transcripts untranslated."""
    return select_where(_labelled(spark, base), F.col("topic") == schemas.UNRECOGNIZED_TOPIC, *BRANCH_COLUMNS)


def outcome_per_record(spark: SparkSession, base: str) -> DataFrame:
    """What happened to each input record."""
    return _labelled(spark, base).select("partition", "offset", "outcome", "reason")


def routing_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of input records per outcome, all five outcomes listed.

    One global aggregate of conditional counts (partial per task, so a
    single tiny shuffle), unpivoted into one row per outcome.
    """
    lab = _labelled(spark, base)
    wide = lab.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in schemas.OUTCOMES])
    pairs = ", ".join(f"'{o}', `{o}`" for o in schemas.OUTCOMES)
    return wide.selectExpr(f"stack({len(schemas.OUTCOMES)}, {pairs}) as (outcome, records)")


def route_voice_commands_frame(spark: SparkSession, base: str) -> DataFrame:
    """The routed result rows, computed without writing them anywhere."""
    return routed_results(_labelled(spark, base))


def rekey_commands_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Valid commands re-keyed by their own id (null id, null key); no shuffle."""
    d = decode_messages(tables.voice_messages(spark, base))
    valid = select_where(d, F.col("error").isNull(),
                         "partition", "offset", "key", "id", "audio", "audioCodec", "language")
    return transforms.select_key(valid, F.col("id"))


def replay_from_timestamp(spark: SparkSession, base: str, start: str = "2026-03-08 00:00:00",
                          end: str = "2026-03-15 00:00:00") -> DataFrame:
    """Backfill: rerun the routing job for records created in [start, end) UTC.

    The window filter is applied to the scan, so Parquet skips row groups
    outside it before any decoding; records outside the window produce
    nothing, not even quarantine rows. Both result topics and the quarantine
    destination are written; the result topics are read back.
    """
    msgs = window_messages(tables.voice_messages(spark, base), start, end)
    return _read_results(spark, _run(spark, msgs, "replay_from_timestamp"))


def window_messages(messages: DataFrame, start: str, end: str) -> DataFrame:
    """Records whose create time lies in [start, end) UTC; the filter reaches the scan."""
    ts = F.col("timestamp")
    lo = F.lit(start + "Z").cast("timestamp")
    hi = F.lit(end + "Z").cast("timestamp")
    return messages.filter((ts >= lo) & (ts < hi))


def route_commands_by_lookup(spark: SparkSession, base: str) -> DataFrame:
    """The routing job with transcription replaced by the transcript lookup; results read back."""
    lookup = lookup_transcriber(tables.transcripts(spark, base))
    out = _run(spark, tables.voice_messages(spark, base), "route_commands_by_lookup", transcribe=lookup)
    return _read_results(spark, out)


def route_commands_by_call_log(spark: SparkSession, base: str) -> DataFrame:
    """The routing job with the answers that the service had given by each record's time; results read back."""
    from voxflow.session import new_run_dir
    from voxflow.sources import sinks
    heard = call_log_transcriber(tables.transcription_calls(spark, base))
    out = run_routing_job(tables.voice_messages(spark, base), new_run_dir(spark, "route_commands_by_call_log"),
                          transcribe=heard, carry=("t_callId",))
    back = sinks.read_destination(spark, out, carry="t_callId long")
    return sinks.decode_routed_results(back, ("t_callId",)).select(*RESULT_COLUMNS, F.col("t_callId").alias("callId"))


def enrich_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    """Each valid command with its known transcript, or the default answer."""
    d = select_where(decode_messages(tables.voice_messages(spark, base)), F.col("error").isNull(),
                     "partition", "offset", "key", "id", "language")
    e = enrich_lookup(d, tables.transcripts(spark, base))
    return e.select("partition", "offset", "key", "id", "language", "matched", "textCommand", "probability")


def unmatched_lookup_ids(spark: SparkSession, base: str) -> DataFrame:
    """Command ids with no known transcript, with their valid-record counts.

    Counts are pre-aggregated per id before the anti join, so the join
    shuffles one row per distinct id rather than one per record.
    """
    d = decode_messages(tables.voice_messages(spark, base))
    per_id = (select_where(d, F.col("error").isNull() & F.col("id").isNotNull(), "id")
              .groupBy("id").agg(F.count(F.lit(1)).alias("records")))
    known = tables.transcripts(spark, base).select("id")
    return per_id.join(known, "id", "left_anti").select("id", "records")


def run_routing_job(messages: DataFrame, out_dir: str, transcribe: Transcribe | None = None,
                    translator=None, on_error: str = "quarantine", mode: str = "errorifexists",
                    carry: tuple[str, ...] = ()) -> str:
    """Run the batch routing job and write its outputs under ``out_dir``.

    One write pass feeds every destination: ``destination=recognized-commands``,
    ``destination=unrecognized-commands`` and ``destination=quarantine``.
    With ``on_error="fail"`` the first invalid record aborts the job instead.
    ``mode`` is the write mode: by default an existing output is an error, so
    a rerun never duplicates results; ``"overwrite"`` replaces it. ``carry`` names further columns to
    write beside each message (see ``route_records``).
    """
    from voxflow.sources import sinks
    labelled = apply_error_policy(route_records(decode_messages(messages), transcribe, translator, carry=carry), on_error)
    sinks.write_routed(sinks.routed_messages(labelled, carry=carry), out_dir, mode)
    return out_dir


def _run(spark: SparkSession, messages: DataFrame, job: str, on_error: str = "quarantine",
         transcribe: Transcribe | None = None) -> str:
    from voxflow.session import new_run_dir
    return run_routing_job(messages, new_run_dir(spark, job), transcribe=transcribe, on_error=on_error)


def _read_results(spark: SparkSession, out: str) -> DataFrame:
    from voxflow.sources import sinks
    return sinks.decode_routed_results(sinks.read_destination(spark, out))


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    from voxflow.sources import sinks
    q = sinks.read_destination(spark, out, schemas.QUARANTINE_DESTINATION)
    return q.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
                    codec.utf8_text(F.col("key")).alias("key"), "value", "reason")


def route_voice_commands(spark: SparkSession, base: str) -> DataFrame:
    """The whole batch job: publish both result topics (and quarantine), read results back."""
    return _read_results(spark, _run(spark, tables.voice_messages(spark, base), "route_voice_commands"))


def fail_on_invalid_record(spark: SparkSession, base: str) -> DataFrame:
    """The routing job under the failing error policy: an invalid record aborts the run."""
    out = _run(spark, tables.voice_messages(spark, base), "fail_on_invalid_record", on_error="fail")
    return _read_results(spark, out)


def quarantine_voice_messages(spark: SparkSession, base: str) -> DataFrame:
    """Run the routing job and read back its quarantine destination: every record set aside."""
    return read_quarantine(spark, _run(spark, tables.voice_messages(spark, base), "quarantine_voice_messages"))


def routed_sink(spark: SparkSession, base: str) -> DataFrame:
    """Routed results written through the one-pass routed sink, read back as messages."""
    from voxflow.session import new_run_dir
    from voxflow.sources import sinks
    out = run_routing_job(tables.voice_messages(spark, base), new_run_dir(spark, "routed_sink"))
    back = sinks.read_destination(spark, out).filter(F.col("destination").isin(*schemas.RESULT_TOPICS))
    return back.select(F.col("destination").alias("topic"), codec.utf8_text(F.col("key")).alias("key"),
                       codec.utf8_text(F.col("value")).alias("value"))


def unbatch_messages(messages: DataFrame) -> DataFrame:
    """Flat-map each message into the commands it carries.

    An object value yields one command at position 0; a top-level array one
    per element at its index. Non-object elements, elements breaking the
    command field rules, and any other value yield nothing. Audio may be null.
    """
    base = messages.select("partition", "offset", codec.utf8_text(F.col("key")).alias("key"), "value")
    base = codec.with_document(base, "value", "_doc")
    doc, closed = F.col("_doc"), F.is_valid_utf8(F.col("value"))
    as_object = F.try_variant_get(doc, "$", "map<string,variant>")
    as_array = F.try_variant_get(doc, "$", "array<variant>")
    elements = F.when(closed & as_object.isNotNull(), F.array(doc)).when(closed, as_array)
    exploded = transforms.flat_map(base.select("partition", "offset", "key", elements.alias("_elements")),
                                   F.col("_elements"), "element").drop("_elements")
    decoded = codec.decode_command_elements(exploded, "element", require_audio=False)
    return select_where(decoded, F.col("error").isNull(),
                        "partition", "offset", F.col("position").cast("int").alias("position"), "key",
                        "id", "audio", "audioCodec", "language")


def unbatch_array_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every command carried by the input topic, arrays flattened to one row per element."""
    return unbatch_messages(tables.voice_messages(spark, base))
