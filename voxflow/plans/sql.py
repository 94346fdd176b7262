"""DuckDB SQL stating what each query returns, over the tables as views.

These statements are an independent restatement of the jobs: they decode
JSON with DuckDB's own JSON functions and route with plain CASE logic, so
a test that compares a Spark job with its statement checks both. Each
statement is built from shared common table expressions: ``DECODED``
(input records with command fields or an error), ``ROUTED`` (every input
record with its outcome and published fields) and ``RESULTS`` (the valid
records of both result topics).
"""

from __future__ import annotations

# Input records decoded strictly: one JSON object with known fields of string
# or null type, standard Base64 audio; the first failed rule names the error.
DECODED_CTE = r"""
src AS (
  SELECT "partition", "offset", "timestamp", "value",
         CASE WHEN "key" IS NULL THEN NULL ELSE decode("key") END AS "key",
         try(decode("value")) AS txt
  FROM voice_messages),
js AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt)
                  AND regexp_matches(txt, '\}[ \t\r\n]*$') THEN CAST(txt AS JSON) END AS j,
         CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(CAST(txt AS JSON)) END AS jtype
  FROM src),
chk AS (
  SELECT *, CASE WHEN jtype = 'OBJECT' THEN json_extract_string(j, '$.audio') END AS audio_text FROM js),
decoded AS (
  SELECT "partition", "offset", "timestamp", "value", "key",
    CASE
      WHEN "value" IS NULL OR octet_length("value") = 0 THEN 'no_record'
      WHEN jtype = 'NULL' THEN 'no_record'
      WHEN j IS NULL OR jtype <> 'OBJECT' THEN 'malformed'
      WHEN len(list_filter(json_keys(j), lambda k: k NOT IN ('id', 'audio', 'audioCodec', 'language'))) > 0
        THEN 'unknown_field'
      WHEN coalesce(json_type(j, '$.id'), 'NULL') NOT IN ('VARCHAR', 'NULL')
        OR coalesce(json_type(j, '$.audio'), 'NULL') NOT IN ('VARCHAR', 'NULL')
        OR coalesce(json_type(j, '$.audioCodec'), 'NULL') NOT IN ('VARCHAR', 'NULL')
        OR coalesce(json_type(j, '$.language'), 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 'bad_type'
      WHEN audio_text IS NOT NULL AND NOT (regexp_full_match(audio_text, '[A-Za-z0-9+/]*={0,2}')
                                           AND length(audio_text) % 4 = 0) THEN 'bad_base64'
      WHEN audio_text IS NULL THEN 'null_audio'
    END AS error, j, audio_text
  FROM chk),
commands AS (
  SELECT "partition", "offset", "timestamp", "value", "key", error,
         CASE WHEN error IS NULL THEN json_extract_string(j, '$.id') END AS id,
         CASE WHEN error IS NULL THEN from_base64(audio_text) END AS audio,
         CASE WHEN error IS NULL THEN json_extract_string(j, '$.audioCodec') END AS "audioCodec",
         CASE WHEN error IS NULL THEN json_extract_string(j, '$.language') END AS "language"
  FROM decoded)"""

# The stub transcriber (bytes 5-6 two ASCII digits = confidence in hundredths,
# bytes 7.. the text) and the routing rules, applied to every input record.
ROUTED_CTE = DECODED_CTE + r""",
heard AS (
  SELECT *, octet_length(audio) AS audio_bytes,
         CASE WHEN error IS NULL AND octet_length(audio) > 10
               AND regexp_full_match(substr(hex(audio), 9, 4), '3[0-9]3[0-9]')
              THEN CAST(CAST(substr(hex(audio), 10, 1) AS INTEGER) * 10
                        + CAST(substr(hex(audio), 12, 1) AS INTEGER) AS DOUBLE) / CAST(100 AS DOUBLE)
         END AS h_prob
  FROM commands),
heard2 AS (
  SELECT *, CASE WHEN h_prob IS NOT NULL THEN try(decode(unhex(substr(hex(audio), 13)))) END AS h_text
  FROM heard),
routed AS (
  SELECT *,
    CASE WHEN error IS NOT NULL THEN 'quarantined'
         WHEN audio_bytes <= 10 THEN 'dropped_short'
         WHEN h_prob IS NULL THEN 'quarantined'
         WHEN NOT (h_prob > 0.85) THEN 'unrecognized'
         WHEN "language" IS NULL THEN 'quarantined'
         WHEN starts_with("language", 'en') THEN 'recognized_english'
         ELSE 'recognized_translated' END AS outcome,
    CASE WHEN error IS NOT NULL THEN error
         WHEN audio_bytes <= 10 THEN NULL
         WHEN h_prob IS NULL THEN 'null_probability'
         WHEN h_prob > 0.85 AND "language" IS NULL THEN 'null_language' END AS reason
  FROM heard2),
published AS (
  SELECT *,
    CASE WHEN outcome IN ('recognized_english', 'recognized_translated') THEN 'recognized-commands'
         WHEN outcome = 'unrecognized' THEN 'unrecognized-commands' END AS topic,
    CASE WHEN outcome = 'recognized_translated' THEN '[' || "language" || '] ' || h_text
         ELSE h_text END AS out_text,
    CASE WHEN outcome = 'recognized_translated' THEN 'en-US' ELSE "language" END AS out_language
  FROM routed)"""

# Valid records of both result topics.
RESULTS_CTE = r"""
rsrc AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN "key" IS NULL THEN NULL ELSE decode("key") END AS "key",
         try(decode("value")) AS txt
  FROM parsed_messages WHERE topic IN ('recognized-commands', 'unrecognized-commands')),
rjs AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND regexp_matches(txt, '\}[ \t\r\n]*$')
                  AND json_type(CAST(txt AS JSON)) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
  FROM rsrc),
rok AS (
  SELECT * FROM rjs
  WHERE j IS NOT NULL
    AND len(list_filter(json_keys(j), lambda k: k NOT IN ('id', 'textCommand', 'probability', 'language'))) = 0
    AND coalesce(json_type(j, '$.id'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(j, '$.textCommand'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(j, '$.language'), 'NULL') IN ('VARCHAR', 'NULL')
    AND (coalesce(json_type(j, '$.probability'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         OR json_extract(j, '$.probability') IS NULL)),
results AS (
  SELECT topic, "partition", "offset", "timestamp", "key",
         json_extract_string(j, '$.id') AS id,
         json_extract_string(j, '$.textCommand') AS "textCommand",
         CASE WHEN regexp_matches(txt, '"probability"\s*:\s*NaN') THEN CAST('NaN' AS DOUBLE)
              ELSE CAST(json_extract(j, '$.probability') AS DOUBLE) END AS probability,
         json_extract_string(j, '$.language') AS "language"
  FROM rok)"""


def with_ctes(cte: str, body: str) -> str:
    """A statement made of common table expressions and a final SELECT."""
    return "WITH " + cte.strip() + "\n" + body.strip()


DECODE_VOICE_MESSAGES = with_ctes(DECODED_CTE, """
SELECT "partition", "offset", "key", id, audio, "audioCodec", "language", error FROM commands""")

FILTER_PAYLOAD = with_ctes(DECODED_CTE, """
SELECT "partition", "offset", "key", id, audio, "audioCodec", "language" FROM commands
WHERE error IS NULL AND octet_length(audio) > 10""")

REKEY_COMMANDS_BY_ID = with_ctes(DECODED_CTE, """
SELECT "partition", "offset", id AS "key", id, audio, "audioCodec", "language" FROM commands
WHERE error IS NULL""")

TRANSCRIBE_COMMANDS = with_ctes(ROUTED_CTE, """
SELECT "partition", "offset", "key", id, h_text AS "textCommand", h_prob AS probability, "language"
FROM published WHERE error IS NULL AND audio_bytes > 10""")

ROUTE_CONFIDENCE = with_ctes(ROUTED_CTE, """
SELECT "partition", "offset", id, h_prob AS probability,
       CASE WHEN h_prob > 0.85 THEN 'branches-recognized' ELSE 'branches-not-recognized' END AS branch
FROM published WHERE error IS NULL AND audio_bytes > 10 AND h_prob IS NOT NULL""")

ROUTE_LANGUAGE = with_ctes(ROUTED_CTE, """
SELECT "partition", "offset", id, "language",
       CASE WHEN starts_with("language", 'en') THEN 'lang-en' ELSE 'lang-other' END AS branch
FROM published WHERE error IS NULL AND audio_bytes > 10 AND h_prob > 0.85 AND "language" IS NOT NULL""")

ROUTE_LABELS = with_ctes(ROUTED_CTE, """
SELECT "partition", "offset", id,
       CASE WHEN h_prob IS NULL THEN 'error_null_probability'
            WHEN NOT (h_prob > 0.85) THEN 'branches-not-recognized'
            WHEN "language" IS NULL THEN 'error_null_language'
            WHEN starts_with("language", 'en') THEN 'lang-en' ELSE 'lang-other' END AS route
FROM published WHERE error IS NULL AND audio_bytes > 10""")

TRANSLATE_SELECTED = with_ctes(ROUTED_CTE, """
SELECT "partition", "offset", "key", id, out_text AS "textCommand", h_prob AS probability,
       out_language AS "language"
FROM published WHERE outcome = 'recognized_translated'""")

ROUTE_VOICE_COMMANDS = with_ctes(ROUTED_CTE, """
SELECT topic, "key", "partition", "offset", id, out_text AS "textCommand", h_prob AS probability,
       out_language AS "language"
FROM published WHERE topic IS NOT NULL""")

RECOGNIZED_COMMANDS = with_ctes(ROUTED_CTE, """
SELECT "key", "partition", "offset", id, out_text AS "textCommand", h_prob AS probability,
       out_language AS "language"
FROM published WHERE topic = 'recognized-commands'""")

UNRECOGNIZED_COMMANDS = with_ctes(ROUTED_CTE, """
SELECT "key", "partition", "offset", id, out_text AS "textCommand", h_prob AS probability,
       out_language AS "language"
FROM published WHERE topic = 'unrecognized-commands'""")

REPLAY_FROM_TIMESTAMP = with_ctes(ROUTED_CTE, """
SELECT topic, "key", "partition", "offset", id, out_text AS "textCommand", h_prob AS probability,
       out_language AS "language"
FROM published WHERE topic IS NOT NULL
  AND "timestamp" >= TIMESTAMPTZ '2026-03-08 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-15 00:00:00+00'""")

QUARANTINE_VOICE_MESSAGES = with_ctes(ROUTED_CTE, """
SELECT "partition", "offset", "key", "value", reason FROM published WHERE outcome = 'quarantined'""")

OUTCOME_PER_RECORD = with_ctes(ROUTED_CTE, """
SELECT "partition", "offset", outcome, reason FROM published""")

ROUTING_OUTCOME_COUNTS = with_ctes(ROUTED_CTE, """
SELECT o.outcome, CAST(count(p.outcome) AS BIGINT) AS records
FROM (VALUES ('quarantined'), ('dropped_short'), ('unrecognized'), ('recognized_english'),
             ('recognized_translated')) AS o(outcome)
LEFT JOIN published p ON p.outcome = o.outcome
GROUP BY o.outcome""")

OUTCOME_COUNTS_BY_LANGUAGE = with_ctes(ROUTED_CTE, """
SELECT "language", count(*) AS records,
       count(*) FILTER (WHERE outcome = 'dropped_short') AS dropped_short,
       count(*) FILTER (WHERE outcome = 'unrecognized') AS unrecognized,
       count(*) FILTER (WHERE outcome = 'recognized_english') AS recognized_english,
       count(*) FILTER (WHERE outcome = 'recognized_translated') AS recognized_translated,
       count(*) FILTER (WHERE outcome = 'quarantined') AS quarantined
FROM published WHERE error IS NULL GROUP BY "language" """)

DEVICE_DAILY_OUTCOMES = with_ctes(ROUTED_CTE, """
SELECT "key", CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE outcome = 'quarantined') AS quarantined,
       count(*) FILTER (WHERE outcome = 'dropped_short') AS dropped_short,
       count(*) FILTER (WHERE outcome = 'unrecognized') AS unrecognized,
       count(*) FILTER (WHERE outcome IN ('recognized_english', 'recognized_translated')) AS recognized
FROM published GROUP BY 1, 2""")

RECOGNITION_RATE_HOURLY = with_ctes(ROUTED_CTE, """
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS transcribed,
       count(*) FILTER (WHERE h_prob > 0.85) AS recognized,
       (count(*) FILTER (WHERE h_prob > 0.85)) / count(*) AS recognized_share
FROM published WHERE error IS NULL AND audio_bytes > 10 GROUP BY 1""")

THRESHOLD_SENSITIVITY = with_ctes(ROUTED_CTE, """
SELECT t.threshold, count(p.h_prob) FILTER (WHERE p.h_prob > t.threshold) AS recognized,
       count(p.h_prob) FILTER (WHERE NOT (p.h_prob > t.threshold)) AS unrecognized
FROM (VALUES (0.50::DOUBLE), (0.55::DOUBLE), (0.60::DOUBLE), (0.65::DOUBLE), (0.70::DOUBLE),
             (0.75::DOUBLE), (0.80::DOUBLE), (0.85::DOUBLE), (0.90::DOUBLE), (0.95::DOUBLE)) AS t(threshold)
LEFT JOIN (SELECT h_prob FROM published WHERE error IS NULL AND audio_bytes > 10 AND h_prob IS NOT NULL
           AND NOT isnan(h_prob)) p ON TRUE
GROUP BY t.threshold""")

LANGUAGE_TAG_AUDIT = with_ctes(ROUTED_CTE, """
SELECT "language", count(*) AS records,
       CASE WHEN "language" IS NULL THEN NULL WHEN starts_with("language", 'en') THEN 'lang-en'
            ELSE 'lang-other' END AS route
FROM published WHERE error IS NULL AND audio_bytes > 10 AND h_prob > 0.85 GROUP BY "language" """)

TRANSLATION_VOLUME_DAILY = with_ctes(ROUTED_CTE, """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, "language", count(*) AS translated
FROM published WHERE outcome = 'recognized_translated' GROUP BY 1, 2""")

LOW_CONFIDENCE_TOP_TEXTS = with_ctes(ROUTED_CTE, """
SELECT CAST(row_number() OVER (ORDER BY records DESC, "textCommand" COLLATE "C" ASC) AS INTEGER) AS rank,
       "textCommand", records
FROM (SELECT out_text AS "textCommand", count(*) AS records FROM published
      WHERE topic = 'unrecognized-commands' AND out_text IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 20""")

REUSED_COMMAND_IDS = with_ctes(DECODED_CTE, """
SELECT id, count(*) AS records, count(DISTINCT audio) AS distinct_audio
FROM commands WHERE error IS NULL AND id IS NOT NULL GROUP BY id HAVING count(DISTINCT audio) >= 2""")

SHORT_CLIP_DEVICES = with_ctes(DECODED_CTE, """
SELECT CAST(row_number() OVER (ORDER BY short_records DESC, "key" COLLATE "C" ASC) AS INTEGER) AS rank,
       "key", short_records, records, short_records / records AS short_share
FROM (SELECT "key", count(*) FILTER (WHERE octet_length(audio) <= 10) AS short_records, count(*) AS records
      FROM commands WHERE error IS NULL AND "key" IS NOT NULL GROUP BY "key")
WHERE short_records >= 1 ORDER BY rank LIMIT 20""")

QUARANTINE_REASON_COUNTS = with_ctes(ROUTED_CTE, """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, reason, count(*) AS records
FROM published WHERE outcome = 'quarantined' GROUP BY 1, 2""")

PAYLOAD_SIZE_HISTOGRAM = with_ctes(DECODED_CTE, """
SELECT b.bucket, count(c.n) AS records
FROM (VALUES ('0', 0, 0), ('1-10', 1, 10), ('11-100', 11, 100), ('101-1000', 101, 1000),
             ('1001-10000', 1001, 10000), ('10001+', 10001, 9223372036854775807)) AS b(bucket, lo, hi)
LEFT JOIN (SELECT octet_length(audio) AS n FROM commands WHERE error IS NULL) c ON c.n BETWEEN b.lo AND b.hi
GROUP BY b.bucket""")

TOP_MESSAGE_KEYS = r"""
SELECT CAST(row_number() OVER (ORDER BY records DESC, k ASC) AS INTEGER) AS rank,
       decode(k) AS "key", records, records / (SELECT count(*) FROM voice_messages) AS share
FROM (SELECT "key" AS k, count(*) AS records FROM voice_messages WHERE "key" IS NOT NULL GROUP BY "key")
ORDER BY rank LIMIT 10"""

PARTITION_OFFSET_RANGES = r"""
SELECT "partition", count(DISTINCT "offset") AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM voice_messages GROUP BY "partition" """

LATE_ARRIVAL_REPORT = r"""
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM voice_messages),
l AS (
  SELECT "partition", "offset",
         greatest(coalesce(epoch_us(max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us("timestamp"), 0), 0) AS late_us
  FROM d)
SELECT "partition", count(*) AS records, count(*) FILTER (WHERE late_us > 3600000000) AS late_records,
       max(late_us) / 1e6 AS max_lateness_seconds
FROM l GROUP BY "partition" """

RETRY_DUPLICATES = r"""
WITH d AS (SELECT DISTINCT "key", "value", "timestamp", "partition", "offset" FROM voice_messages)
SELECT min(struct_pack(p := "partition", o := "offset")).p AS first_partition,
       min(struct_pack(p := "partition", o := "offset")).o AS first_offset,
       CASE WHEN "key" IS NULL THEN NULL ELSE decode("key") END AS "key", "timestamp",
       CAST(octet_length("value") AS BIGINT) AS value_bytes, count(*) AS copies
FROM d GROUP BY "key", "value", "timestamp" HAVING count(*) >= 2"""

DEDUPE_RETRIED_MESSAGES = r"""
SELECT "key", "value", arg_min(topic, ("partition", "offset")) AS topic,
       min(("partition", "offset"))[1] AS "partition", min(("partition", "offset"))[2] AS "offset",
       "timestamp", arg_min("timestampType", ("partition", "offset")) AS "timestampType"
FROM voice_messages GROUP BY "key", "value", "timestamp" """

ENRICH_LOOKUP = with_ctes(DECODED_CTE, """
SELECT c."partition", c."offset", c."key", c.id, c."language", t.id IS NOT NULL AS matched,
       CASE WHEN t.id IS NOT NULL THEN t."textCommand" ELSE 'call john' END AS "textCommand",
       CASE WHEN t.id IS NOT NULL THEN t.probability ELSE 0.37 END AS probability
FROM commands c LEFT JOIN transcripts t ON c.id = t.id
WHERE c.error IS NULL""")

UNMATCHED_LOOKUP_IDS = with_ctes(DECODED_CTE, """
SELECT id, count(*) AS records FROM commands
WHERE error IS NULL AND id IS NOT NULL AND id NOT IN (SELECT id FROM transcripts WHERE id IS NOT NULL)
GROUP BY id""")

ROUTE_COMMANDS_BY_LOOKUP = with_ctes(DECODED_CTE, """,
lk AS (
  SELECT c.*, octet_length(c.audio) AS audio_bytes,
         CASE WHEN t.id IS NOT NULL THEN t."textCommand" ELSE 'call john' END AS h_text,
         CASE WHEN t.id IS NOT NULL THEN t.probability ELSE 0.37 END AS h_prob
  FROM commands c LEFT JOIN transcripts t ON c.id = t.id
  WHERE c.error IS NULL AND octet_length(c.audio) > 10)
SELECT CASE WHEN h_prob > 0.85 AND NOT isnan(h_prob) THEN 'recognized-commands' ELSE 'unrecognized-commands' END AS topic,
       "key", "partition", "offset", id,
       CASE WHEN h_prob > 0.85 AND NOT isnan(h_prob) AND NOT starts_with("language", 'en')
            THEN '[' || "language" || '] ' || h_text ELSE h_text END AS "textCommand",
       h_prob AS probability,
       CASE WHEN h_prob > 0.85 AND NOT isnan(h_prob) AND NOT starts_with("language", 'en') THEN 'en-US'
            ELSE "language" END AS "language"
FROM lk
WHERE h_prob IS NOT NULL AND NOT (h_prob > 0.85 AND NOT isnan(h_prob) AND "language" IS NULL)""")

READ_RESULT_TOPICS = with_ctes(RESULTS_CTE, """
SELECT topic, "partition", "offset", "timestamp", "key", id, "textCommand", probability, "language"
FROM results""")

RECOGNIZED_BELOW_THRESHOLD = with_ctes(RESULTS_CTE, """
SELECT "partition", "offset", id, probability, "language" FROM results
WHERE topic = 'recognized-commands' AND NOT coalesce(probability > 0.85 AND NOT isnan(probability), FALSE)""")

IDS_IN_BOTH_TOPICS = with_ctes(RESULTS_CTE, """
SELECT id, count(*) FILTER (WHERE topic = 'recognized-commands') AS recognized_records,
       count(*) FILTER (WHERE topic = 'unrecognized-commands') AS unrecognized_records
FROM results WHERE id IS NOT NULL GROUP BY id
HAVING recognized_records > 0 AND unrecognized_records > 0""")

RESULT_TOPIC_HOURLY_COUNTS = with_ctes(RESULTS_CTE, """
SELECT topic, date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS records,
       count(*) FILTER (WHERE probability IS NULL OR isnan(probability)) AS missing_probability,
       avg(probability) FILTER (WHERE probability IS NOT NULL AND NOT isnan(probability)) AS mean_probability
FROM results GROUP BY 1, 2""")

CONFIDENCE_HISTOGRAM = with_ctes(RESULTS_CTE, """
SELECT topic,
       CASE WHEN probability IS NULL OR isnan(probability) OR probability < 0 OR probability > 1 THEN NULL
            ELSE (SELECT max(k / 20.0::DOUBLE) FROM range(0, 21) r(k) WHERE k / 20.0::DOUBLE <= probability)
       END AS bucket_low,
       count(*) AS records
FROM results GROUP BY 1, 2""")

# Clip files taken by name, with the id derived from the path (SHA-256 hex).
INGEST_AUDIO_FILES = r"""
SELECT path, sha256(path) AS id, content AS audio, 'FLAC' AS "audioCodec",
       CASE WHEN regexp_matches(path, '/lang=[^/]*/') THEN regexp_extract(path, '/lang=([^/]*)/', 1) END AS "language"
FROM audio_files
WHERE suffix(regexp_extract(path, '[^/]*$'), '.flac')
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.') AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')"""

EXPORT_COMMANDS_JSON = "SELECT id, audio, \"audioCodec\", \"language\" FROM (" + INGEST_AUDIO_FILES + ")"

# Flat-map: an object value is one command at position 0, a top-level array one
# per element; elements must be command objects (audio may be null).
UNBATCH_ARRAY_MESSAGES = r"""
WITH src AS (
  SELECT "partition", "offset", CASE WHEN "key" IS NULL THEN NULL ELSE decode("key") END AS "key",
         try(decode("value")) AS txt
  FROM voice_messages),
docs AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND regexp_matches(txt, '[}\]][ \t\r\n]*$')
                 THEN CAST(txt AS JSON) END AS j
  FROM src),
arrs AS (
  SELECT "partition", "offset", "key",
         CASE WHEN json_type(j) = 'OBJECT' THEN [j]
              WHEN json_type(j) = 'ARRAY' THEN CAST(json_extract(j, '$[*]') AS JSON[]) END AS elems
  FROM docs WHERE j IS NOT NULL),
el AS (
  SELECT "partition", "offset", "key", generate_subscripts(elems, 1) - 1 AS position, unnest(elems) AS e
  FROM arrs),
ok AS (
  SELECT * FROM el
  WHERE json_type(e) = 'OBJECT'
    AND len(list_filter(json_keys(e), lambda k: k NOT IN ('id', 'audio', 'audioCodec', 'language'))) = 0
    AND coalesce(json_type(e, '$.id'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(e, '$.audio'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(e, '$.audioCodec'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(e, '$.language'), 'NULL') IN ('VARCHAR', 'NULL')
    AND (json_extract_string(e, '$.audio') IS NULL
         OR (regexp_full_match(json_extract_string(e, '$.audio'), '[A-Za-z0-9+/]*={0,2}')
             AND length(json_extract_string(e, '$.audio')) % 4 = 0)))
SELECT "partition", "offset", CAST(position AS INTEGER) AS position, "key",
       json_extract_string(e, '$.id') AS id, from_base64(json_extract_string(e, '$.audio')) AS audio,
       json_extract_string(e, '$.audioCodec') AS "audioCodec", json_extract_string(e, '$.language') AS "language"
FROM ok"""

# Result-topic records that are not valid results, with the first failed rule.
QUARANTINE_RESULT_TOPICS = with_ctes(RESULTS_CTE, r"""
, allr AS (
  SELECT topic, "partition", "offset", "key", "value", try(decode("value")) AS txt
  FROM parsed_messages WHERE topic IN ('recognized-commands', 'unrecognized-commands')),
typed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(CAST(txt AS JSON)) END AS jtype,
         CASE WHEN txt IS NOT NULL AND json_valid(txt) AND regexp_matches(txt, '\}[ \t\r\n]*$')
              THEN CAST(txt AS JSON) END AS j
  FROM allr)
SELECT a.topic, a."partition", a."offset",
       CASE WHEN a."key" IS NULL THEN NULL ELSE decode(a."key") END AS "key", a."value",
       CASE WHEN a."value" IS NULL OR octet_length(a."value") = 0 THEN 'no_record'
            WHEN a.jtype = 'NULL' THEN 'no_record'
            WHEN a.j IS NULL OR a.jtype <> 'OBJECT' THEN 'malformed'
            WHEN len(list_filter(json_keys(a.j), lambda k: k NOT IN ('id', 'textCommand', 'probability', 'language'))) > 0
              THEN 'unknown_field'
            ELSE 'bad_type' END AS reason
FROM typed a
WHERE NOT EXISTS (SELECT 1 FROM results r
                  WHERE r.topic = a.topic AND r."partition" = a."partition" AND r."offset" = a."offset")""")

SERVICE_LOAD_HOURLY = with_ctes(ROUTED_CTE, """
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS transcriber_rows,
       count(*) FILTER (WHERE outcome = 'recognized_translated') AS translator_rows
FROM published WHERE error IS NULL AND audio_bytes > 10 GROUP BY 1""")

# Command files: arrays for '.json', one object per non-blank line for '.jsonl';
# a file is rejected whole for its first rule broken (malformed, unknown_field,
# bad_type, bad_base64), otherwise one row per element.
COMMAND_FILE_ELEMENTS_CTE = r"""
f AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS name,
         trim(regexp_replace(content, '^\x{FEFF}', ''), ' ' || chr(9) || chr(13) || chr(10)) AS text
  FROM command_files),
arr AS (
  SELECT path, CASE WHEN text = '' THEN CAST([] AS JSON[])
                    WHEN json_valid(text) AND ends_with(text, ']') AND json_type(CAST(text AS JSON)) = 'ARRAY'
                      THEN CAST(json_extract(CAST(text AS JSON), '$[*]') AS JSON[]) END AS elems
  FROM f WHERE suffix(name, '.json')),
lin AS (
  SELECT path, list_transform(
           list_filter(string_split_regex(text, '\r?\n'), lambda l: NOT regexp_full_match(l, '[ \t\r]*')),
           lambda l: CASE WHEN json_valid(l) AND regexp_matches(l, '\}[ \t\r]*$') THEN CAST(l AS JSON) END) AS elems
  FROM f WHERE suffix(name, '.jsonl')),
allf AS (SELECT * FROM arr UNION ALL SELECT * FROM lin),
el AS (
  SELECT path, generate_subscripts(elems, 1) - 1 AS position, unnest(elems) AS e
  FROM allf WHERE elems IS NOT NULL),
er AS (
  SELECT path, position, e,
    CASE WHEN e IS NULL OR json_type(e) <> 'OBJECT' THEN 1
         WHEN len(list_filter(json_keys(e), lambda k: k NOT IN ('id', 'audio', 'audioCodec', 'language'))) > 0 THEN 2
         WHEN coalesce(json_type(e, '$.id'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(e, '$.audio'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(e, '$.audioCodec'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(e, '$.language'), 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 3
         WHEN json_extract_string(e, '$.audio') IS NOT NULL
          AND NOT (regexp_full_match(json_extract_string(e, '$.audio'), '[A-Za-z0-9+/]*={0,2}')
                   AND length(json_extract_string(e, '$.audio')) % 4 = 0) THEN 4 END AS r
  FROM el),
verdict AS (
  SELECT path, min(r) AS r FROM (SELECT path, r FROM er UNION ALL SELECT path, 1 FROM allf WHERE elems IS NULL)
  GROUP BY path HAVING min(r) IS NOT NULL)"""

SCAN_COMMAND_FILES = with_ctes(COMMAND_FILE_ELEMENTS_CTE, """
SELECT path, CAST(position AS INTEGER) AS position, json_extract_string(e, '$.id') AS id,
       from_base64(json_extract_string(e, '$.audio')) AS audio,
       json_extract_string(e, '$.audioCodec') AS "audioCodec", json_extract_string(e, '$.language') AS "language"
FROM er WHERE path NOT IN (SELECT path FROM verdict)""")

QUARANTINE_COMMAND_FILES = with_ctes(COMMAND_FILE_ELEMENTS_CTE, """
SELECT path, ['malformed', 'unknown_field', 'bad_type', 'bad_base64'][r] AS reason FROM verdict""")

ORACLES: dict[str, str] = {
    "decode_voice_messages": DECODE_VOICE_MESSAGES,
    "filter_payload": FILTER_PAYLOAD,
    "rekey_commands_by_id": REKEY_COMMANDS_BY_ID,
    "transcribe_commands": TRANSCRIBE_COMMANDS,
    "route_confidence": ROUTE_CONFIDENCE,
    "route_language": ROUTE_LANGUAGE,
    "route_labels": ROUTE_LABELS,
    "translate_selected": TRANSLATE_SELECTED,
    "route_voice_commands": ROUTE_VOICE_COMMANDS,
    "recognized_commands": RECOGNIZED_COMMANDS,
    "unrecognized_commands": UNRECOGNIZED_COMMANDS,
    "replay_from_timestamp": REPLAY_FROM_TIMESTAMP,
    "quarantine_voice_messages": QUARANTINE_VOICE_MESSAGES,
    "outcome_per_record": OUTCOME_PER_RECORD,
    "routing_outcome_counts": ROUTING_OUTCOME_COUNTS,
    "outcome_counts_by_language": OUTCOME_COUNTS_BY_LANGUAGE,
    "device_daily_outcomes": DEVICE_DAILY_OUTCOMES,
    "recognition_rate_hourly": RECOGNITION_RATE_HOURLY,
    "threshold_sensitivity": THRESHOLD_SENSITIVITY,
    "language_tag_audit": LANGUAGE_TAG_AUDIT,
    "translation_volume_daily": TRANSLATION_VOLUME_DAILY,
    "low_confidence_top_texts": LOW_CONFIDENCE_TOP_TEXTS,
    "reused_command_ids": REUSED_COMMAND_IDS,
    "short_clip_devices": SHORT_CLIP_DEVICES,
    "quarantine_reason_counts": QUARANTINE_REASON_COUNTS,
    "payload_size_histogram": PAYLOAD_SIZE_HISTOGRAM,
    "top_message_keys": TOP_MESSAGE_KEYS,
    "partition_offset_ranges": PARTITION_OFFSET_RANGES,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "retry_duplicates": RETRY_DUPLICATES,
    "dedupe_retried_messages": DEDUPE_RETRIED_MESSAGES,
    "enrich_lookup": ENRICH_LOOKUP,
    "unmatched_lookup_ids": UNMATCHED_LOOKUP_IDS,
    "route_commands_by_lookup": ROUTE_COMMANDS_BY_LOOKUP,
    "read_result_topics": READ_RESULT_TOPICS,
    "recognized_below_threshold": RECOGNIZED_BELOW_THRESHOLD,
    "ids_in_both_topics": IDS_IN_BOTH_TOPICS,
    "result_topic_hourly_counts": RESULT_TOPIC_HOURLY_COUNTS,
    "confidence_histogram": CONFIDENCE_HISTOGRAM,
    "transcribe_with_speech_model": TRANSCRIBE_COMMANDS,
    "translate_with_model": TRANSLATE_SELECTED,
    "unbatch_array_messages": UNBATCH_ARRAY_MESSAGES,
    "quarantine_result_topics": QUARANTINE_RESULT_TOPICS,
    "service_load_hourly": SERVICE_LOAD_HOURLY,
}
