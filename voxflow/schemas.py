"""Record schemas, topic names and routing labels shared by every job.

Every reader in the library binds its input to one of these schemas; nothing
is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names and the default routing parameters of the voice-command service.
INPUT_TOPIC = "voice-commands"
RECOGNIZED_TOPIC = "recognized-commands"
UNRECOGNIZED_TOPIC = "unrecognized-commands"
RESULT_TOPICS = (RECOGNIZED_TOPIC, UNRECOGNIZED_TOPIC)
QUARANTINE_DESTINATION = "quarantine"

THRESHOLD = 0.85          # a transcript is recognized when probability > THRESHOLD
MIN_AUDIO_BYTES = 10      # clips of this many bytes or fewer are dropped
ENGLISH_PREFIX = "en"     # case-sensitive prefix of language tags left untranslated

# Branch names of the two named splits (split prefix + branch name).
BRANCH_RECOGNIZED = "branches-recognized"
BRANCH_NOT_RECOGNIZED = "branches-not-recognized"
BRANCH_LANG_EN = "lang-en"
BRANCH_LANG_OTHER = "lang-other"
ROUTE_NULL_PROBABILITY = "error_null_probability"
ROUTE_NULL_LANGUAGE = "error_null_language"

# Per-record outcomes of the routing job.
OUTCOME_QUARANTINED = "quarantined"
OUTCOME_DROPPED = "dropped_short"
OUTCOME_UNRECOGNIZED = "unrecognized"
OUTCOME_ENGLISH = "recognized_english"
OUTCOME_TRANSLATED = "recognized_translated"
OUTCOMES = (OUTCOME_QUARANTINED, OUTCOME_DROPPED, OUTCOME_UNRECOGNIZED,
            OUTCOME_ENGLISH, OUTCOME_TRANSLATED)

# Decode errors, in the order they are checked.
ERR_NO_RECORD = "no_record"
ERR_MALFORMED = "malformed"
ERR_UNKNOWN_FIELD = "unknown_field"
ERR_BAD_TYPE = "bad_type"
ERR_BAD_BASE64 = "bad_base64"
ERR_NULL_AUDIO = "null_audio"
ERR_NULL_PROBABILITY = "null_probability"
ERR_NULL_LANGUAGE = "null_language"

COMMAND_FIELDS = ("id", "audio", "audioCodec", "language")
PARSED_FIELDS = ("id", "textCommand", "probability", "language")

# A message as it sits on a topic (the Kafka source/sink row layout).
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

COMMAND = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("audio", T.BinaryType()),
    T.StructField("audioCodec", T.StringType()),
    T.StructField("language", T.StringType()),
])

PARSED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("textCommand", T.StringType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("language", T.StringType()),
])

TRANSCRIPTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("textCommand", T.StringType()),
    T.StructField("probability", T.DoubleType()),
])

# One row per file, as Spark's binaryFile source lists a folder.
AUDIO_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# One row per file of JSON commands, read whole as text.
COMMAND_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

# One row per call to the transcription service.
TRANSCRIPTION_CALL = T.StructType([
    T.StructField("callId", T.LongType()),
    T.StructField("commandId", T.StringType()),
    T.StructField("modelVersion", T.StringType()),
    T.StructField("startTime", T.TimestampType()),
    T.StructField("endTime", T.TimestampType()),
    T.StructField("textCommand", T.StringType()),
    T.StructField("probability", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "voice_messages": MESSAGE,
    "parsed_messages": MESSAGE,
    "transcripts": TRANSCRIPTS,
    "audio_files": AUDIO_FILE,
    "command_files": COMMAND_FILE,
    "transcription_calls": TRANSCRIPTION_CALL,
}
