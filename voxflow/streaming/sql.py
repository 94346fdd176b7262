"""DuckDB SQL stating what each streaming job returns once all input is processed.

A streaming job run to the end must equal its batch counterpart, so most
statements are the batch ones; see ``voxflow.plans.sql``.
"""

from __future__ import annotations

from voxflow.plans.sql import (DEDUPE_RETRIED_MESSAGES, INGEST_AUDIO_FILES, READ_RESULT_TOPICS, RESULTS_CTE,
                               ROUTE_VOICE_COMMANDS, with_ctes)

# The input topic read as a stream: every row of the table, unchanged.
STREAM_VOICE_SOURCE = r"""
SELECT "key", "value", topic, "partition", "offset", "timestamp", "timestampType" FROM voice_messages"""

LATEST_RESULT_PER_COMMAND = with_ctes(RESULTS_CTE, """
SELECT id, topic, "textCommand", probability, "language", "timestamp", "partition", "offset"
FROM results WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, topic DESC, "partition" DESC,
                                                    "offset" DESC) = 1""")

ORACLES: dict[str, str] = {
    "stream_voice_source": STREAM_VOICE_SOURCE,
    "route_voice_commands_stream": ROUTE_VOICE_COMMANDS,
    "resume_voice_commands": ROUTE_VOICE_COMMANDS,
    "ingest_audio_stream": INGEST_AUDIO_FILES,
    "follow_result_topics": READ_RESULT_TOPICS,
    "latest_result_per_command": LATEST_RESULT_PER_COMMAND,
    "dedupe_retried_messages_stream": DEDUPE_RETRIED_MESSAGES,
}
