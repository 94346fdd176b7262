"""Streams read a table stored as one file and one stored as a folder of files alike."""

import pytest

from voxflow.functions import codec
from voxflow.streaming import jobs


@pytest.mark.parametrize("job", [jobs.stream_voice_source, jobs.route_voice_commands_stream, jobs.dedupe_retried_messages_stream])
def test_folder_table_gives_the_same_rows(spark, small, tmp_path, job):
    messages = spark.read.parquet(f"{small}/voice_messages.parquet")
    messages.repartition(3).write.parquet(f"{tmp_path}/voice_messages.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    found = rows(job(spark, str(tmp_path)))
    assert found and found == rows(job(spark, small))


def test_base64_with_a_final_line_break_is_not_accepted():
    import re
    pattern = codec._BASE64_CHARS.replace(r"\z", r"\Z")
    assert re.search(pattern, "QUJD") and not re.search(pattern, "QUJ\n")


@pytest.mark.parametrize("job", [jobs.follow_result_topics, jobs.latest_result_per_command])
def test_folder_of_results_gives_the_same_rows(spark, small, tmp_path, job):
    spark.read.parquet(f"{small}/parsed_messages.parquet").repartition(3).write.parquet(f"{tmp_path}/parsed_messages.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    found = rows(job(spark, str(tmp_path)))
    assert found and found == rows(job(spark, small))
