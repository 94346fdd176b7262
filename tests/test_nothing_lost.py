"""Large clips, repeated publishing and repeatable samples."""

import os
import subprocess
import sys

from voxflow.plans import reports
from voxflow.sources import tables


def test_long_clip_survives_decoding_and_export(tmp_path):
    # In a process of its own: a Spark session that has held such a clip doesn't give the memory back.
    job = os.path.join(os.path.dirname(os.path.abspath(__file__)), "long_clip.py")
    done = subprocess.run([sys.executable, job, str(tmp_path)], capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]


def test_samples_do_not_depend_on_the_split(spark, small):
    def drawn():
        stored = tables.draw(tables.voice_messages(spark, small), 0.2, 1)
        return sorted(map(tuple, stored.select("partition", "offset").collect()))
    whole, before = drawn(), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert drawn() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert 0.1 < len(whole) / tables.voice_messages(spark, small).count() < 0.3
    assert reports.sample_unrecognized_for_review(spark, small, 1.0).count() > 0
