"""The streaming routing job with services and an error policy of the caller."""

import pytest
from helpers import clip, command_value, messages
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from voxflow.operators import services
from voxflow.plans.routing import service_transcriber
from voxflow.streaming import jobs


class Fixed(services.ColumnService):
    """Gives every record the same answer."""

    def __init__(self, text, probability, language):
        self.answer = {"textCommand": text, "probability": probability, "language": language}

    def outputs(self, fields):
        return {"id": F.col(fields["id"]), **{k: F.lit(v) for k, v in self.answer.items()}}


def route(spark, folder, values, **options):
    messages(spark, values).write.parquet(f"{folder}/in")
    jobs.run_to_end(jobs.start_routing(jobs.folder_messages(spark, f"{folder}/in"), f"{folder}/out",
                                       f"{folder}/checkpoint", **options))
    return [(r.topic, r.textCommand, r.language) for r in jobs.read_routed_results(spark, f"{folder}/out").collect()]


@pytest.mark.parametrize("probability, language, expected", [
    (0.9, "en-US", ("recognized-commands", "call home", "en-US")),
    (0.9, "es-AR", ("recognized-commands", "translated", "en-US")),
    (0.5, "en-US", ("unrecognized-commands", "call home", "en-US")),
])
def test_services_of_the_caller(spark, tmp_path, probability, language, expected):
    heard = service_transcriber(Fixed("call home", probability, language))
    rows = route(spark, tmp_path, [command_value("a", clip("10", "not read"))],
                 transcribe=heard, translator=Fixed("translated", probability, "en-US"))
    assert rows == [expected]


def test_short_clip_is_dropped(spark, tmp_path):
    assert route(spark, tmp_path, [command_value("a", b"fLaC90stop")]) == []


def test_bad_record_stops_the_stream(spark, tmp_path):
    with pytest.raises(StreamingQueryException, match="invalid record at partition 0 offset 1"):
        route(spark, tmp_path, [command_value("a", clip("90", "call home")), b"{"], on_error="fail")
