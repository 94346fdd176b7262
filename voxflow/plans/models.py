"""Production transcription and translation with user-supplied models.

A model is any Python object built by a loader function on the executor
(once per task, so weights are loaded per Python worker, not per row) and
called on Arrow batches of up to ``spark.sql.execution.arrow.maxRecordsPerBatch``
rows. Jobs repartition before the model stage when the input has fewer
splits than the cluster has cores, since model inference, not I/O, bounds
these jobs.

``StandInSpeechModel`` and ``StandInTranslator`` reproduce the stub services
for stand-in clips; replace them with real models through the ``load``
arguments.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import schemas
from voxflow.operators import services
from voxflow.plans import routing as routing_plans
from voxflow.sources import tables


class StandInSpeechModel:
    """Reads the confidence digits and text that stand-in clips carry."""

    def transcribe(self, batch: pa.Table) -> pa.Table:
        return services.stub_transcribe_table(batch)


class StandInTranslator:
    """Prefixes the source tag and answers en-US."""

    def translate(self, batch: pa.Table) -> pa.Table:
        return services.stub_translate_table(batch)


def speech_service(load: Callable[[], object] = StandInSpeechModel) -> services.BatchService:
    """A transcription service backed by ``load().transcribe(table) -> table``."""
    def factory():
        model = load()
        return model.transcribe
    return services.BatchService(factory, schemas.COMMAND_FIELDS, schemas.PARSED)


def translation_service(load: Callable[[], object] = StandInTranslator) -> services.BatchService:
    """A translation service backed by ``load().translate(table) -> table``."""
    def factory():
        model = load()
        return model.translate
    return services.BatchService(factory, services.PARSED_OUT, schemas.PARSED)


def _spread(df: DataFrame, partitions: int | None) -> DataFrame:
    return df.repartition(partitions) if partitions else df


def transcribe_with_speech_model(spark: SparkSession, base: str, load: Callable[[], object] = StandInSpeechModel,
                                 partitions: int | None = None) -> DataFrame:
    """Run a speech model over every command clip that passes the size filter."""
    commands = _spread(routing_plans.filter_payload(spark, base), partitions)
    return routing_plans.transcribe_with(commands, speech_service(load))


def translate_with_model(spark: SparkSession, base: str, load: Callable[[], object] = StandInTranslator,
                         partitions: int | None = None) -> DataFrame:
    """Run a translation model over recognized non-English transcripts only.

    The routing labels are computed first; the model sees only rows
    labelled lang-other (a mask inside each batch, so no fork of the plan).
    """
    labelled = routing_plans.route_records(
        routing_plans.decode_messages(_spread(tables.voice_messages(spark, base), partitions)),
        translator=translation_service(load))
    return (labelled.filter(F.col("route") == schemas.BRANCH_LANG_OTHER)
            .select("partition", "offset", "key", "id", "textCommand", "probability", "language"))
