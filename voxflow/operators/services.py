"""Transcription and translation services applied to DataFrames.

A service turns one record into one record. Two kinds plug into the jobs:

* ``ColumnService``: the service is a set of Spark column expressions. It
  runs inside whole-stage codegen with no Python hop; the stub services and
  the transcript lookup are of this kind.
* ``BatchService``: a user-supplied Python client (a speech or translation
  model, a remote API) built once per task by a factory and called on Arrow
  record batches through ``mapInArrow``.

Both kinds take a mask column: rows outside the mask never reach the
service, and the plan stays linear (no fork and union), so every row is sent
to the service at most once per job run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxflow import schemas

PARSED_OUT = ("id", "textCommand", "probability", "language")


class ColumnService:
    """A service written as column expressions over the input fields.

    ``outputs`` receives the names of the columns holding each input field
    and returns one column expression per output field.
    """

    def outputs(self, fields: dict[str, str]) -> dict[str, Column]:
        raise NotImplementedError


class BatchService:
    """A Python service called on Arrow batches inside the executors.

    ``factory`` is called once per task and returns a client; the client takes
    a ``pyarrow.Table`` of input fields and returns a table of output fields
    with the same number of rows, in the same order.
    """

    def __init__(self, factory: Callable[[], Callable[[pa.Table], pa.Table]],
                 inputs: tuple[str, ...], outputs: T.StructType):
        self.factory = factory
        self.inputs = inputs
        self.outputs = outputs


class StubTranscriber(ColumnService):
    """Test stand-in for speech recognition over stand-in clips.

    A clip is ``fLaC`` + two ASCII digits (confidence in hundredths) + UTF-8
    text. probability is the digits / 100, null when they are not digits;
    textCommand is the rest of the clip (null with a null probability); id
    and language are copied from the command.
    """

    def outputs(self, fields):
        digits = f"CAST(substring(`{fields['audio']}`, 5, 2) AS STRING)"
        prob = f"CASE WHEN {digits} RLIKE '^[0-9]{{2}}$' THEN CAST({digits} AS INT) / 100.0D END"
        text = f"CASE WHEN ({prob}) IS NOT NULL THEN make_valid_utf8(CAST(substring(`{fields['audio']}`, 7) AS STRING)) END"
        return {"id": F.col(fields["id"]), "textCommand": F.expr(text), "probability": F.expr(prob),
                "language": F.col(fields["language"])}


class StubTranslator(ColumnService):
    """Test stand-in for translation: prefixes the source tag, answers en-US."""

    def outputs(self, fields):
        return {"id": F.col(fields["id"]),
                "textCommand": F.expr(f"concat('[', `{fields['language']}`, '] ', `{fields['textCommand']}`)"),
                "probability": F.col(fields["probability"]),
                "language": F.lit("en-US")}


class FixedTranslator(ColumnService):
    """A translator that gives the same text for every command and leaves all else as it is."""

    def __init__(self, text: str):
        self.text = text

    def outputs(self, fields):
        return {**{name: F.col(column) for name, column in fields.items()}, "textCommand": F.lit(self.text)}


def stub_transcribe_table(table: pa.Table) -> pa.Table:
    """The stub transcriber as a batch client (same answers as StubTranscriber)."""
    audio = table.column("audio").to_pylist()
    ids = table.column("id")
    langs = table.column("language")
    texts, probs = [], []
    for clip in audio:
        d = clip[4:6] if clip is not None else b""
        if len(d) == 2 and d.isdigit() and d.isascii():
            probs.append(int(d) / 100.0)
            texts.append(clip[6:].decode("utf-8", errors="replace"))
        else:
            probs.append(None)
            texts.append(None)
    return pa.table({"id": ids, "textCommand": pa.array(texts, pa.string()),
                     "probability": pa.array(probs, pa.float64()), "language": langs})


def stub_translate_table(table: pa.Table) -> pa.Table:
    """The stub translator as a batch client (same answers as StubTranslator)."""
    text = pc.binary_join_element_wise("[", table.column("language"), "] ", table.column("textCommand"), "")
    return pa.table({"id": table.column("id"), "textCommand": text,
                     "probability": table.column("probability"),
                     "language": pa.array(["en-US"] * table.num_rows, pa.string())})


def _parsed_struct() -> T.StructType:
    return T.StructType([f for f in schemas.PARSED.fields])


def stub_batch_transcriber() -> BatchService:
    """The stand-in transcriber as an Arrow-batch service (for checking the batch path)."""
    return BatchService(lambda: stub_transcribe_table, schemas.COMMAND_FIELDS, _parsed_struct())


def stub_batch_translator() -> BatchService:
    """The stand-in translator as an Arrow-batch service (for checking the batch path)."""
    return BatchService(lambda: stub_translate_table, PARSED_OUT, _parsed_struct())


def apply_service(df: DataFrame, service: ColumnService | BatchService,
                  inputs: dict[str, str], mask: Column | None = None,
                  prefix: str = "", drop: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``service`` to the rows selected by ``mask``.

    ``inputs`` maps the service's field names to columns of ``df``. The
    outputs are added as ``prefix + name``; for rows outside the mask they
    are null. Every other column passes through unchanged, but for those in
    ``drop``: payloads that nothing needs after the service has read them.
    """
    if isinstance(service, ColumnService):
        outs = service.outputs(dict(inputs))
        cols = [(F.when(mask, c) if mask is not None else c).alias(prefix + n) for n, c in outs.items()]
        return df.select(*[c for c in df.columns if c not in drop], *cols)
    return _apply_batch_service(df, service, inputs, mask, prefix, drop)


def _apply_batch_service(df: DataFrame, service: BatchService, inputs: dict[str, str],
                         mask: Column | None, prefix: str, drop: tuple[str, ...]) -> DataFrame:
    from voxflow.session import ship_package
    ship_package(df.sparkSession)
    mask_col = "_service_mask"
    staged = df.withColumn(mask_col, F.coalesce(mask, F.lit(False)) if mask is not None else F.lit(True))
    out_fields = [T.StructField(prefix + f.name, f.dataType, True) for f in service.outputs.fields]
    out_schema = T.StructType([f for f in df.schema.fields if f.name not in drop] + out_fields)
    factory, names = service.factory, [(n, inputs[n]) for n in service.inputs]
    out_types = [f.dataType for f in service.outputs.fields]
    keep = [c for c in df.columns if c not in drop]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = factory()
        from pyspark.sql.pandas.types import to_arrow_type
        arrow_types = [to_arrow_type(t) for t in out_types]
        for batch in batches:
            selected = batch.column(mask_col)
            idx = pc.indices_nonzero(selected)
            outputs: list[pa.Array] = []
            if len(idx) > 0:
                sub = pa.table({n: batch.column(c).take(idx) for n, c in names})
                answer = client(sub)
                if answer.num_rows != len(idx):
                    raise ValueError("service returned a different number of rows")
                # Scatter the answers back to their rows; unmasked rows get nulls.
                pos = pc.cumulative_sum(pc.cast(selected, pa.int64())) if batch.num_rows else None
                gather = pc.if_else(selected, pc.subtract(pos, 1), pa.scalar(None, pa.int64()))
                for f, at in zip(service.outputs.fields, arrow_types):
                    col = answer.column(f.name).combine_chunks().cast(at)
                    outputs.append(col.take(gather))
            else:
                outputs = [pa.nulls(batch.num_rows, at) for at in arrow_types]
            cols = [batch.column(c) for c in keep] + outputs
            yield pa.RecordBatch.from_arrays(cols, schema=None, names=out_schema.names)

    return staged.mapInArrow(run, out_schema)
