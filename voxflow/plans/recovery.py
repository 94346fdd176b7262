"""Second chances for messages that the routing job set aside.

Many quarantined messages are producer mistakes that can still be read: an extra field, commands sent as
one array, audio as a list of numbers. They are repaired and routed like any other command.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import schemas
from voxflow.functions import codec
from voxflow.functions.plan import fence
from voxflow.plans import routing
from voxflow.session import new_run_dir
from voxflow.sources import sinks, tables

CARRY = "position int"


def _get(name: str, kind: str = "string") -> str:
    return f"try_variant_get(element, '$.{name}', '{kind}')"


def repaired_commands(quarantine: DataFrame) -> DataFrame:
    """The commands in quarantined messages (partition, offset, key, value, reason), in the routing job's columns.

    An object is one command at position 0; an array has one per element. Unknown fields are ignored, and an
    audio list of whole numbers from -128 to 255 is read as bytes. ``error`` tells why a command still can't
    be used; a message without any command keeps its reason.
    """
    read = codec.with_document(quarantine, "value", "_doc").withColumn("_usable", F.expr("is_valid_utf8(value)"))
    elements = F.expr("""CASE WHEN NOT _usable THEN NULL
        WHEN try_variant_get(_doc, '$', 'map<string,variant>') IS NOT NULL THEN array(_doc)
        ELSE try_variant_get(_doc, '$', 'array<variant>') END""")
    each = read.select("partition", "offset", "key", "value", "reason", F.posexplode_outer(elements).alias("position", "element"))
    numbers = _get("audio", "array<variant>")
    parts = fence(each.select(
        "*", F.expr("try_variant_get(element, '$', 'map<string,variant>') IS NOT NULL").alias("_object"),
        F.expr(f"schema_of_variant({_get('audio', 'variant')})").alias("_kind"),
        F.expr(f"transform({numbers}, x -> CASE WHEN schema_of_variant(x) = 'BIGINT' THEN try_variant_get(x, '$', 'bigint') END)")
        .alias("_numbers")))
    not_text = " OR ".join(f"schema_of_variant({_get(n, 'variant')}) NOT IN ('STRING', 'VOID')" for n in ("id", "audioCodec", "language"))
    listed = "coalesce(_kind LIKE 'ARRAY%' AND forall(_numbers, n -> n IS NOT NULL AND n BETWEEN -128 AND 255), false)"
    text = f"CASE WHEN _kind = 'STRING' THEN {_get('audio')} END"
    error = F.expr(f"""CASE WHEN position IS NULL THEN reason
        WHEN NOT _object THEN '{schemas.ERR_MALFORMED}'
        WHEN coalesce({not_text}, false) OR coalesce(_kind NOT IN ('STRING', 'VOID'), false) AND NOT {listed} THEN '{schemas.ERR_BAD_TYPE}'
        WHEN _kind = 'STRING' AND NOT coalesce(({text}) RLIKE r'\\A[A-Za-z0-9+/]*={{0,2}}\\z' AND length({text}) % 4 = 0, false)
          THEN '{schemas.ERR_BAD_BASE64}'
        WHEN coalesce(_kind = 'VOID', true) THEN '{schemas.ERR_NULL_AUDIO}' END""")
    judged = fence(parts.withColumn("error", error))
    as_bytes = "unhex(array_join(transform(_numbers, n -> substring(hex(256 + pmod(n, 256)), 2)), ''))"
    audio = f"CASE WHEN error IS NULL THEN CASE WHEN _kind = 'STRING' THEN unbase64({text}) ELSE {as_bytes} END END"
    return judged.select(
        "partition", "offset", "key", "value", "position", F.lit(None).cast("timestamp").alias("timestamp"),
        F.expr(audio).alias("audio"), *[F.expr(f"CASE WHEN error IS NULL THEN {_get(n)} END").alias(n)
                                        for n in ("id", "audioCodec", "language")], "error")


def redrive(quarantine: DataFrame, out_dir: str, transcribe=None, translator=None) -> str:
    """Route what can be repaired; the rest goes to the new quarantine with its reason and position."""
    carry = ("position",)
    labelled = routing.route_records(repaired_commands(quarantine), transcribe, translator, carry=carry)
    sinks.write_routed(sinks.routed_messages(labelled, carry=carry), out_dir)
    return out_dir


def redrive_quarantined_messages(spark: SparkSession, base: str) -> DataFrame:
    """Run the routing job, repair and route what it set aside, and read these results back."""
    run = new_run_dir(spark, "redrive_quarantined_messages")
    routing.run_routing_job(tables.voice_messages(spark, base), f"{run}/first")
    redrive(routing.read_quarantine(spark, f"{run}/first"), f"{run}/repaired")
    return sinks.decode_routed_results(sinks.read_destination(spark, f"{run}/repaired", carry=CARRY), ("position",))
