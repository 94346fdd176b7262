"""JSON message codecs as Spark column expressions.

Messages carry UTF-8 JSON objects. Decoding is strict: a record is accepted
only when it holds exactly one JSON object whose fields are the known ones,
each of the expected JSON type. Everything runs JVM-side: the text is parsed
once into a VARIANT, and the checks and field reads work on that value.

Decoders return the error reason as a column so that callers can quarantine
bad records instead of failing on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxflow import schemas

# Strict JSON: no single quotes, comments, unquoted names, leading zeros or raw
# control characters. Bare NaN is allowed so result records can carry it.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowNonNumericNumbers": "true",
    # Long clips are long strings; the parser's own limit would reject them.
    "maxStringLen": "2147483647",
}

#: The largest value that Spark holds in a VARIANT.
VARIANT_BYTES = 128 * 1024 * 1024

# Standard Base64 alphabet with at most two '=' of padding at the end.
_BASE64_CHARS = r"\A[A-Za-z0-9+/]*={0,2}\z"

_STRING_OR_NULL = ("STRING", "VOID")
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def is_standard_base64(text: Column) -> Column:
    """True for standard padded Base64 (empty allowed); null for null text."""
    return text.rlike(_BASE64_CHARS) & ((F.length(text) % 4) == 0)


def with_document(df: DataFrame, value: str, doc: str) -> DataFrame:
    """Parse ``value`` (binary or text) once into the variant column ``doc``.

    ``doc`` is null unless the text is exactly one JSON value. The parse sits
    behind a generator so that later filters on derived columns cannot be
    rewritten into a second copy of the parse.
    """
    text = F.col(value).cast("string")
    found, seal = _sealed_values(text)
    parsed = df.select("*", F.inline(F.array(F.struct(found.alias("_found"), seal.alias("_seal")))))
    one = (F.size("_found") == 2) & (F.try_variant_get(F.get("_found", F.lit(1)), "$", "bigint") == F.col("_seal"))
    value_or_null = F.coalesce(F.get("_found", F.lit(0)), F.parse_json(F.lit("null")))
    return parsed.withColumn(doc, F.when(one, value_or_null)).drop("_found", "_seal")


def _sealed_values(text: Column) -> tuple[Column, Column]:
    """The JSON values of ``text`` followed by a hash of it, and that hash.

    Spark's parser stops after the first complete value and ignores what follows. So the text is read
    as an array that the hash closes: it comes last only if all of the text was read.
    """
    seal = F.xxhash64(text)
    closed = F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]"))
    return F.from_json(closed, "array<variant>", STRICT_JSON), seal


def json_values(text: Column) -> Column:
    """The comma-separated JSON values of ``text`` as an array of variants, or null if it is anything else."""
    parsed, seal = _sealed_values(text)
    # The one-element transform binds the parsed array, so it is parsed once.
    read = F.transform(F.array(parsed), lambda found: F.when(
        F.try_variant_get(F.try_element_at(found, F.lit(-1)), "$", "bigint") == seal,
        F.slice(found, F.lit(1), F.size(found) - 1)))
    return F.get(read, F.lit(0))


def _unknown_field(obj: Column, allowed: tuple[str, ...]) -> Column:
    """True when the object has a field name outside ``allowed`` (exact case)."""
    return F.size(F.array_except(F.map_keys(obj), F.array(*[F.lit(x) for x in allowed]))) > 0


def _kind(doc: Column, name: str) -> Column:
    """Variant type name of field ``name`` (VOID for JSON null, SQL null when missing)."""
    return F.schema_of_variant(F.try_variant_get(doc, f"$.{name}", "variant"))


def _not_string(doc: Column, name: str) -> Column:
    """True when field ``name`` is present and neither a string nor null."""
    return ~F.coalesce(_kind(doc, name).isin(*_STRING_OR_NULL), F.lit(True))


def _any_not_string(doc: Column, names) -> Column:
    out = F.lit(False)
    for n in names:
        out = out | _not_string(doc, n)
    return out


# The checks avoid lambda functions on purpose: those disable whole-stage
# code generation for the projection that holds them.


def _field(doc: Column, name: str, kind: str = "string") -> Column:
    return F.try_variant_get(doc, f"$.{name}", kind)


def sql_str(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_in(values) -> str:
    return ", ".join(sql_str(v) for v in values)


# The record-level checks are SQL expression text: one parse on the driver
# instead of hundreds of column-builder calls, with the same rules as the
# column helpers above.
_DOC, _OBJ = "`_doc`", "`_obj`"


def _sql_field(name: str, kind: str = "string") -> str:
    return f"try_variant_get({_DOC}, '$.{name}', '{kind}')"


def _sql_record_error(df: DataFrame, value: str) -> str:
    """The rules on a whole record. A JSON object too large for Spark to hold fails the job by name."""
    v = f"`{value}`"
    place = "".join(f", ' {c} ', `{c}`" for c in ("partition", "offset") if c in df.columns)
    return (f"WHEN {v} IS NULL OR octet_length({v}) = 0 THEN '{schemas.ERR_NO_RECORD}' "
            f"WHEN is_variant_null({_DOC}) THEN '{schemas.ERR_NO_RECORD}' "
            f"WHEN {_DOC} IS NULL AND octet_length({v}) > {VARIANT_BYTES} "
            f"AND json_object_keys(CAST({v} AS STRING)) IS NOT NULL "
            f"THEN raise_error(concat('record too large to parse:'{place}, ' bytes ', octet_length({v}))) "
            f"WHEN NOT is_valid_utf8(CAST({v} AS BINARY)) OR {_OBJ} IS NULL THEN '{schemas.ERR_MALFORMED}' ")


def _sql_unknown_field(allowed) -> str:
    return f"size(array_except(map_keys({_OBJ}), array({_sql_in(allowed)}))) > 0"


def _sql_not_string(names) -> str:
    parts = [f"NOT coalesce(schema_of_variant({_sql_field(n, 'variant')}) IN ({_sql_in(_STRING_OR_NULL)}), true)"
             for n in names]
    return "(" + " OR ".join(parts) + ")"


def _sql_base64(text: str) -> str:
    return rf"({text} RLIKE r'\A[A-Za-z0-9+/]*={{0,2}}\z' AND length({text}) % 4 = 0)"


def decode_commands(df: DataFrame, value: str = "value", allow_unknown_fields: bool = False,
                    allow_null_audio: bool = False) -> DataFrame:
    """Add command columns (id, audio, audioCodec, language) and ``error``.

    ``error`` is the first failed rule: no_record, malformed, unknown_field,
    bad_type, bad_base64, null_audio; null for a valid command. The command
    columns are null for invalid records. ``value`` may be binary or text.
    With ``allow_unknown_fields`` extra fields (of any type) are ignored
    instead of rejecting the record; field names stay case-sensitive. With
    ``allow_null_audio`` a command without audio is valid.
    """
    staged = with_document(df, value, "_doc").withColumn(
        "_obj", F.expr(f"try_variant_get({_DOC}, '$', 'map<string,variant>')"))
    audio = _sql_field("audio")
    error = "CASE " + _sql_record_error(df, value)
    if not allow_unknown_fields:
        error += f"WHEN {_sql_unknown_field(schemas.COMMAND_FIELDS)} THEN '{schemas.ERR_UNKNOWN_FIELD}' "
    error += (f"WHEN {_sql_not_string(schemas.COMMAND_FIELDS)} THEN '{schemas.ERR_BAD_TYPE}' "
              f"WHEN {audio} IS NOT NULL AND NOT {_sql_base64(audio)} THEN '{schemas.ERR_BAD_BASE64}' "
              + f"WHEN {audio} IS NULL THEN '{schemas.ERR_NULL_AUDIO}' " * (not allow_null_audio) + "END")
    staged = staged.withColumn("error", F.expr(error))

    def valid(expr: str, name: str):
        return F.expr(f"CASE WHEN `error` IS NULL THEN {expr} END").alias(name)
    return staged.select(
        *[c for c in df.columns if c not in schemas.COMMAND_FIELDS],
        valid(_sql_field("id"), "id"), valid(f"unbase64({audio})", "audio"),
        valid(_sql_field("audioCodec"), "audioCodec"), valid(_sql_field("language"), "language"),
        "error",
    )


def decode_command_elements(df: DataFrame, doc: str, require_audio: bool) -> DataFrame:
    """Validate a variant column ``doc`` holding one command object per row.

    Adds the command columns and ``error`` (unknown_field, bad_type,
    bad_base64, malformed for a non-object, null_audio when audio is required).
    """
    d = F.col(doc)
    obj = F.try_variant_get(d, "$", "map<string,variant>")
    staged = df.withColumn("_obj", obj)
    obj = F.col("_obj")
    audio_text = _field(d, "audio")
    error = command_element_error(d, obj, audio_text)
    if require_audio:
        error = error.when(audio_text.isNull(), F.lit(schemas.ERR_NULL_AUDIO))
    staged = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    return staged.select(
        *[c for c in df.columns if c not in schemas.COMMAND_FIELDS and c != doc],
        F.when(ok, _field(d, "id")).alias("id"),
        F.when(ok, F.unbase64(audio_text)).alias("audio"),
        F.when(ok, _field(d, "audioCodec")).alias("audioCodec"),
        F.when(ok, _field(d, "language")).alias("language"),
        "error",
    )


def decode_parsed(df: DataFrame, value: str = "value") -> DataFrame:
    """Add parsed-command columns (id, textCommand, probability, language) and ``error``.

    probability may be a JSON number, the bare token NaN, or null; the other
    fields strings or null. Missing fields read as null.
    """
    staged = with_document(df, value, "_doc").withColumn(
        "_obj", F.expr(f"try_variant_get({_DOC}, '$', 'map<string,variant>')"))
    kind = f"schema_of_variant({_sql_field('probability', 'variant')})"
    number = (f"(({kind} IN ({_sql_in(_NUMBER_TYPES)}) OR {kind} LIKE 'DECIMAL%') "
              f"AND NOT (abs({_sql_field('probability', 'double')}) <=> CAST('Infinity' AS DOUBLE)))")
    bad_probability = f"NOT coalesce({number} OR {kind} = 'VOID', true)"
    error = ("CASE " + _sql_record_error(df, value)
             + f"WHEN {_sql_unknown_field(schemas.PARSED_FIELDS)} THEN '{schemas.ERR_UNKNOWN_FIELD}' "
             + f"WHEN {_sql_not_string(('id', 'textCommand', 'language'))} OR {bad_probability} "
             + f"THEN '{schemas.ERR_BAD_TYPE}' END")
    staged = staged.withColumn("error", F.expr(error))

    def valid(expr: str, name: str):
        return F.expr(f"CASE WHEN `error` IS NULL THEN {expr} END").alias(name)
    return staged.select(
        *[c for c in df.columns if c not in schemas.PARSED_FIELDS],
        valid(_sql_field("id"), "id"), valid(_sql_field("textCommand"), "textCommand"),
        valid(_sql_field("probability", "double"), "probability"), valid(_sql_field("language"), "language"),
        "error",
    )


def encode_parsed(id_: Column, text: Column, probability: Column, language: Column) -> Column:
    """UTF-8 JSON text of a parsed command: fields in order, nulls written, NaN bare."""
    json = F.to_json(F.struct(id_.alias("id"), text.alias("textCommand"),
                              probability.alias("probability"), language.alias("language")),
                     {"ignoreNullFields": "false"})
    # to_json quotes NaN; the record format writes it as a bare token. Inside
    # encoded strings every quote is escaped, so only the field itself matches.
    return F.when(F.isnan(probability),
                  F.regexp_replace(json, '"probability":"NaN"', '"probability":NaN')).otherwise(json)


def encode_command(id_: Column, audio: Column, codec: Column, language: Column) -> Column:
    """UTF-8 JSON text of a command: fields in order, nulls written, audio as one-line Base64."""
    return F.to_json(F.struct(id_.alias("id"), audio.alias("audio"),
                              codec.alias("audioCodec"), language.alias("language")),
                     {"ignoreNullFields": "false"})


def java_double_text(x: Column) -> Column:
    """A double as the JVM prints it: 0.91, 1.0, 1.0E-4, NaN."""
    return x.cast("string")


def utf8_text(binary: Column) -> Column:
    """Bytes shown as UTF-8 text; a null stays null."""
    return binary.cast("string")


def command_element_error(doc: Column, obj: Column, audio_text: Column) -> Column:
    """Why one parsed command element (a variant) is not acceptable, or null.

    malformed when it is not an object, then unknown_field, bad_type and
    bad_base64; a missing or null audio is accepted here.
    """
    return (F.when(obj.isNull(), F.lit(schemas.ERR_MALFORMED))
            .when(_unknown_field(obj, schemas.COMMAND_FIELDS), F.lit(schemas.ERR_UNKNOWN_FIELD))
            .when(_any_not_string(doc, schemas.COMMAND_FIELDS), F.lit(schemas.ERR_BAD_TYPE))
            .when(audio_text.isNotNull() & ~is_standard_base64(audio_text), F.lit(schemas.ERR_BAD_BASE64)))
