"""Personal data in texts: found by patterns, confirmed by checksums, judged by nearby words.

Regular expressions propose spans. Validators confirm them: parts of an IP address fit a byte, card
numbers pass the Luhn test, account numbers the modulo-97 test. Each span then has a score: how sure
its kind is by itself, plus a bonus if a word such as "card" or "phone" stands just before it. Kinds
that many harmless numbers look like count only with such a word. All steps are Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow.functions.plan import fence
from voxflow.llm import corpus

THRESHOLD = 0.5
CONTEXT_BONUS = 0.3
CONTEXT_CHARACTERS = 40
#: Texts are cut into parts of this many characters, so that a look at the context of a match costs the
#: same wherever it stands.
PART = 1024


@dataclass(frozen=True)
class Kind:
    """How to find and judge one kind of personal data.

    ``valid`` is a SQL condition on a match ``x.m``; ``sign`` is a text without which there is no match,
    or empty. Patterns are possessive and start only where a run of their signs starts (or the last
    match ended), so the time to search a text grows in proportion to its length.
    """

    name: str
    pattern: str
    valid: str
    score: float
    context: str
    sign: str = ""


_DIGITS = "regexp_replace(x.m, '[^0-9]', '')"
_LUHN = (f"aggregate(transform(split(reverse({_DIGITS}), ''), (d, i) -> if(i % 2 = 0, int(d), "
         "int(d) * 2 - if(int(d) > 4, 9, 0))), 0, (a, d) -> a + d) % 10 = 0")
_ACCOUNT = "replace(x.m, ' ', '')"
_MOD_97 = (f"aggregate(split(concat(substring({_ACCOUNT}, 5), left({_ACCOUNT}, 4)), ''), 0, (a, c) -> "
           "if(c >= 'A', a * 100 + ascii(c) - 55, a * 10 + int(c)) % 97) = 1")

#: The first four kinds are kept on their pattern and checksum alone.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", 0.9, r"mail|contact", "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
         r"x.m rlike '\\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:[.]|\\z)){4}\\z'", 0.6, r"\bip\b|address|host"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", f"length({_DIGITS}) between 14 and 19 and {_LUHN}",
         0.7, r"card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) between 10 and 15", 0.7,
         r"phone|tel|call|mobile|fax", "+"),
    Kind("account", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
         f"length({_ACCOUNT}) between 15 and 34 and {_MOD_97}", 0.8, r"iban|account|bank"),
    Kind("social", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         "x.m not rlike '^(000|666|9)|-00-|0000$'", 0.3, r"ssn|social|security"),
    Kind("secret", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+", "x.m rlike '[0-9]' and x.m rlike '[A-Za-z]'",
         0.2, r"""(?:password|passwd|secret|token|api[_-]?key)["']?\s*[:=]\s*["']?\z"""),
    # Keys that well-known services mark by their first letters, web tokens, and headers of private keys.
    Kind("key", r"\b(?:(?:AKIA|ASIA)[0-9A-Z]{16}\b|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}+|"
         r"AIza[A-Za-z0-9_-]{35}|[rs]k_live_[A-Za-z0-9]{16,}+|eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++)|"
         r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", "true", 0.9, r"key|token|secret"),
]
BASE = ("email", "ip", "card", "phone")


def _sql(text: str) -> str:
    """A regular expression as a SQL string."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _running_total(numbers: str) -> str:
    """SQL for the running total of an array: each turn adds what stands 1, 2, 4, ... places before."""
    return (f"aggregate(sequence(0, int(ceil(log2(size({numbers}))))), {numbers}, "
            "(a, k) -> transform(a, (x, i) -> x + coalesce(get(a, i - shiftleft(1, k)), 0)))")


def with_spans(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add an array of the personal data in column ``text``: structs (start, rank, end, kind, score).

    Positions count characters from 0, the end is exclusive. Spans are ordered by start, then kind in
    the order of ``KINDS`` (its number is ``rank``). Different kinds may overlap. A null or empty text
    has no spans; all other columns stay as they are.
    """
    own = [f"_hits_{k.name}" for k in KINDS]
    found = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    matches, steps = {}, {}
    for kind, column in zip(KINDS, own):
        every = f"regexp_extract_all(_text, {_sql(kind.pattern)}, 0)"
        none = "cast(array() as array<string>)"
        matches[column] = F.expr(f"if(contains(_text, '{kind.sign}'), {every}, {none})" if kind.sign else every)
        # With the text between matches, their lengths give their places.
        gaps = f"slice(transform(split(_text, {_sql(kind.pattern)}, -1), g -> length(g)), 1, size({column}))"
        steps[f"_steps_{kind.name}"] = F.expr(f"if(size({column}) = 0, cast(array() as array<int>), "
                                              f"zip_with({gaps}, {column}, (gap, m) -> gap + length(m)))")
    parts = F.expr(f"regexp_extract_all(_text, '(?s).{{1,{PART}}}+', 0)")
    found = fence(fence(found.withColumns(matches)).withColumns({**steps, "_parts": parts}))
    spans = []
    for rank, (kind, column) in enumerate(zip(KINDS, own)):
        places = (f"zip_with({_running_total(f'_steps_{kind.name}')}, {column}, "
                  "(to, m) -> named_struct('start', to - length(m), 'm', m))")
        since = f"greatest(x.start - {CONTEXT_CHARACTERS}, 0)"
        near = (f"lower(substring(concat(get(_parts, int({since} div {PART})), coalesce(get(_parts, int({since} div {PART}) + 1), '')), "
                f"{since} % {PART} + 1, least(x.start, {CONTEXT_CHARACTERS})))")
        score = f"double({kind.score} + if({near} rlike {_sql(kind.context)}, {CONTEXT_BONUS}, 0))"
        judged = (f"transform(filter({places}, x -> {kind.valid}), "
                  f"x -> named_struct('start', x.start, 'rank', {rank}, 'end', x.start + length(x.m), "
                  f"'kind', '{kind.name}', 'score', {score}))")
        spans.append(f"if(size({column}) = 0, cast(array() as array<struct<start:int,rank:int,end:int,kind:string,score:double>>), "
                     f"filter({judged}, s -> s.score >= {THRESHOLD}))")
    return found.withColumn(into, F.expr(f"array_sort(concat({', '.join(spans)}))")).drop("_text", "_parts", *own, *steps)


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in square brackets; overlapping spans by the first."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        label = F.concat(F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(done["parts"], F.array(before, label))).otherwise(done["parts"]).alias("parts"))

    def end(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, end)).otherwise(text)


def document_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document.

    Returns doc_id, how many emails, IP addresses, cards and phones it has, the SHA-256 of their spans
    (kind:start:end, comma-joined) and all spans in the same form.
    """
    docs = corpus.read(spark, tables, "documents").select("doc_id", "text")
    found = fence(with_spans(docs).select("doc_id", "spans"))
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = f"filter(spans, s -> s.rank < {len(BASE)})"
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in BASE]
    return found.select("doc_id", *counts, F.expr(f"sha2({written.format(base)}, 256)").alias("base_sha256"),
                        F.expr(written.format("spans")).alias("spans"))
