"""Speech model reports against plain restatements over all calls."""

import collections
import datetime as dt
import math
import re
import unicodedata

import pytest

from voxflow.operators import running, wording
from voxflow.plans import speech_models as jobs
from voxflow.sources import tables

SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def split(text):
    return [w for w in re.split(SPACE, unicodedata.normalize("NFC", (text or "").lower())) if w]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def same(found, want):
    def plain(rows):
        return sorted(repr(tuple(round(x, 9) if isinstance(x, float) else x for x in r)) for r in rows)
    assert plain(found) == plain(want)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    calls = tables.transcription_calls(spark, folder).collect()
    known = {r.id: split(r.textCommand) for r in tables.transcripts(spark, folder).collect()}
    judged = collections.defaultdict(list)
    for c in calls:
        if known.get(c.commandId):
            judged[c.modelVersion].append((len(known[c.commandId]), distance(known[c.commandId], split(c.textCommand)), c.probability))
    return folder, calls, judged


def above(p, threshold=0.85):
    return p is not None and p > threshold


def test_word_error_rates(spark, case):
    folder, _, judged = case
    want = [(v, len(r), sum(x[0] for x in r), sum(x[1] for x in r), sum(x[1] for x in r) / sum(x[0] for x in r),
             sum(above(x[2]) for x in r), sum(above(x[2]) and x[1] > 0 for x in r), sum(not above(x[2]) and x[1] == 0 for x in r))
            for v, r in judged.items()]
    same(jobs.evaluate_speech_models(spark, folder).collect(), want)


def test_best_thresholds(spark, case):
    folder, _, judged = case
    want = []
    for version, rows in judged.items():
        rows = [(p, e) for _, e, p in rows if p is not None and not math.isnan(p)]
        if rows:
            def wrong(t):
                return sum((p > t) == (e > 0) for p, e in rows)
            best = min({0.0, *(p for p, _ in rows)}, key=lambda t: (wrong(t), t))
            want.append((version, len(rows), best, wrong(best), wrong(0.85)))
    same(jobs.choose_confidence_threshold(spark, folder).collect(), want)


def test_latency_and_drift(spark, case):
    folder, calls, _ = case
    groups = collections.defaultdict(list)
    for c in calls:
        groups[c.modelVersion, c.startTime.date()].append(c)
    usable = {k: [c.probability for c in g if c.probability is not None and not math.isnan(c.probability)] for k, g in groups.items()}

    def share(values, x):
        return sum(v <= x for v in values) / len(values)
    want = []
    for (version, day), g in groups.items():
        times = sorted((c.endTime - c.startTime) / dt.timedelta(microseconds=1) / 1000 for c in g if c.endTime and c.endTime >= c.startTime)
        first = usable[version, min((d for v, d in groups if v == version and usable[v, d]), default=day)]
        own = usable[version, day]
        want.append((version, day, len(g), sum(c.endTime is None for c in g),
                     *[times[math.ceil(q * len(times) / 100) - 1] if times else None for q in (50, 95)],
                     max(abs(share(own, x) - share(first, x)) for x in own + first) if own else None))
    same(jobs.speech_model_latency_and_drift(spark, folder).collect(), want)


def test_version_changes(spark, case):
    folder, calls, _ = case
    last = {}
    for c in sorted(calls, key=lambda c: (c.startTime, c.callId)):
        if None not in (c.endTime, c.textCommand, c.probability, c.modelVersion):
            last.setdefault(c.commandId, {})[c.modelVersion] = (above(c.probability), split(c.textCommand))
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for answers in last.values():
        for a in answers:
            for b in set(answers) - {a}:
                (before, text), (after, new) = answers[a], answers[b]
                for i, hit in enumerate((True, after and not before, before and not after, before and after and text != new)):
                    want[a, b][i] += hit
    same(jobs.model_upgrade_impact(spark, folder).collect(), [(*k, *v) for k, v in want.items()])


def test_word_errors_of_odd_texts():
    assert wording.words(" A\u3000b\u200b\tE\u0301 ") == ["a", "b\u200b", "\xe9"]
    for a, b in [("", ""), ("a", ""), ("", "a b"), ("a b c d", "b x d e"), ("a a b", "b a a a")]:
        assert wording.word_errors(a.split(), b.split()) == distance(a.split(), b.split())


def test_running_totals_cross_tasks(spark):
    rows = [(k, i, (i * 7) % 11) for k in ("a", None, "b") for i in range(200 if k == "a" else 3)]
    df = spark.createDataFrame(rows, "k string, i long, v long")
    found = running.running(df, ["k"], ["i"], sums={"s": df.v}, maxima={"m": df.v}).collect()
    for r in found:
        upto = [v for k, i, v in rows if k == r.k and i <= r.i]
        assert (r.s, r.m) == (sum(upto), max(upto))
    assert len(found) == len(rows)
    assert sorted(r.n for r in running.numbered(df.filter("k = 'a'"), ["k"], ["i"], "n").collect()) == list(range(200))
    assert running.numbered(df.limit(0), ["k"], ["i"], "n").count() == 0
