"""Filter audits, spot fingerprints and token alignment against plain restatements of their rules."""

import bisect
import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from voxflow.llm import alignment, filters, packing, spots

WORDS = "the of and to river stone lamp winter Paper MUSIC train, cloud. de la el casa".split()


def prose(r, n):
    return " ".join(r.choice(WORDS) + r.choice(["", "", str(r.randrange(90))]) for _ in range(n))


def test_audit_counts_every_order_like_applying_the_filters(spark):
    r = random.Random(3)
    texts = [prose(r, 260), prose(r, 150), "word " * 220, "AB c " * 100, prose(r, 210) + " #", "", None, "one"]
    docs = [(i, r.choice(texts), r.choice(["en", "", None, "de"]), "clash") for i in r.sample(range(200), 90)]
    docs += [docs[0], (docs[0][0], "other", "en", "clash"), (None, texts[0], "en", None), (None, None, None, None)]
    marks = [(d[0], r.choice([0, 1, None]), r.choice([0, 1])) for d in docs[:60]] + [(docs[0][0], 1, 1), (None, 1, 1)]
    found = filters.audit(filters.count_failures(
        spark.createDataFrame(docs, "doc_id long, text string, lang string, part string"),
        spark.createDataFrame(marks, "doc_id long, quality int, toxic int"))).collect()

    def fails(i, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in docs)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": copy}

    rows = [(lang or "", fails(i, t), any(m[0] == i and m[1] == 1 for m in marks if i is not None),
             any(m[0] == i and m[2] == 1 for m in marks if i is not None)) for i, t, lang, _ in docs]
    want = []
    for part in {p for p, *_ in rows}:
        steps, share = [], Counter()
        for order in permutations("ABCDE"):
            left, gone = [x for x in rows if x[0] == part], []
            for step, name in enumerate(order, 1):
                here = [x for x in left if x[1][name]]
                redundant = sum(x[1][name] for x in gone)
                left, gone = [x for x in left if not x[1][name]], gone + here
                share[name] += len(here)
                alone = sum(x[1][name] and sum(x[1].values()) == 1 for x in rows if x[0] == part)
                steps.append((part, "".join(order), step, len(left), len(here), redundant, alone,
                              sum(x[2] for x in here), sum(x[3] for x in here)))
        want += [(*s, share[s[1][s[2] - 1]]) for s in steps]
    assert sorted(map(tuple, found)) == sorted(want)


def test_audit_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filters.audit(filters.count_failures(docs, labels)).count() == 0


def test_shapley_values_of_one_and_two_filters():
    assert filters.shapley_values([0, 7]) == [7]
    assert filters.shapley_values([0, 4, 6, 7]) == [2.5, 4.5]


@pytest.mark.parametrize("range_rows", [4, 1000])
def test_edited_texts_take_the_start_of_the_next_document(spark, range_rows):
    r = random.Random(4)
    docs = [(i, r.choice([prose(r, r.randrange(60)), "", None, "🙂é", prose(random.Random(1), 40)])) for i in r.sample(range(-50, 500), 60)]
    docs += [docs[5], (docs[5][0], "again"), (None, "no id"), (3000, prose(r, 30_000))]
    found = spots.edited_likeness(spark.createDataFrame([(*d, "x") for d in docs], "id long, text string, key string"),
                                  spots.Settings(range_rows=range_rows)).collect()
    order = sorted(docs, key=lambda d: (d[0] is None, -(d[0] or 0), (d[1] or "").encode()))
    want = []
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        cut = len(text) // 3
        want.append((i, len(text), hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()))
    assert sorted(map(str, want)) == sorted(str(tuple(x)[:3]) for x in found)
    prints = {}
    for x in found:
        own, edited = spots.from_text(x.fingerprint), spots.from_text(x.edited_fingerprint)
        exact = len(set(own) & set(edited)) / len(set(own) | set(edited)) if len(own) or len(edited) else 1
        assert x.near_edited == (exact if exact >= 0.05 else 0)
        prints.setdefault(x.edited_sha256, set()).add(x.edited_fingerprint)
    assert max(map(len, prints.values())) == 1
    assert spots.edited_likeness(spark.createDataFrame([], "id long, text string")).count() == 0


def test_chains_follow_common_words():
    def count(text, **settings):
        return len(spots.signatures(pa.array([text]), spots.Settings(**settings))[0])
    assert [count(t) for t in ("", " ,.", "the", "river", "river the stone lamp")] == [0, 0, 1, 1, 2]
    one, same, other = spots.signatures(pa.array(["The river, of stone", "the RIVER of stone!", "the stone of river"]))
    assert one.tolist() == same.tolist() != other.tolist()
    assert count(" ".join(f"w{i}" for i in range(50)), gap=32) == 1 + 50 - 32 - 1  # the last word has none to follow it
    assert spots.from_text(spots.to_text(one)).tolist() == one.tolist()


def test_sets_of_very_different_length_are_not_compared():
    a, b = np.arange(1000, dtype=np.uint64), np.arange(30, dtype=np.uint64)
    none = np.zeros(0, np.uint64)
    assert spots.likeness([a, a, a, none, none], [a, b, a[:100], none, b]).tolist() == [1, 0, 0.1, 1, 0]


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    files = [packing.tokenizer_path(name=n) for n in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)]
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    return files, first, SentencePieceProcessor(model_file=files[1])


def test_aligned_tokens_match_plain_overlaps(spark, tokenizers):
    files, first, second = tokenizers
    r = random.Random(6)
    texts = ["", None, " ", "  a  b ", "x\r\n\t y;\r\n", "<|endoftext|> <s>", "naïve ▁ mark", "日本語 🙂🙂", " 　x", "a" * 3000]
    docs = [(i, t) for i, t in enumerate(texts + [prose(r, 80) for _ in range(20)])] + [(3, "  a  b "), (None, "no id")]
    found = alignment.align_tokens(spark.createDataFrame([(*d, 1) for d in docs], "id long, text string, n_a int"),
                                   *files, block_bytes=2000).collect()
    signs, rows, holders = alignment.byte_level_alphabet(), [], Counter()

    def ends(tokens):
        return np.cumsum([len(t) for t in tokens]).tolist()

    for i, text in docs:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        raw_a = [bytes(signs[c] for c in first.id_to_token(x)) for x in a]
        raw_b = [bytes([x - 3]) if second.is_byte(x) else second.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if not text or {b"".join(raw_a), b"".join(raw_b)} != {(" " + text).encode()}:
            rows.append((i, 0, 0, 0, [], ""))
            continue
        ends_a, ends_b = ends(raw_a), ends(raw_b)
        links = [(x, y) for x, p, m in zip(a, [0, *ends_a], ends_a) for y, q, n in zip(b, [0, *ends_b], ends_b) if p < n and q < m]
        groups, at = [], (0, 0)
        for cut in sorted(set(ends_a) & set(ends_b)):
            to = bisect.bisect_right(ends_a, cut), bisect.bisect_right(ends_b, cut)
            groups.append("|".join(",".join(map(str, ids[p:q])) for ids, p, q in zip((a, b), at, to)))
            at = to
        rows.append((i, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        holders.update(set(links))
    most = {a: max(n for (x, _), n in holders.items() if x == a) for a, _ in holders}
    want = [(i, a, b, g, len(links), sum(holders[x] == most[x[0]] for x in links), sum(holders[x] for x in links), digest)
            for i, a, b, g, links, digest in rows]
    assert sorted(map(str, want)) == sorted(str(tuple(x)) for x in found)
    assert alignment.align_tokens(spark.createDataFrame([], "id long, text string"), *files).count() == 0


def test_pointers_reach_the_end_of_long_chains():
    # Tokens of two bytes on one side and of two bytes shifted by one on the other: one group of all.
    n = 5000
    a, b = np.append(np.arange(2, 2 * n, 2), 2 * n), np.append(np.arange(1, 2 * n, 2), 2 * n)
    group_a, group_b = alignment.groups(a, b)
    assert set(group_a) | set(group_b) == {n - 1}
    assert alignment.groups(np.zeros(0, np.int64), np.zeros(0, np.int64))[0].tolist() == []
