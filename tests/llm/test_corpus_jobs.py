"""The corpus jobs against plain restatements of their rules, on small made-up tables with odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from voxflow.llm import decontamination, gru, language, lm, packing, personal, similar, textbatch, toxicity, urls, vectors, warc

DOCS = "id long, text string, hash string"
ODD = [(900, None, "x"), (901, "", "x"), (902, " \n\t ", "x"), (903, "one", "x"), (None, "no id here", None)]


def prose(seed, n, words=300):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(words)}" for _ in range(n))


def test_places_of_tokens_are_packed_small():
    places = (np.random.default_rng(5).pareto(1, 100_000) * 3).astype(np.int64) % 200_000
    packed = lm.pack_places(places)
    assert len(packed) < 1.5 * len(places)
    assert (lm.unpack_places(pa.py_buffer(packed), len(places)) == places).all()


def test_tokens_and_hashes_follow_the_rules_for_words():
    texts = ["A b\tC", None, "", "a B c", "ü Ü"]
    data, at = textbatch.utf8(pa.array(texts))
    starts, ends, first = textbatch.words(data, at)
    h = textbatch.word_hashes(data, starts, ends)
    assert np.diff(first).tolist() == [3, 0, 0, 3, 2]
    assert (h[:3] == h[3:6]).all() and h[6] != h[7]


def test_near_duplicates_match_all_pairs(spark):
    rows, base = list(ODD), prose(1, 60).split()
    r = random.Random(5)
    for i in range(60):  # many near copies of one text, some too far from it
        text = list(base)
        for k in r.sample(range(60), r.randrange(5)):
            text[k] = f"new{r.randrange(40)}"
        rows.append((i + 1, " ".join(text), "x"))
    rows += [(100 + i, prose(i + 50, 40), "x") for i in range(10)] + [(200, prose(50, 40).upper(), "x"), (100, prose(50, 40), "x")]
    found = similar.near_duplicates(spark.createDataFrame(rows, DOCS), similar.Settings(words=3, percent=85, common=20)).collect()
    sets = []
    for _, text, _ in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[k:k + 3]) for k in range(max(len(w) - 2, min(len(w), 1)))})
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    want = [(i, len(s), min((rows[j][0] for j in range(len(rows)) if group[j] == g and rows[j][0] is not None), default=None))
            for (i, _, _), s, g in zip(rows, sets, group)]
    assert sorted(map(str, want)) == sorted(str(tuple(x)) for x in found)
    assert similar.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_near_copies_among_documents_of_shared_passages_are_linked(spark):
    # Whatever the two copies share is in other documents, too, which come between them as hubs.
    made = ["1AB", "2AB", "3AB", *(f"{i}{j}{q}" for i, j in ("12", "13", "23") for q in "AB"), *map("".join, combinations("ABCDEF", 3))]
    passages = {name: " ".join(f"{name}{k}" for k in range(12)) for name in "123ABCDEF"}
    rows = [(10 + i, " ".join(passages[name] for name in names), "x") for i, names in enumerate(made)]
    copied = " ".join(passages[name] for name in "123")
    rows += [(1, copied, "x"), (2, copied.rsplit(" ", 1)[0], "x")]
    found = similar.near_duplicates(spark.createDataFrame(rows, DOCS), similar.Settings(words=1, short=2)).collect()
    assert [(x.id, x.component_id) for x in found if x.id != x.component_id] == [(2, 1)]


def test_differences_link_what_whole_sets_would():
    r = random.Random(4)
    hub, sets = set(range(100)), []
    for i in range(80):
        start = sets[r.randrange(i)] if i % 3 else hub
        sets.append(start - set(r.sample(sorted(start), 6)) | {r.randrange(100, 200) for _ in range(6)})
    near = [[5 * len(a & b) >= 4 * len(a | b) for b in [*sets, hub]] for a in sets]
    rows = pa.table({"node": range(80), "linked": [n[-1] for n in near], "size": [len(s) for s in sets],
                     "all": [len(s ^ hub) for s in sets], "shingles": [sorted(s ^ hub) for s in sets]})

    def groups(links):
        group = [80 if n[-1] else i for i, n in enumerate(near)]
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return [group.index(g) for g in group]

    assert groups(similar._similar_by_differences(rows, 80)) == groups((a, b) for a, b in combinations(range(80), 2) if near[a][b])


def test_near_copies_without_an_id_are_linked(spark):
    text = prose(8, 60, 5000)
    rows = [(None, text + " more", "x"), (5, text, "x"), (None, prose(9, 60, 5000), "x")]
    found = similar.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(str(x.component_id) for x in found) == ["5", "5", "None"]


def test_every_passage_at_the_least_similarity_is_found(spark):
    item = prose(3, 49, 5000).split()  # 45 shingles, 40 of which are left when a word in the middle changes
    docs = [(i, " ".join([*item[:24], f"new{i}", *item[25:]]), "x") for i in range(400)]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert decontamination.find_items(spark.createDataFrame(docs, DOCS), items).count() == 400


def test_fingerprint_index_finds_all_within_its_radius(spark):
    r = random.Random(8)
    items = [(10 + i % 2, r.getrandbits(64) - 2**63, i) for i in range(40)]
    asked = [(length, p ^ sum(1 << b for b in r.sample(range(63), r.randrange(20)))) for length, p, _ in items for _ in range(10)]
    found = decontamination.near_prints(spark.createDataFrame(asked, "length int, fingerprint long"),
                                        spark.createDataFrame(items, "length int, fingerprint long, item_row long"))
    want = {(m, q, i) for m, q in asked for n, p, i in items if m == n and ((p ^ q) % 2**64).bit_count() <= decontamination.RADIUS}
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_fingerprints_alone_find_nine_in_ten_edited_passages(spark):
    edits, originals = [], []
    for i in range(300):  # one word changed in the middle: the least similarity that counts
        item = prose(1000 + i, 49, 5000).split()
        originals.append((i, " ".join(item)))
        edits.append((i, " ".join([*item[:24], "changed", *item[25:]])))
    given, asked = (decontamination.with_fingerprint(decontamination.shingled(spark.createDataFrame(x, "item_row long, text string"), "item_row"))
                    .withColumn("length", F.size("shingles")) for x in (originals, edits))
    near = decontamination.near_prints(asked, given).join(asked.select("fingerprint", "item_row"), ["fingerprint", "item_row"])
    assert near.count() >= 270


def test_found_items_match_plain_windows(spark):
    r, docs = random.Random(11), []
    items = [(i, prose(300 + i, 12 + 5 * i, 400)) for i in range(6)] + [(6, "a b c d e f a b c d e f a b c d e f")]
    for i in range(80):  # items with some words changed, dropped or repeated, in other text
        text = r.choice(items)[1].split()
        for _ in range(r.randrange(4)):
            k = r.randrange(len(text))
            text[k:k + 1] = r.choice([["new"], [], [text[k]] * 2])
        docs.append((i, " ".join([prose(i, r.randrange(30)), *text, prose(i + 500, r.randrange(30))]), "x"))

    def grams(text):
        w = text.split()
        return [tuple(w[k:k + 5]) for k in range(len(w) - 4)]

    want = {}
    for (d, text, _), (i, item) in ((d, i) for d in docs for i in items):
        have, need = grams(text), Counter(grams(item))
        size = need.total()
        best = max(((Counter(have[k:k + size]) & need).total() / (Counter(have[k:k + size]) | need).total()
                    for k in range(max(1, len(have) - size + 1))), default=0)
        if best >= 0.8:
            want[d, i] = round(best, 9)
    found = decontamination.find_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(x.id, x.item_id): round(x.similarity, 9) for x in found.collect()} == want and len(want) > 20


def test_benchmark_passages_are_found_even_when_edited(spark):
    item = prose(3, 40, 5000)
    edited = item.split()
    edited[0] = "changed"
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    docs = [(1, f"{prose(4, 50)} {item.upper()} {prose(5, 50)}", "x"), (2, prose(6, 200), "x"),
            (3, " ".join(edited), "x"), (4, " ".join(item.split()[:20]), "x")]
    found = decontamination.find_items(spark.createDataFrame(docs + ODD, DOCS), items)
    assert sorted((r.id, r.item_id) for r in found.collect()) == [(1, 1), (3, 1)]
    assert decontamination.find_items(spark.createDataFrame(ODD, DOCS), items.limit(0)).count() == 0


def test_personal_data_positions_and_redaction(spark):
    # Made-up addresses and numbers for the test; the card and account pass their checksums.
    text = "ü a@b.co_x@y.zz, card 4111 1111 1111 1111; 1.2.3.999 IBAN GB82 WEST 1234 5698 7654 32 +1 (658) 555-4270"
    df = personal.with_spans(spark.createDataFrame([(1, text, "x"), *ODD], DOCS))
    row = df.withColumn("clean", personal.redact(F.col("text"), F.col("spans"))).filter("id = 1").first()
    assert [(s.kind, text[s.start:s.end]) for s in row.spans] == [
        ("email", "a@b.co"), ("email", "_x@y.zz"), ("card", "4111 1111 1111 1111"),
        ("account", "GB82 WEST 1234 5698 7654 32"), ("phone", "+1 (658) 555-4270")]
    assert row.clean == "ü [email][email], card [card]; 1.2.3.999 IBAN [account] [phone]"
    assert df.filter("id is null or id > 1").filter("size(spans) > 0").count() == 0


def test_base_spans_match_plain_matching(spark):
    # Made-up addresses and numbers for the test, in long texts that are full of them.
    r = random.Random(4)
    bits = ["a.b@c.de", "x@y", "10.0.0.255", "1.2.3.256", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (658) 555-4270",
            "+12", "word", "ü😀", "\n", "card", "12 34", "@", "a@b.c@d.e"]
    docs = [(i, " ".join(r.choice(bits) for _ in range(n)), "x") for i, n in enumerate([0, 1, 2, 3, 30, 500, 4000])] + ODD

    def luhn(m):
        d = [int(c) for c in reversed(re.sub("[^0-9]", "", m))]
        return 14 <= len(d) <= 19 and sum(sum(divmod(x * (1 + i % 2), 10)) for i, x in enumerate(d)) % 10 == 0

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    want = {i: sorted((m.start(), rank, m.end(), kind) for rank, (kind, rule, valid) in enumerate(rules)
                      for m in re.finditer(rule, text or "") if valid(m[0])) for i, text, _ in docs}
    found = personal.with_spans(spark.createDataFrame(docs, DOCS)).collect()
    assert {x.id: [(s.start, s.rank, s.end, s.kind) for s in x.spans if s.kind in personal.BASE] for x in found} == want


def test_context_and_known_key_formats(spark):
    # Made-up numbers and keys for the test; contexts stand across and beside the borders of text parts.
    rows = [(n, "é" * n + " ssn: 123-45-6789", "x") for n in (0, 1000, 1015, 1020, 1024, 2040, 5000)]
    rows += [(1, "123-45-6789", "x"), (2, "see AKIA" + "A1B2" * 4 + " or ghp_" + "a1" * 18, "x")]
    found = {x.id: [(s.kind, s.start) for s in x.spans] for x in personal.with_spans(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {**{n: [("social", n + 6)] for n in (0, 1000, 1015, 1020, 1024, 2040, 5000)}, 1: [], 2: [("key", 4), ("key", 28)]}


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>ü</p>\r\n\r\nWARC/1.1\r\n", "", None, "<p>ü</p>\r\n\r\nWARC/1.1\r\n", "x"]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://a/{i}\n", h) for i, h in enumerate(html)],
                                  "id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/archives")
    rows = {r.id: r for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {0: None, 1: None, 2: 1, 3: 0, 4: None}
    assert all(r.payload_bytes == len((html[i] or "").encode()) for i, r in rows.items())
    assert bytes(rows[0].payload).decode() == html[0] and rows[3].payload is None and rows[4].url is None


def test_vector_search_matches_brute_force(spark):
    r = np.random.default_rng(2)
    v = r.integers(-3, 4, (300, 8))
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [1, None])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    found = vectors.top_k(df.filter("id % 50 = 0"), df, 5, block_rows=70).collect()
    want = [(q, k + 1, int(i), int(v[i] @ v[q])) for q in range(0, 300, 50)
            for k, i in enumerate(sorted((i for i in range(300) if i != q), key=lambda i: (-(v[i] @ v[q]), i))[:5])]
    assert sorted(map(tuple, found)) == want


def test_packing_keeps_every_token_once(spark):
    docs = [(i, prose(i, 5 + 40 * i), "x") for i in range(40)] + ODD[:4]
    cut = packing.pieces(spark.createDataFrame(docs, DOCS), packing.tokenizer_path(), capacity=256)
    rows = packing.pack(cut, capacity=256).collect()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    for i, text, _ in docs:
        parts = sorted((r for r in rows if r.id == i), key=lambda r: r.piece)
        assert sum((r.ids for r in parts), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 256 for r in parts[1:])
        assert parts[0].ids_crc32 == zlib.crc32(np.array(parts[0].ids, "<u4").tobytes())
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert len({r.sequence_id for r in rows}) <= 1.05 * sum(r.length for r in rows) / 256 + 1


def test_packed_corpus_holds_whole_sequences(spark):
    docs = [(i % 30, prose(i, 5 + 90 * i), "x") for i in range(40)]  # some ids occur twice
    packed = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(docs, DOCS).withColumnRenamed("id", "doc_id"), "")
    rows = packed.collect()
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length for r in rows)
    whole = packing.sequences(packed.withColumnRenamed("doc_id", "id")).collect()
    assert sum(len(s.ids) for s in whole) == sum(r.length for r in rows)
    assert sum(s.ids.count(0) for s in whole) == 40 and max(len(s.ids) for s in whole) <= 2048


def test_url_rules(spark):
    rules = spark.createDataFrame(urls.SITE_RULES, "host string, path string, verdict string")
    given = ["http://a.EXAMPLE.com/en/1?x", "http://www.example.com/en/", "http://x.net/fr/#a", "http://notnet/fr/", None, "no url",
             "http://com", "http://a.com/?q=://x.net/es/", "http://www.example.com/en/"]
    found = urls.judge(spark.createDataFrame([(u,) for u in given], "url string"), rules).collect()
    rule = ["example.com/en/", "www.example.com/en/", "net/fr/", None, None, None, None, "com/", "www.example.com/en/"]
    want = [(str(u), str(r), "block" if r in ("example.com/en/", "net/fr/") else "allow") for u, r in zip(given, rule)]
    assert sorted((str(r.url), str(r.rule), r.verdict) for r in found) == sorted(want)


def test_long_rule_lists_get_a_larger_filter(spark):
    assert [urls.filter_bits(n) for n in (0, 5, 16_384, 16_385, 4_000_000, 10**9)] == [12, 12, 12, 13, 20, 21]
    rules = spark.range(40_000).selectExpr("concat('h', id, '.org') as host", "'/' as path", "'block' as verdict")
    asked = spark.range(39_000, 41_000).selectExpr("id", "concat('http://www.h', id, '.org/x') as url")
    assert urls.judge(asked, rules).filter("verdict = 'block'").count() == 1000
    assert urls.judge(asked.limit(0), rules).count() == 0


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    right = language.document_languages(spark, tables).join(docs, "doc_id").filter("held_out and lang_pred <> 'und'")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scores = lm.score_documents(spark, tables).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > scores[1]


def test_language_model_trains_when_the_first_block_is_held_out(spark):
    rows = [(i, "a b c d " * 2000, i == 0) for i in range(4)]
    docs = spark.createDataFrame(rows, "id long, text string, held_out boolean").coalesce(1)
    found = lm.score(docs, lm.Settings(block_bytes=1 << 12)).collect()
    assert all(r.score > 0.9 * r.base_score for r in found)


def test_base_scores_count_tokens_over_all_blocks(spark):
    # Small blocks: some words are in one block only, some are held out in one and learned in another.
    texts = [prose(i, 40, 60 + 40 * i) + f" only{i} shared{i // 2}" for i in range(24)] + ["", None, "A a"]
    rows = [(i, t, i % 3 == 0) for i, t in enumerate(texts)]
    found = lm.score(spark.createDataFrame(rows, "id long, text string, held_out boolean"), lm.Settings(block_bytes=500)).collect()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t, _ in rows}
    seen = Counter(w for i, _, out in rows if not out for w in tokens[i])
    total = sum(seen.values())
    for r in found:
        own = tokens[r.id]
        base = sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert abs(r.base_score - base) < 1e-6 * abs(base)
    assert len(found) == len(rows)


def test_counted_blocks_name_common_tokens_only(spark):
    rows = [(i, prose(i, 400, 3000) + " the" * 40, i == 0) for i in range(12)]
    docs = spark.createDataFrame(rows, "id long, text string, held_out boolean")
    blocks = lm.token_blocks(docs, lm.Settings(block_bytes=4000)).localCheckpoint()
    counts = lm.count_tokens(blocks)
    known, _, distinct = lm.vocabulary(counts.filter("count > 0"), lm.Settings())
    counted = lm.with_counts(blocks, counts, known)
    named = {t % 2**64 for r in counted.collect() for _, _, t in r.found if t is not None}
    assert "tokens" not in counted.columns and set(known.head.tolist()) <= named and len(named) < distinct / 2


def test_gradients_of_predictions():
    known = gru.Vocabulary(np.arange(100, dtype=np.uint64), np.arange(200.0, 100, -1), np.array([5.0, 9.0]))
    model, rng = gru.Model(known, 4), np.random.default_rng(2)
    states, number = rng.normal(size=(50, 4)).astype(np.float32), rng.integers(0, 102, 50)
    kind = np.where(number < 100, number // gru.CLASS_SIZE, number - 98)
    for name in ("classes", "tokens"):
        model.weights[name] += rng.normal(0, 0.3, model.weights[name].shape).astype(np.float32)
    slopes: dict = {}
    _, back = model.predict(states, kind, number, slopes)

    def change(values, at):
        """How the mean loss follows one value."""
        losses, old = [], values[at]
        for values[at] in (old + 0.01, old - 0.01):
            losses.append(-model.predict(states, kind, number)[0].astype(float).mean())
        values[at] = old
        return (losses[0] - losses[1]) / 0.02

    assert abs(change(states, (7, 2)) - back[7, 2]) < 1e-4
    for name, at in (("classes", (1, 3)), ("classes", (4, 0)), ("tokens", (0, 2, 5)), ("tokens", (1, 4, 7))):
        assert abs(change(model.weights[name], at) - slopes[name][at]) < 1e-4


def test_toxicity_is_learned_from_tables(spark):
    rows = [(i, prose(i, 60) + (" vile insult" if i % 4 == 0 else "")) for i in range(400)]  # invented insults
    model = toxicity.train(spark.createDataFrame([*rows, (None, None)], "id long, text string"),
                           spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 400, 2)], "id long, toxic int"), prior=0.25)
    texts = spark.createDataFrame([(prose(999, 50) + " vile insult",), (prose(998, 50),), (None,), ("",)], "text string")
    scores = [r[0] for r in texts.select(model.score("text")).collect()]
    assert scores[0] > 0.5 > max(scores[1:]) and min(scores) >= 0


def test_toxicity_of_unseen_texts():
    r = random.Random(3)
    texts = [prose(i, 60) + (" vile insult" if i % 4 == 0 else "") for i in range(400)]  # invented insults
    known = np.array([i % 8 == 0 for i in range(400)])
    buckets, weights, bias = toxicity.fit(pa.array(texts), known, 0.25)
    model = toxicity.ToxicityModel(buckets, weights, bias, toxicity.Settings())
    scores = model.score_texts(pa.array([prose(999, 50) + " vile insult", prose(998, 50), None, ""]))
    assert scores[0] > 0.5 > scores[1:].max() and (scores >= 0).all()


def test_empty_tables_train_nothing(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "id long, toxic int")
    assert toxicity.train(none, labels).score_texts(pa.array(["x"]))[0] < 0.5
    assert language.train(none.withColumn("lang", F.lit("en"))).languages == []
    assert lm.score(none.withColumn("held_out", F.lit(False))).count() == 0
