"""The corpus operators against brute force, round trips and held-out rows.

All texts are made up here: words are drawn from small invented vocabularies.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainscape.llm import decontamination, disclosure, language, packing, quality, repeats, token_files, url_rules
from rainscape.llm import exact_duplicates as exact
from rainscape.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, lang string, score int, rank string, keep_id long"


def table(spark, texts, first=0, lang=None):
    """Documents with columns whose names clash with those of the operators' results."""
    rows = [(first + i, t, lang, 1, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


ODD = [None, "", " ", "a", "a", None, "Zürich 北京 ́", prose(1, 30_000), prose(1, 30_000), "x" * 300_000]


@pytest.fixture(scope="module")
def odd(spark):
    docs = table(spark, ODD)
    return docs.union(docs.limit(3)).union(spark.createDataFrame([(None, "no id", None, None, None, None)], SCHEMA))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_fingerprints_combine():
    fingerprint = exact.Fingerprint()
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 3 * exact.CHUNK_BYTES + 17, np.uint8).tobytes()
    for which, (base, prime) in enumerate(zip(exact.BASES, exact.PRIMES)):
        whole = 0
        for byte in data[:2000]:
            whole = (whole * base + byte + 1) % prime
        a, b = (np.frombuffer(x, np.uint8) for x in (data[:700], data[700:2000]))
        assert exact.combine(fingerprint.chunk(a, which), fingerprint.chunk(b, which), len(b), base, prime) == whole
    assert fingerprint(data) != fingerprint(data[:-1] + bytes([data[-1] ^ 1]))


def test_exact_duplicates(spark, odd, empty, monkeypatch):
    got = {r.doc_id: r for r in exact.exact_duplicates(odd).collect()}
    assert len(got) == len(ODD) + 1
    for i, text in enumerate(ODD):
        same = [j for j, t in enumerate(ODD) if (t or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
    assert exact.exact_duplicates(empty).count() == 0


def test_colliding_fingerprints_are_split_by_text(spark, monkeypatch):
    docs = table(spark, ["ab", "cd", "ab"])
    prints = docs.select("doc_id", F.lit(7).cast("long").alias("print"), F.lit(2).cast("long").alias("bytes"))
    groups = prints.withColumns({"keep_id": F.lit(2).cast("long"), "group_size": F.lit(3).cast("long")})
    key = ["print", "bytes"]
    split = exact._split_collisions(docs.select("doc_id", "text"), prints, groups, prints.select(*key).distinct(), key)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in split.collect()} == {0: (2, 2), 1: (1, 1), 2: (2, 2)}


def removed_by_hand(texts, length):
    seen, out = set(), []
    for text in texts:
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        out.append((len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return out


@pytest.mark.parametrize("shortest", [None, 2])
def test_repeated_passages(spark, shortest):
    texts = [prose(i, 60, 30) for i in range(30)]
    texts += [texts[3], f"{texts[4]} {texts[4]}", texts[5][40:] + " " + texts[6], None, "", "w1 " * 50, "w1 " * 9]
    got = repeats.remove_repeats(table(spark, texts), 8, shortest).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.text) for r in got] == removed_by_hand(texts, 8)


def test_repeated_passages_of_odd_rows(odd, empty):
    rows = repeats.remove_repeats(odd).collect()
    assert len(rows) == len(ODD) + 4
    removed = {r.doc_id: r.n_removed for r in rows}
    assert removed[7] == 0 and removed[8] == 30_000 and removed[None] == 0
    assert repeats.remove_repeats(empty).count() == 0


def test_near_duplicates(spark, odd, empty):
    texts = []
    for i in range(12):
        words = prose(i, 200).split()
        texts.append(" ".join(words))
        for k in range(6):
            changed = words[: 197 - 13 * k] + ["new"] * k
            texts.append(" ".join(changed))
    texts += [texts[0], texts[0], "one two", "One two", "", None]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    links = [
        {j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)
    ]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(texts))]
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (root[i], len(links[i])) for i in range(len(texts))}
    assert {r.doc_id: r.class_id for r in near_duplicates(odd).collect()}[8] == 7
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_linked_through_a_later_document(spark):
    texts = {}
    for i in range(12):
        words = prose(i + 50, 200).split()
        texts |= {10 * i + 1: words[24:], 10 * i + 2: words[:-24], 10 * i + 5: words}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert got == {i: (i - i % 10 + 1, 2 if i % 10 == 5 else 1) for i in texts}


def test_contamination(spark, odd, empty):
    items = [prose(1000 + i, 14, 12) for i in range(6)] + ["w1 w2", "w2", "", None, "w3 W3 w3"]
    texts = [prose(i, 80, 12) for i in range(40)] + [f"X {items[0]}! {items[1].upper()}", None, ""]
    got = decontamination.contamination(table(spark, texts), benchmark(spark, items), 4).collect()
    for row in got:
        words = (texts[row.doc_id] or "").replace("!", " ").lower().split()
        hit, found = [False] * len(words), set()
        for item, text in enumerate(items):
            own = (text or "").lower().split()
            n = min(4, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else ()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit[i : i + n] = [True] * n
                    found.add(str(item))
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(words), sum(hit), found)
    assert decontamination.contamination(odd, benchmark(spark, [])).count() == len(ODD) + 4
    assert decontamination.contamination(empty, benchmark(spark, items)).count() == 0


def test_large_benchmarks_take_several_automata(spark, monkeypatch):
    items = [prose(2000 + i, 15) for i in range(8)]
    texts = [f"before {item} after" for item in items] + ["clean text stays", None]
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 40)
    found = decontamination.contamination(table(spark, texts), benchmark(spark, items)).collect()
    assert [r.n_hit for r in sorted(found)] == [15] * 8 + [0, 0]
    cleaned = decontamination.decontaminate(table(spark, texts), benchmark(spark, items), most_share=1.0)
    assert cleaned.columns == table(spark, []).columns
    assert [r.text for r in cleaned.orderBy("doc_id").collect()] == ["before  after"] * 8 + texts[8:]


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("b.com", "/x/y", "block"), ("a.b.com", "", "allow"), (None, "/", "block")],
        "host string, path string, verdict string",
    )
    cases = {
        "http://B.com/x/yz": ("b.com/x/y", "block"), "http://a.b.com/x/y?q": ("b.com/x/y", "block"),
        "http://a.b.com": ("a.b.com", "allow"), "http://ab.com/x/y": ("com/", "allow"), "http://b.com": (None, "hold"),
        "no url": (None, "hold"), None: (None, "hold"), "ftp://com/" + "d/" * 5000: ("com/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    got = url_rules.judge(pages.union(pages.limit(2)), rules, "hold").orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == list(cases.values())
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    assert url_rules.judge(pages, rules.limit(0)).count() == len(cases)


def test_packing_plan():
    rng = random.Random(4)
    for capacity, counts in [(100, {rng.randrange(1, 101): rng.randrange(1, 3000) for _ in range(70)}), (10, {10: 3}), (10, {1: 5})]:
        bins = packing.plan(dict(counts), capacity)
        used = {}
        for n, lengths in bins:
            assert sum(lengths) <= capacity
            for length in lengths:
                used[length] = used.get(length, 0) + n
        assert used == counts
        plain = packing._best_fit([], counts, capacity)  # best fit, longest first
        assert sum(n for n, _ in bins) <= 1.01 * sum(n for n, _ in plain)
    assert packing.plan({}, 10) == []


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def ids_by_library(path, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [0]


def test_packed_sequences(spark, odd, empty):
    path, texts = tokenizer("word_bpe_49k.json"), ["It's one", None, prose(3, 400), "Été  \n 12 !!", ""]
    rows = packing.pack(table(spark, texts), path, 256).collect()
    sequences = {}
    for r in rows:
        ids = ids_by_library(path, texts[r.doc_id])[r.start : r.start + r.length]
        assert r.start == 256 * r.piece and r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        assert [a for a, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert packing.pack(odd, path).where("piece = 0").count() == len(ODD) + 4
    assert packing.pack(empty, path).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, np.uint64).astype("<u4")
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-bits * 1001 // 8)
    assert (token_files.unpack_ids(packed, bits, 1001) == ids).all()


def test_token_files(spark, odd, empty, monkeypatch):
    path, texts = tokenizer("byte_bpe_50k.json"), ["b  b\n\n c", None, prose(3, 70_000), "Été 12", ""]
    docs = table(spark, texts).orderBy(F.desc("doc_id"))
    manifest = token_files.write_tokens(docs, token_files.token_folder(docs), path)
    rows, start = token_files.read_tokens(manifest).orderBy("start").collect(), 0
    for r, text in zip(rows, texts, strict=True):
        ids = ids_by_library(path, text)
        assert (r.start, r.n_tokens) == (start, len(ids)) and np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)
    last = manifest.orderBy(F.desc("start")).first()
    file = token_files.TokenFile(last.path)
    assert file.ids(file.n_ids - 1, file.n_ids).tolist() == [0]
    file.close()
    back = token_files.read_tokens(token_files.write_tokens(odd, token_files.token_folder(odd), path)).collect()
    assert len(back) == len(ODD) + 4 and min(back, key=lambda r: r.start).doc_id is None
    assert token_files.read_tokens(token_files.write_tokens(empty, token_files.token_folder(empty), path)).count() == 0


def test_personal_data_rules():
    # Made-up addresses and numbers.
    text = "é a.b@c-d.org, 10.0.0.256 10.0.0.255 4111 1111 1111 1111 4111111111111112 +41 (44) 555-0101 +1 23"
    assert [(disclosure.KINDS[k], text[a:b]) for k, a, b in disclosure.entities(text)] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.255"), ("phone", "+41 (44) 555-0101"),
    ]
    assert disclosure.is_card("4111-1111-1111-1111") and not disclosure.is_ip("1.1.1." + "9" * 5000)
    assert disclosure.sanitise("call x now", [(3, 5, 6), (4, 7, 10)]) == "call <phone> "


def test_terms_that_disclose(spark, odd, empty):
    # A made-up person's nickname stands nowhere but near the address.
    texts = [f"{prose(i, 8)} zorro wrote from zorro@example.org {prose(i + 90, 5)}" for i in range(9)]
    texts += [f"{prose(i + 500, 30)} wrote from" for i in range(300)]
    rows = disclosure.disclosures(table(spark, texts)).collect()
    terms = [{texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind > 3} for r in rows if r.doc_id < 9]
    assert terms == [{"zorro"}] * 9
    assert not any(r.spans for r in rows if r.doc_id >= 9)
    assert disclosure.disclosures(odd).count() == len(ODD) + 4
    assert disclosure.disclosures(empty).count() == 0


def test_copies_and_signatures_do_not_hide_terms(spark):
    # Made-up people: one is named in a passage with many copies, one in a signature that never changes.
    texts = [f"{prose(i, 8)} zorro wrote from zorro@example.org {prose(i + 90, 5)}" for i in range(5)]
    texts += texts[:1] * 200
    texts += [f"{prose(i + 900, 20)} regards diego vega diego@example.com" for i in range(40)]
    texts += [f"{prose(i + 2000, 30)} wrote from regards" for i in range(2000)]
    rows = {r.doc_id: r.spans for r in disclosure.disclosures(table(spark, texts)).collect()}
    removed = [{texts[i][s.start : s.end] for s in rows[i] if s.kind == 4} for i in range(len(texts))]
    assert all("zorro" in terms for terms in removed[:205])
    assert all({"diego", "vega"} <= terms for terms in removed[205:245])
    assert not any({"wrote", "from", "regards"} & terms for terms in removed) and not any(removed[245:])


def test_languages(spark, odd, empty):
    sounds = {"aa": "ka lo mi tu", "bb": "schr eng ung acht", "cc": "eau oui qué ço"}

    def text(seed, lang):
        rng = random.Random(f"{seed}{lang}")
        return " ".join("".join(rng.choices(sounds[lang].split(), k=3)) for _ in range(40))

    learned, asked = (
        [table(spark, [text(i + shift, x) for i in range(40)], 1000 * k, x) for k, x in enumerate(sounds)] for shift in (0, 99)
    )
    model = language.learn(learned[0].union(learned[1]).union(learned[2]))
    docs = asked[0].union(asked[1]).union(asked[2])
    names = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert np.mean([r.lang == names[r.doc_id] for r in docs.collect()]) > 0.98
    found = language.identify(odd, model).collect()
    assert len(found) == len(ODD) + 4 and all(r.lang_pred == "und" for r in found if r.doc_id in (0, 1, 2, 5))
    assert language.learn(empty) is None and language.identify(odd, None).where("lang_pred <> 'und'").count() == 0
    assert language.keep_identified(odd, model).columns == odd.columns


@pytest.mark.parametrize("classes", [1, 2, 4, 7, 20])
def test_codewords_differ(classes):
    codes = language.codewords(classes)
    assert len({tuple(c) for c in codes}) == classes and set(np.unique(codes)) <= {-1, 1}


def test_quality(spark, odd, empty):
    texts = [prose(i, 60) if i % 2 else prose(i, 60).replace(" ", " | ") for i in range(300)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    weights = quality.learn(docs, labels.where("doc_id < 150"))
    right = [(r.score >= 0.5) == bool(r.doc_id % 2) for r in quality.score(docs, weights).collect() if r.doc_id >= 150]
    assert np.mean(right) > 0.98
    scores = quality.score(odd, weights).collect()
    assert len(scores) == len(ODD) + 4 and all(0 <= r.score <= 1 for r in scores)
    assert quality.score(odd, quality.learn(empty, labels)).where("score <> 0.5").count() == 0


def test_pipeline_stages_keep_columns_and_odd_rows(spark, odd, empty, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    tokenizer("word_bpe_49k.json")
    benchmark(spark, [prose(7, 20), None]).write.parquet(f"{tmp_path}/benchmark.parquet")
    labelled = table(spark, [prose(i, 50) for i in range(20)], 100, "xx")
    for docs in (odd.unionByName(labelled), empty):
        columns = docs.columns
        for name, stage in pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path)).checkpoint()
            assert docs.columns == columns, name
        packed = pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
