"""Byte pairs, phrases, the Merkle manifest and dense near copies against plain versions, on small rows made here."""

import base64
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ballotlake.llm import byte_pairs, merkle_manifest, near_duplicates, phrases, pieces, text_arrays, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, key long"
ODD = [
    (1, None, None, None, None, 0, 0), (2, "", "en", "a", 0, 0, 0), (3, " \n\t ", "en", "a", 4, 0, 0), (4, "One", None, "a", 3, 0, 0), (4, "One", None, "a", 3, 0, 0),
    (5, "it's 漢字 🙂  x\x85\xa0y <|endoftext|>\n\n", "xx", "é", 9, 0, 0), (6, "ab" * 30_000, "en", None, 1, 0, 0), (None, "no id, no id", "en", "a", 5, 0, 0), (7, "=" * 700 + " a", "en", "a", 6, 0, 0),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks_file():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def library(path):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=pieces.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_byte_pairs_equal_the_library_and_decode_to_the_text(odd, empty, ranks_file):
    known = library(ranks_file)
    found = byte_pairs.decode(byte_pairs.encode(odd, ranks_file), ranks_file).collect()
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.decoded)) for r in found) == Counter(
        (r[0], tuple(known.encode_ordinary(r[1] or "")), (r[1] or "").encode()) for r in ODD
    )
    assert byte_pairs.decode(byte_pairs.encode(empty, ranks_file), ranks_file).count() == 0


@pytest.mark.parametrize("letters", ["ab", " etaoin", "=-_ ", "̀漢é🙂 ", " \n\t.'stre09x\x85\xa0\x1c½"])
def test_random_strings_get_the_ids_of_the_library(letters, ranks_file):
    rnd, known, codec = random.Random(1), library(ranks_file), byte_pairs.codec_for(ranks_file)
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randint(0, 40))) for _ in range(3000)]
    assert codec.encode_texts(texts) == [known.encode_ordinary(t) for t in texts]


def test_a_small_vocabulary_merges_as_its_ranks_say():
    codec = byte_pairs.BytePairs({"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5, "ca": 6, "aa": 7, "aaaa": 8})
    for n in range(1, 9):
        for k in range(3**n if n < 8 else 2000):
            part = "".join("abc"[k // 3**i % 3] for i in range(n))
            want = [part] if part in codec.ranks else codec.merge(part)
            assert codec.encode_part(part) == [codec.ranks[t] for t in want], part


def test_a_full_piece_table_keeps_giving_the_same_ids():
    table = pieces.PieceTable(lambda texts: [list(t.encode()) for t in texts], most=20)
    rnd = random.Random(3)
    for _ in range(50):
        texts = ["".join(rnd.choice("ab ") for _ in range(12)).encode() for _ in range(3)]
        data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
        assert [bytes(x.astype(np.uint8)) for x in table.texts(data, offsets, pieces.stretch_borders(data, offsets))] == texts


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The top hash and each node's (before, after) pairs."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for j in run:
                for leaf in groups[j]:
                    proofs[leaf].append(("".join(nodes[i] for i in run if i < j), "".join(nodes[i] for i in run if i > j)))
        nodes, groups = [digest("".join(nodes[i] for i in run)) for run in runs], [[x for i in run for x in groups[i]] for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 3])
def test_the_manifest_equals_a_plain_tree(spark, fanout):
    rows = [(None if k == 3 else k, lang, digest(f"{lang}{k}")) for lang, n in ((None, 1), ("de", 2), ("en", 37), ("é", 5)) for k in range(n)] + [(4, "en", digest("en4"))]
    got = merkle_manifest.prove(spark.createDataFrame(rows, "doc_id long, lang string, leaf string"), fanout=fanout)
    got = got.withColumn("folded", merkle_manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    want, tops = [], []
    for lang in (None, "de", "en", "é"):
        members = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        tops.append((members, *plain_tree([r[2] for r in members], fanout)))
    root, upper = plain_tree([t[1] for t in tops], fanout)
    for (members, top, proofs), above in zip(tops, upper, strict=True):
        want += [(*r, top, root, tuple(p + above)) for r, p in zip(members, proofs, strict=True)]
    assert Counter((r.doc_id, r.lang, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got) == Counter(want)
    assert all(r.folded == root for r in got)


def test_leaves_tell_null_from_text_and_empty_tables_have_no_root(odd, empty):
    leaf = merkle_manifest.leaf_hash(*map(F.col, merkle_manifest.LEAF_COLUMNS))
    found = {r[0]: r[1] for r in odd.select("doc_id", leaf).collect()}
    assert found[1] == digest("1:1----") and found[5] == digest(f"1:52:é2:xx1:9{len(ODD[5][1].encode())}:{ODD[5][1]}")
    assert merkle_manifest.prove(odd.withColumn("leaf", leaf)).count() == len(ODD)
    assert merkle_manifest.prove(empty.withColumn("leaf", leaf)).count() == 0


def plain_phrases(rows, least):
    """Brute-force counts, scores and cover of all phrases."""
    total, counts = Counter(), {}
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if a >= least and len(p) > 1}
        covered = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * c[p[i:j]]}
        best = []
        for p in found.keys() - covered:
            score, k = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, le, r, total[lang], -s) for i, (s, a, p, le, r) in enumerate(sorted(best))]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark, odd, empty):
    rnd = random.Random(4)
    words = ["en", "es", "The", "ÉA", "river", "of", "of", "light", "x"]
    rows = [("".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "\t ", ". ", "\n"]) for _ in range(rnd.randint(0, 60))), rnd.choice(["en", "es", None])) for _ in range(300)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(6)
    assert sorted(map(tuple, phrases.top_phrases(docs, least=12).collect())) == plain_phrases(rows, 12)
    assert phrases.top_phrases(odd).count() == phrases.top_phrases(empty).count() == 0


def test_counting_rare_words_stores_little(spark, tmp_path, monkeypatch):
    """Nearly all words of these made-up texts occur once; what is stored for them stays near the size of the texts."""
    rnd = random.Random(6)
    texts = [" ".join(f"{rnd.getrandbits(36):09x}" for _ in range(100)) + " in the end" for _ in range(1500)]
    monkeypatch.setattr(phrases, "new_run_dir", lambda _, job: f"{tmp_path}/{job}/{rnd.getrandbits(60)}")
    found = phrases.top_phrases(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")).collect()
    assert [(r.phrase, r.a, r.n) for r in found] == [("in the end", 1500, 1500 * 103)]
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file()) < 2 * sum(map(len, texts))


def test_dense_near_copies_lose_no_link(spark):
    """Edited copies of one text, most of them less than 0.8 alike, against all pairs."""
    rnd = random.Random(5)
    base = [f"w{rnd.randint(0, 10**6)}" for _ in range(120)]
    texts = []
    for _ in range(400):
        words = list(base if not texts or rnd.random() < 0.7 else texts[rnd.randrange(len(texts))])
        for _ in range(rnd.randint(1, 9)):
            words[rnd.randrange(len(words))] = f"v{rnd.randint(0, 10**6)}"
        texts.append(words)
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    label = list(range(len(texts)))

    def top(x):
        while label[x] != x:
            x = label[x]
        return x

    for i in range(len(sets)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common >= 0.8 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((top(i), top(j)))
                label[b] = a
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.find_duplicates(docs).collect()} == {i: top(i) for i in range(len(texts))}


def test_lexicons_hold_every_telling_stem(spark):
    """More than 50,000 stems that only toxic texts have (invented words)."""
    texts = [(" ".join(f"q{k:05d}z".translate(str.maketrans("0123456789", "abcdefghij")) for k in range(n, n + 30_000)), 1) for n in (0, 30_000) for _ in range(4)]
    found = toxicity.learn_voters(spark.createDataFrame(texts + [("calm words", 0)] * 200, "text string, toxic int"))
    assert sum(len(x) for (size, _), x in found.lexicons.items() if size == 99) == 60_000


def test_shingles_of_texts_without_a_match_are_not_shuffled(spark):
    sketches = spark.createDataFrame([(k, [k, k + 1], 2) for k in range(100)], "row long, shingles array<int>, size long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables that Spark itself takes for large
    try:
        found = near_duplicates.shingles_of(spark.range(0, 100, 10).withColumnRenamed("id", "text"), sketches)
        assert sorted(r.text for r in found.collect()) == [*range(0, 100, 10)]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_hashing_a_large_batch_needs_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": ["some words of a text " * 100] * 2_000})
    text_arrays._powers.clear()
    tracemalloc.start()
    try:
        for _, data, offsets in text_arrays.texts_of([batch], "text"):
            borders = pieces.stretch_borders(data, offsets)
            text_arrays.span_hashes(data, borders[:-1], borders[1:])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40_000_000  # ten times the text
