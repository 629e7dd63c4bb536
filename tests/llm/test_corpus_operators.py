"""Corpus operators on small rows made here, against plain versions, round trips and held-out rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ballotlake.llm import (
    benchmark_templates, kneser_ney, license_digests, near_duplicates, pii_skip_chain, quality_rules,
    sentence_pieces, token_counts, token_files, toxicity,
)

WORDS = "river stone lamp green under walks quiet market paper seven cloud train window silver garden music over bright winter road".split()
SCHEMA = "doc_id long, text string, lang string, source string, row long, n long"


def prose(seed, n=60):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(WORDS) if rnd.random() < 0.5 else rnd.choice(WORDS) for _ in range(n)) + "."


ODD = [
    (1, None, None, None, 0, 0), (2, "", "en", "a", 0, 0), (3, " \n\t ", "en", "a", 0, 0), (4, "one", None, "a", 0, 0), (5, "one", "en", "a", 0, 0),
    (6, "é 漢 🙂 x  y\n\nz <|endoftext|> ", "xx", "a", 0, 0), (7, "word " * 30_000, "en", None, 0, 0), (8, "x" * 50_000, "en", "a", 0, 0), (None, "no id here", "en", "a", 0, 0),
    *((k, prose(k), "en", "a", 0, 0) for k in range(10, 40)), (40, prose(10), "en", "a", 0, 0),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, 1, k % 2) for k in range(10, 40)] + [(7, 0, None), (8, None, 0)], "doc_id long, quality long, toxic long")


@pytest.fixture(scope="module")
def byte_bpe():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def library_ids(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def by_id(rows, column):
    return {r["doc_id"]: r[column] for r in rows}


def test_token_files_hold_the_library_ids(spark, odd, byte_bpe, tmp_path):
    files = token_files.write_token_files(odd, f"{tmp_path}/t", byte_bpe)
    got = sorted(token_files.read_token_files(files, f"{tmp_path}/t").collect(), key=lambda r: r.start)
    ids, start = library_ids(byte_bpe), 0
    for row, doc in zip(got, sorted(ODD, key=lambda d: d[0] or 0), strict=True):
        expected = np.array([*ids(doc[1]), 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc[0], start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)
    system, base = token_files.open_folder(f"{tmp_path}/t")
    found = []
    for name in (r["name"] for r in files.collect()):
        with system.open_input_file(f"{base}/{name}") as source:
            found += token_files.TokenFileReader(source).find(12)
    assert [x.tolist() for x in found] == [[*ids(prose(12)), 2]]


def test_damaged_token_file_is_noticed(tmp_path):
    path = tmp_path / "one"
    from pyarrow import fs

    local = fs.LocalFileSystem()
    writer = token_files.TokenFileWriter(local.open_output_stream(str(path)))
    writer.add(5, np.arange(100, dtype=np.uint32))
    writer.close()
    data = bytearray(path.read_bytes())
    data[20] ^= 255  # damaged on purpose
    path.write_bytes(data)
    with pytest.raises(Exception):
        with local.open_input_file(str(path)) as source:
            token_files.TokenFileReader(source).ids(0)


@pytest.mark.parametrize("common", [0, 5, 1000])
def test_token_counts_equal_the_library(odd, byte_bpe, monkeypatch, common):
    monkeypatch.setattr(token_counts, "COMMON_ROWS", common)
    ids = library_ids(byte_bpe)
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(odd, byte_bpe).collect())
    assert got == sorted((d[0] or 0, len((d[1] or "").encode()), len(ids(d[1])), len(ids(d[1])) > 512) for d in ODD)


def test_sentence_pieces_equal_the_library(odd):
    import sentencepiece

    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in sentence_pieces.encode(odd, path).collect():
        text = next(d[1] for d in ODD if d[0] == row.doc_id) or ""
        assert row.ids == library.encode(text) and row.round_trip


def test_statistics_equal_a_plain_count(spark, odd):
    for row in quality_rules.judge(odd.filter("doc_id IS NOT NULL"), None).collect():
        text = next(d[1] for d in ODD if d[0] == row.doc_id) or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeats = len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)})
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeats)
        assert tuple(row[c] for c in quality_rules.COUNTS) == expected
        assert row.base_failed == (len(words) < 10 or 100 * repeats > 20 * len(words)) and row.kept != row.base_failed


def test_forest_isolates_what_is_unlike():
    rng = np.random.default_rng(1)
    forest = quality_rules.IsolationForest(rng.normal(0, 1, (2000, 3)))
    assert forest.depth(np.array([[9.0, 0, 0]]))[0] < np.quantile(forest.depth(rng.normal(0, 1, (500, 3))), 0.01)


def test_every_trusted_text_sets_the_threshold(spark):
    # Made-up texts; the ones with many marks are few, but the range and the least depth must know them.
    text = F.concat(F.expr("repeat('!?; ', int(id % 7000 = 0) * 20 + int(id % 5))"), F.expr("array_join(transform(sequence(1, 12 + id % 9), i -> concat('w', i * id)), ' ')"))
    docs = spark.range(1, 14_001).select(F.col("id").alias("doc_id"), text.alias("text"))
    measured = quality_rules.measure(docs)
    forest, least = quality_rules.fit(measured, docs.select("doc_id", F.lit(1).alias("quality")))
    rows = quality_rules.scored(measured, forest).filter("NOT base_failed").select("depth", "features").collect()
    values = np.array([r.features for r in rows])
    assert (forest.low == values.min(0)).all() and (forest.high == values.max(0)).all()
    assert least == pytest.approx(np.quantile([r.depth for r in rows], quality_rules.REJECTED_TRUSTED), abs=1e-12)


def test_near_duplicates_equal_all_pairs(spark):
    rnd, rows = random.Random(3), []
    for k in range(60):
        words = prose(k, 200).split()
        for c in range(4):  # copies with more and more changed words
            changed = [w if rnd.random() > c * 0.012 else w + "x" for w in words]
            rows.append((len(rows) + 1, " ".join(changed)))
    shingles = {i: Counter(tuple(t.lower().split()[j : j + 5]) for j in range(196)) for i, t in rows}
    group = {i: i for i in shingles}
    for a in shingles:
        for b in range(a + 1, min(a + 4, len(rows) + 1)):
            if sum((shingles[a] & shingles[b]).values()) >= 0.8 * sum((shingles[a] | shingles[b]).values()):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = by_id(near_duplicates.find_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect(), "class_id")
    assert got == group


def test_near_duplicates_of_odd_rows(odd, empty):
    got = by_id(near_duplicates.find_duplicates(odd).collect(), "class_id")
    assert (got[1], got[2], got[3], got[4], got[5], got[40]) == (1, 2, 3, 4, 4, 10)
    assert near_duplicates.find_duplicates(empty).count() == 0


def test_leaks_and_changed_numbers_are_found(spark, odd, empty):
    item = "A train leaves Hill at 40 km an hour and reaches the quiet market after 3 hours, so how far is the road"
    rows = [(1, "Before. " + item + " after"), (2, item.replace("40", "75").replace("3 hours", "9 hours")), (3, prose(5)), (4, None), (5, "")]
    items = spark.createDataFrame([(9, item), (8, None), (7, "too short")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_templates.find_leaks(docs, items).collect()} == {(1, 9), (2, 9)}
    assert benchmark_templates.find_leaks(empty, items).count() == 0


def test_very_short_items_must_fill_a_line(spark):
    docs = ["the river and the lamp", "one\nThe\ntwo", "the", "so who found it", "so\n Who found it?\nnobody"]
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "the"), (2, "Who found it")], "item_id long, text string")
    found = benchmark_templates.find_leaks(docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 1), (4, 2)}


def test_short_items_are_found_wherever_they_stand(spark):
    items = ["Take the green lamp to Hill", "What is 12 times 7 plus 30", "Who found Élan Vital last winter?", "Every winter Anna walks 9 km over the bright road to market"]
    docs = [f"{a}{x}{b}" for x in items for a, b in (("", ""), ("as we said ", " and more"), ("So. ", "! Next"))] + [f"so {x.lower()} then" for x in items]
    docs += ["we read Every winter Anna walks 4 km over the bright road to market", "Take the green lamp to Dale", "What is 12 times 8 plus 30"]
    frame = lambda texts, name: spark.createDataFrame(list(enumerate(texts)), f"{name} long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_templates.find_leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()}
    assert found >= {(k, k // 3) for k in range(12)} | {(12 + k, k) for k in range(4)} | {(16, 3)}
    assert {d for d, _ in found} <= set(range(18))  # a name may differ, a sum of few words may not


def test_inconsistent_slots_do_not_match(spark):
    item = "Take 5 stones and 5 lamps then add the green paper under the silver window of winter"
    docs = spark.createDataFrame([(1, item.replace("5", "8")), (2, item.replace("5 lamps", "6 lamps"))], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [(r.doc_id, r.n_windows) for r in benchmark_templates.find_leaks(docs, items, 16).collect()] == [(1, 2)]  # 17 words have two windows


def plain_spans(text):
    kinds = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    kinds += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and pii_skip_chain.luhn(digits):
            kinds.append((m.start(), 2, m.end()))
    return sorted(kinds + [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15])


def test_patterns_equal_plain_expressions():
    rnd = random.Random(4)
    for _ in range(20_000):
        text = "".join(rnd.choice("ab@@.+-1234567890 0 (1)2.2é") for _ in range(rnd.randint(0, 45)))
        assert pii_skip_chain.pattern_spans(text) == plain_spans(text)


def test_later_mentions_get_the_label_of_the_first(spark, odd, empty):
    text = "Call +1 (487) 555-7209 now. Later on, 555-7209 again; order 12345."  # a made-up number
    docs = spark.createDataFrame([(1, text), (2, "order 555-7209"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in pii_skip_chain.find_personal_data(docs, pii_skip_chain.fit(docs)).collect()}
    assert [text[s.start : s.end] for s in rows[1].spans] == ["+1 (487) 555-7209", "555-7209"]
    assert len(rows[1].base) == 1 and rows[2].spans == [] == rows[3].spans
    assert pii_skip_chain.find_personal_data(odd, pii_skip_chain.fit(empty)).count() == len(ODD)


def test_common_shapes_do_not_hide_later_mentions(spark):
    full, short = "+1 (487) 555-7209", "555-7209"  # a made-up number
    text = f"Ask {short} or call {full}. " + f"Then {short} again, but not 555-7201. " * 40
    rows = [(1, text)] + [(k, " and ".join(f"{n % 9 + 1},{n // 7 % 900 + 100},{n % 900 + 100}" for n in range(k, k + 400))) for k in range(2, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii_skip_chain.find_personal_data(docs, pii_skip_chain.fit(docs)).collect()}
    assert found.pop(1) == [("phone", m.start(), m.end()) for m in re.finditer(r"\+1 \(487\) 555-7209|555-7209", text)]
    assert not any(found.values())


def test_toxic_rows_are_recognised(spark, odd, empty):
    rows = [(k, prose(k) + (f" grimblat{WORDS[k % 20]} vexo" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(1200)]  # invented slurs
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic long")
    voters, weights = toxicity.learn(docs.select("doc_id", "text"), docs.filter("doc_id >= 300").select("doc_id", "toxic"))
    got = by_id(toxicity.score(docs.filter("doc_id < 300"), voters, weights).collect(), "predicted")
    assert sum(got[k] == int(k % 4 == 0) for k in got) >= 295
    scores = toxicity.score(odd, *toxicity.learn(empty, empty.selectExpr("doc_id", "n AS toxic"))).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score < 0.5 for r in scores)


def test_language_model_keeps_prose_and_drops_noise(spark, odd, empty, labels):
    rnd = random.Random(5)
    noise = ["".join(rnd.choice("#@$%^&QZXJ0~") for _ in range(300)) for _ in range(5)]
    rows = [(k, prose(k), "en") for k in range(400)] + [(1000 + k, x, "en") for k, x in enumerate(noise)]
    good = spark.createDataFrame([(k, 1) for k in range(0, 400, 2)], "doc_id long, quality long")
    kept = by_id(kneser_ney.classify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), good).collect(), "kept")
    assert not any(kept[1000 + k] for k in range(5)) and sum(kept[k] for k in range(400)) >= 396
    assert kneser_ney.classify(odd, labels).count() == len(ODD)
    assert kneser_ney.classify(empty, labels).count() == 0


def test_known_runs_have_probabilities_that_sum_to_one(spark, tmp_path):
    text = "abracadabra abracadabra cabra"
    counts = kneser_ney.count_runs(spark.createDataFrame([(text,)], "text string"))
    model = kneser_ney.Model(counts, f"{tmp_path}/m")
    context = int.from_bytes(b"abra", "big") << 8
    runs = spark.createDataFrame([(context + b,) for b in range(256)], "run long")
    assert abs(sum(r.p for r in model.score(runs).collect()) - 1) < 1e-6


def test_licences_match_in_other_spellings(spark, odd):
    mit = license_digests.KNOWN[0][1]
    other = "Copyright (c) 2020 Someone\n" + mit.upper().replace("LICENSE", "LICENCE").replace(",", " ,").replace("\n", " \n ")
    docs = spark.createDataFrame([(1, other), (2, "Text.\nReleased under the MIT Licence\nMore."), (3, mit + " more"), (4, None)], "doc_id long, text string")
    rows = {r.doc_id: (r.license, r.notices) for r in license_digests.scan_licenses(docs, license_digests.known_digests(spark)).collect()}
    assert rows == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}
    text = "Some  License,\ntext"
    digest = license_digests.digest(license_digests.F.lit(text))
    assert spark.range(1).select(digest).first()[0] == hashlib.sha256(b"some license text").hexdigest()
    assert license_digests.scan_licenses(odd, license_digests.known_digests(spark)).count() == len(ODD)


def test_whole_licences_and_notices_beside_a_copyright_are_known(spark):
    texts = dict(license_digests.known_texts()[::-1])
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0"]
    folder = license_digests.Path(license_digests.__file__).parent / "licenses"
    rows = [(k, "Copyright (c) 2021, Someone\n\n" + (folder / f"{name}.txt").read_text()) for k, name in enumerate(names)]
    rows += [(10, texts["MIT"].split("\n\n", 1)[1]), (11, "Copyright 2020 J. Smith. Licensed under the MIT License."), (12, "Licensed under the MIT License. Copyright 2020 X")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(license_digests.scan_licenses(docs, license_digests.known_digests(spark)).collect(), "license")
    assert got == dict(enumerate(names)) | {10: "MIT", 11: "MIT", 12: "MIT"}


def test_pipeline_drops_rows_without_or_with_a_shared_id(spark, tmp_path):
    rnd = random.Random(6)
    junk, leak = "".join(rnd.choice("#@$%^&QZXJ0~") for _ in range(400)), prose(900, 60)
    good = [(k, prose(k), "en") for k in range(300)]
    rows = [(None, junk, "en"), (7, junk + "#", "en"), (None, prose(8), "en"), (None, f"So {leak}", "en"), (9, leak, "en"), (None, prose(903), "en"), (None, prose(903), "en")]
    spark.createDataFrame([(k, 1) for k in range(300)], "doc_id long, quality long").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(good + rows, "doc_id long, text string, lang string")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
    got, wanted = Counter((r.doc_id, r.text) for r in docs.collect()), Counter((k, text) for k, text, _ in good)
    assert got - wanted == Counter([(None, prose(903))]) and sum((wanted - got).values()) <= 3 and got[7, prose(7)] and got[9, prose(9)]


def test_pipeline_masks_rows_without_or_with_a_shared_id(spark):
    rows = [(None, "Write to ann@example.org now"), (5, "Or ask bob@example.org"), (5, "Call +1 (487) 555-7209 today"), (5, "Nothing to hide in here"), (None, None)]  # made-up data
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(map(tuple, corpus_pipeline.mask_personal_data(spark, docs, "").collect()))
    assert got == Counter([(None, "Write to <EMAIL> now"), (5, "Or ask <EMAIL>"), (5, "Call <PHONE> today"), rows[3], rows[4]])
