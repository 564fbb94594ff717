"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows built here."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from farebox.llm import archives, benchmark_leaks, embedding_groups, language, quality, repeated_text, sentencepieces, simhash, token_files, toxicity
from farebox.llm.components import connected_components
from farebox.llm.wordcache import WordEncoder
from farebox.llm.workspace import Workspace, tokenizer_file

DOCS = "doc_id long, text string, lang string, fp string"  # fp clashes with a name used inside


def words(seed: int, n: int, syllables: str = "ka lo mi ne ru ta shi vo") -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice(syllables.split()) for _ in range(rnd.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: NULLs, empty and long texts, repeats, near copies and shared passages."""
    shared, base = words(1, 80), words(2, 300)
    texts = [None, "", " \n", "one", base, base, base + " end", words(3, 50) + " " + shared + " " + words(4, 30), shared, "ab" * 400]
    texts += [words(5, 20_000), "日本 é 🙂 " * 60, words(6, 200) + shared.upper()]
    rows = [(i, t, None, "x") for i, t in enumerate(texts)] + [(4, base, None, None), (None, base, None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_simhash_groups_match_brute_force(odd_docs, spark):
    got = {(r["doc_id"], r["fp"]): r["component_id"] for r in simhash.simhash_groups(odd_docs).collect()}
    assert simhash.simhash_groups(odd_docs).count() == odd_docs.count()
    prints = {}
    for r in odd_docs.collect():
        prints.setdefault(simhash.fingerprint(r["text"], 4), []).append(r["doc_id"])
    for value, ids in prints.items():
        near, todo = {value}, [value]
        while todo:
            at = todo.pop()
            new = {p for p in prints if p not in near and (at ^ p).bit_count() <= 4}
            near |= new
            todo += new
        first = min(i for p in near for i in prints[p] if i is not None)
        assert all(got[(i, value)] == first for i in ids)
    assert simhash.simhash_groups(odd_docs.limit(0)).count() == 0


def test_near_pairs_are_complete_and_single(spark):
    rnd = random.Random(3)
    values = {rnd.getrandbits(63) for _ in range(40)}
    for v in list(values):
        for bits in range(1, 7):
            values.add(v ^ sum(1 << b for b in rnd.sample(range(63), bits)))
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    ordered = sorted(values)
    wanted = {(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1:] if (a ^ b).bit_count() <= 4}
    for together in (1, 2, 3):
        pairs = [tuple(r) for r in simhash.near_pairs(frame, 4, together).collect()]
        assert len(pairs) == len(set(pairs)) and set(pairs) == wanted


def test_lists_of_masked_fingerprints_are_not_broadcast(spark, capsys):
    frame = spark.range(20_000).selectExpr("xxhash64(id) fp")
    simhash.near_pairs(frame, 4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_masks_tell_more_fingerprints_apart():
    kept = [simhash.wildcard_masks(n, 4)[0].bit_count() for n in (1000, 10**6, 10**9, 10**12)]
    assert kept == sorted(kept) and kept[0] < 22 and kept[-1] > 30


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "components-test"))
    roots = {r["node"]: r["root"] for r in found.collect()}
    assert len({roots[i] for i in range(61)}) == 1 and len({roots[i] for i in range(100, 160)}) == 1 and roots[0] != roots[100]


def _brute_repeats(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        spans: list[tuple[int, int]] = []
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], i + length)
                else:
                    spans.append((i, i + length))
        found.append(spans)
    return found


@pytest.mark.parametrize("length", [60, 200])
def test_repeated_spans_match_brute_force(odd_docs, length):
    rows = repeated_text.find_repeated_spans(odd_docs, length=length).collect()
    texts = [(r["text"] or "").encode() for r in rows]
    assert len(rows) == odd_docs.count()
    assert [[tuple(s) for s in r["repeated"]] for r in rows] == _brute_repeats(texts, length)
    assert any(r["repeated"] for r in rows) and repeated_text.find_repeated_spans(odd_docs.limit(0)).count() == 0


def test_sentencepieces_equal_the_library(odd_docs):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = sentencepieces.encode_and_decode(odd_docs, model).join(odd_docs.dropDuplicates(["doc_id"]).where("doc_id is not null"), "doc_id").collect()
    for r in rows:
        assert r["ids"] == library.encode(r["text"] or "") and r["decoded"] == library.decode(r["ids"])
    encoder = sentencepieces.PieceEncoder(open(model, "rb").read())
    rnd = random.Random(5)
    texts = ["".join(rnd.choice("aethin  \n.é日🙂▁'") for _ in range(rnd.randint(1, 200))) for _ in range(500)] + ["a" * 5000]
    assert [e.tolist() for e in encoder.encode(texts)] == library.encode(texts)


def test_word_store_forgets_without_changing_ids():
    def spell(found):
        return np.array([ord(c) for w in found for c in w]), np.array([len(w) for w in found])

    encoder = WordEncoder(spell, "uint32", " ", r"\s ", r"\s*\S+|\s+", limit=20)
    texts = ["", " ", "a", "a  b ", *(words(i % 7, 15) for i in range(60))]
    for at in range(0, len(texts), 4):
        assert ["".join(map(chr, ids)) for ids in encoder.encode(texts[at:at + 4])] == texts[at:at + 4]
        assert len(encoder._known) <= 20 + 2 * 64


def test_empty_texts_are_encoded_after_words_were_forgotten():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        encode = token_files.TextEncoder(f.read()).encode
    encode.__self__._limit = 20
    for i in range(10):
        assert len(encode([words(i, 60)])[0]) > 60
    assert [len(ids) for ids in encode(["", "a"])] == [0, 1]


def test_token_files_round_trip(spark, odd_docs, tmp_path):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    path = str(tmp_path / "tokens")
    token_files.write_token_files(odd_docs, path, vocabulary, end_id=0, length=64, file_tokens=5000)
    rows = sorted(token_files.index_token_files(spark, path).collect(), key=lambda r: r["start"])
    library = Tokenizer.from_str(vocabulary)
    texts = Counter((r["doc_id"], zlib.crc32(np.array(library.encode(r["text"] or "").ids + [0], "<u4").tobytes())) for r in odd_docs.collect())
    assert Counter((r["doc_id"], r["ids_crc32"]) for r in rows) == texts
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    assert [r["doc_id"] for r in rows if r["doc_id"] is not None] == sorted(r["doc_id"] for r in rows if r["doc_id"] is not None)
    file = next(os.path.join(path, n) for n in sorted(os.listdir(path)) if n.endswith(".txt") and os.path.getsize(os.path.join(path, n)))
    with pa.memory_map(file) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
        assert len(batch.column("tokens")[0]) == len(batch.column("mask")[0]) == 64


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: equal, empty, missing and long ones, and one that looks like archive records.
    html = ["<p>a</p>", "<p>a</p>", None, "", "x" * 50_000, "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 900, "é🙂\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in enumerate(html)] + [(None, None, "lost")], "page_id long, url string, html string")
    # A long page three times under one id, and another long page with that id.
    other = spark.createDataFrame([(4, None, "y" * 40_000)], pages.schema)
    archives.write_archives(pages.union(pages.where("page_id = 4")).union(pages.where("page_id = 4")).union(other), str(tmp_path / "w"), segment_bytes=7000)
    segments = archives.read_segments(spark, str(tmp_path / "w"))
    rows = archives.reassemble(segments).collect()
    assert len(rows) == len({r["record_id"] for r in rows}) == len(html) + 3 and all(r["complete"] for r in rows)
    page = {r["record_id"]: int(r["record_id"].split(":")[2]) for r in rows}
    for r in rows:
        i = page[r["record_id"]]
        raw = b"y" * 40_000 if r["payload"] and r["payload"][:1] == b"y" else (html[i] or "").encode()
        assert r["digest"] == archives.digest(raw)
        assert (r["type"], page.get(r["refers_to"])) == (("revisit", i + 1) if i in (0, 2) else ("response", None))
        assert r["payload"] == raw if r["type"] == "response" else r["http_bytes"] == len(raw)
    assert sorted(page.values()) == [0, 1, 2, 3, 4, 4, 4, 4, 5, 6]
    broken = archives.reassemble(segments.where("segment is null or segment <> 2")).where("not complete")
    assert sorted(page[r["record_id"]] for r in broken.collect()) == [4, 4, 4, 4, 5]
    archives.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert archives.reassemble(archives.read_segments(spark, str(tmp_path / "none"))).count() == 0


def test_vector_links_match_brute_force(spark):
    random_ = np.random.default_rng(1)
    centre = random_.standard_normal((6, 16))
    vectors = np.concatenate([random_.standard_normal((200, 16)), centre.repeat(60, axis=0) + 0.1 * random_.standard_normal((360, 16))])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, vectors[0].tolist(), None), (1004, [None] * 16, 0), (1005, [1.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in embedding_groups.link_vectors(frame, window=8, block=25).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(560)[:, None] % 2 == np.arange(560) % 2) & ~np.eye(560, dtype=bool)
    first = embedding_groups.first_members(*np.nonzero(near), 560)
    assert near.sum() > 1000
    right = [got[i]["n_links"] == near[i].sum() and got[i]["component_id"] == first[i] for i in range(560)]
    assert np.mean(right) >= 0.99
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in range(1000, 1006))


def test_vector_links_are_found_in_a_crowd(spark):
    random_ = np.random.default_rng(4)
    # Every vector is at a cosine of about 0.9 to every other one; the last 300 are partners of the first ones.
    vectors = 3 * np.ones(32) / np.sqrt(32) + random_.standard_normal((3000, 32)) / np.sqrt(32)
    vectors = np.concatenate([vectors, vectors[:300] + 0.55 * random_.standard_normal((300, 32)) / np.sqrt(32), vectors[:1].repeat(40, axis=0)])
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & ~np.eye(len(unit), dtype=bool)
    first = embedding_groups.first_members(*np.nonzero(near), len(unit))
    for window, block in ((1, 500), (64, 2048)):
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_groups.link_vectors(frame, window=window, block=block).collect()}
        assert np.mean([got[i] == (near[i].sum(), first[i]) for i in range(len(unit))]) >= 0.999


def test_benchmark_items_are_found_in_long_documents(spark):
    items = [words(100 + i, 20 + i) for i in range(20)]
    changed = items[3].split()
    changed[2] = "other"  # spoils at most five shingles
    texts = [words(7, 5000) + " " + items[1].upper().replace(" ", ",  ") + " " + words(8, 3000), " ".join(changed), items[5][: len(items[5]) // 2], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "ka lo"), (None, items[0])], "item_id long, text string")
    for block in (32_000_000, 400):
        rows = benchmark_leaks.mark_benchmark_items(docs, bench, block_chars=block, threshold=0.7).orderBy("doc_id").collect()
        assert [[x["item_id"] for x in r["leaks"]] for r in rows] == [[1], [3], [], [], []]
    assert not any(r["leaks"] for r in benchmark_leaks.mark_benchmark_items(docs, bench.limit(0)).collect())


def test_language_is_told_on_unseen_text(spark):
    sounds = {"aa": "ka lo mi ne", "bb": "tsch ung ein ver", "cc": "eau oux tion elle"}
    learn = [(i, words(i, 60, s), k) for k, s in sounds.items() for i in range(20)]
    model = language.fit_language_model(spark.createDataFrame(learn, "doc_id long, text string, lang string"))
    rows = [(words(900 + i, 8, s).upper(), k) for k, s in sounds.items() for i in range(20)] + [(None, "und"), ("", "und"), ("12 !?", "und")]
    found = language.identify_language(spark.createDataFrame(rows, "text string, lang string"), model).collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["lang_score"] <= 1 for r in found)
    assert language.LanguageModel({}).predict(["abc"])[0] == ["und"]
    assert language.identify_language(spark.createDataFrame([], "text string, lang string"), model).count() == 0


def test_phrases_match_brute_force():
    samples = {"aa": words(1, 60), "bb": words(2, 80, "tsch ung ein ver é"), "cc": "日本語の文章 漢字かな"}
    model = language.LanguageModel({k: [v] for k, v in samples.items()}, window=10_000)
    texts = [words(3, 40), words(4, 30, "ung ka é ö"), "漢字 日本 ka", "z", "", "Σς 12 ka"]
    for text, found in zip(texts, model.phrases([model.letters(t) for t in texts])):
        for sample, phrases in zip(samples.values(), found):
            known, wanted, phrase = model.letters(sample), 1, b""
            for byte in model.letters(text):
                phrase += bytes([byte])
                if phrase not in known:
                    wanted += 1
                    phrase = phrase[-1:] if phrase[-1:] in known else b""
            assert phrases == wanted


def test_language_is_learned_from_whole_texts_and_large_scripts(spark):
    # Both made-up languages begin alike and differ after 20,000 characters; the last two are written in 4,000 signs.
    same = words(1, 6000)
    assert len(same) > 20_000
    rnd = random.Random(6)
    signs = {k: [chr(0x4E00 + 2 * rnd.randrange(2000) + k) for _ in range(3000)] for k in (0, 1)}
    learn = [(1, same + " " + words(2, 300, "tsch ung ver"), "aa"), (2, same + " " + words(3, 300, "eau oux elle"), "bb")]
    learn += [(3 + k, "".join(signs[k]), f"c{k}") for k in signs]
    model = language.fit_language_model(spark.createDataFrame(learn, "doc_id long, text string, lang string"))
    texts = [words(4, 20, "tsch ung ver"), words(5, 20, "eau oux elle"), *("".join(rnd.sample(signs[k], 40)) for k in signs)]
    assert model.predict(texts)[0] == ["aa", "bb", "c0", "c1"]


def test_quality_and_toxicity_on_unseen_text():
    # Made-up insults and made-up junk.
    def toxic(i: int) -> str:
        return words(i, 80) + " " + random.Random(i).choice(["dolt", "oaf", "nitwit"]) + " " + words(i + 1, 80)

    clean = [words(i, 160) for i in range(600)]
    model = toxicity.ToxicityModel([toxic(10 * i) for i in range(100)], clean[:400] + [toxic(10 * i + 3) for i in range(40)], prior=0.1)
    assert (model.score([toxic(10 * i + 7) for i in range(50)]) >= 0.3).mean() > 0.95 and (model.score(clean[400:]) >= 0.3).mean() < 0.05
    junk = [words(i, 60).upper().replace(" ", "!! ") for i in range(160)]
    votes = quality.QualityModel(clean[:200] + junk[:80], np.repeat([1, 0], [200, 80]))
    assert (votes.score(clean[400:]) >= 0.7).mean() > 0.95 and (votes.score(junk[80:]) < 0.7).mean() > 0.95
    for scorer in (model, votes, toxicity.ToxicityModel([], [], 0.0), quality.QualityModel([], np.zeros(0))):
        odd = scorer.score([None, "", "x", "日本 " * 10])
        assert len(odd) == 4 and np.isfinite(odd).all() and (odd >= 0).all() and (odd <= 1).all()


def test_quality_and_toxicity_learn_from_whole_texts(spark):
    # Made-up insults, each after more than 20,000 characters.
    texts = [(words(i, 60) + " ") * 80 + ("nitwit" if i % 4 == 0 else "") for i in range(200)]
    assert min(map(len, texts)) > 20_000
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    labels = docs.selectExpr("id", "int(id % 4 = 0) label")
    model = toxicity.fit_toxicity_model(labels, docs)
    scores = model.score([words(900, 50) + " nitwit", words(900, 50)])
    assert scores[0] > 0.3 > scores[1]
    assert np.allclose(quality.fit_quality_model(labels, docs).centre, np.mean([quality.term_counts(t) for t in texts], axis=0), atol=1e-3)
