"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rowkeeper.llm import bpe, chat, exact, language, neardup, packing, passages, quality, sharding, urls
from rowkeeper.operators.components import components
from tests.oracle import assert_same

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns that the operators also use as names of their own.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, row long, id long, key long, "
          "words string, windows string, component string, score double, length long")


def documents(spark, texts):
    langs = ["en", None, "fr"]
    rows = [(i, t, langs[i % 3], None if i % 7 == 3 else f"s{i % 2}", None, 1, 2, 3, "w", "x", "c", 0.5, 9)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["A", "the", "été", "字"]
    prose = [" ".join(rng.choices(vocabulary, k=n)) for n in (1, 2, 3, 40, 60, 60, 90, 200)]
    near = prose[7].split(" ")
    near[100] = "changed"
    passage = prose[5]
    return [*prose, prose[7], prose[7], " ".join(near), prose[3] + "\n" + passage, passage + "\t\t" + prose[6],
            None, None, "", " \n ", "12 34 !!", "A", "a", "x " * 500, "y" * 3000, prose[6].upper(), " ".join(prose * 20)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs = documents(spark, odd_texts())
    return docs.unionByName(docs.filter("doc_id IN (3, 13)"))  # repeated rows


def sets_of(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width,block", [(2, neardup.BLOCK), (5, 2)])
def test_near_duplicates_equal_brute_force(spark, odd_docs, width, block, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", block)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicate_groups(odd_docs, width).collect()}
    sets = {i: sets_of(t, width) for i, t in enumerate(odd_texts())}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_short_texts_at_the_threshold_share_a_list():
    rng = np.random.default_rng(4)
    for size in range(4, neardup.SHORT + 1):
        for other in range(size, 5 * size // 4 + 1):
            shared = -(-4 * (size + other) // 9)
            if shared > size or shared == other:
                continue
            sets = []
            for _ in range(40):
                drawn = rng.integers(0, 1 << 64, size + other - shared, np.uint64)
                sets += [np.sort(drawn[:size]), np.sort(drawn[size - shared:])]
            sizes = np.array([len(s) for s in sets])
            text, hashes = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
            owner, keys = neardup._keys(text, hashes, sizes)
            assert all(np.intersect1d(keys[owner == i], keys[owner == i + 1]).size for i in range(0, len(sets), 2))
            sketch = neardup._sketches(text, hashes, len(sets), neardup.COARSE)
            assert neardup._likely(sketch, sizes, np.arange(0, len(sets), 2), np.arange(1, len(sets), 2)).all()


def _connected(links, n):
    group = list(range(n))
    for _ in range(n):
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return group


def test_blocks_connect_what_links_connect():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 60, 60)
    sets = [np.unique(np.where(rng.random(60) < 0.1, rng.integers(0, 1 << 60, 60), base)) for _ in range(60)]
    known = np.arange(60) // 2 * 2
    table = pa.table({"id": np.arange(60), "component": known, "block": np.zeros(60, int), "shingles": pa.array(sets)})
    links = list(zip(*neardup._links_in_block(table).to_pydict().values()))
    every = [(i, j) for i in range(60) for j in range(i + 1, 60)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
    of_old = list(enumerate(known.tolist()))
    assert _connected(links + of_old, 60) == _connected(every + of_old, 60)
    assert 0 < len(links) < len(set(known.tolist()))


def test_a_long_list_is_compared_with_few_documents(monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 16)
    tried = []
    likely = neardup._likely
    monkeypatch.setattr(neardup, "_likely", lambda sketch, sizes, i, j: tried.append(len(i)) or likely(sketch, sizes, i, j))
    rng = np.random.default_rng(3)
    kinds = rng.integers(1, 1 << 62, (5, 4), np.uint64)

    def search(sketch):
        n = len(sketch)
        partner, paired = np.full(n, n), np.zeros(n, bool)
        neardup._to_representatives(sketch, np.full(n, 200), np.arange(n), partner, paired)
        return partner, paired

    of_kind = rng.integers(0, 5, 2000)
    partner, paired = search(kinds[of_kind])
    assert paired.all() and (partner == 2000).sum() == 5 and sum(tried) < 2000 * 32
    found = partner < 2000
    assert (of_kind[partner[found]] == of_kind[found]).all()
    # More unlike documents than are kept for comparison: all stay in the list for the later, full comparison.
    assert search(rng.integers(1, 1 << 62, (100, 4), np.uint64))[1].all()


def test_one_near_copy_stays_whatever_the_ids(spark):
    rng = random.Random(8)
    prose = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(6)]
    near = [text + " end" for text in prose]
    # Made up: near copies with larger ids, one without an id, blank texts.
    rows = [(10 * i, t) for i, t in enumerate(prose)] + [(10 * i + 2, t) for i, t in enumerate(near)] + [(None, near[0] + " more"), (7, ""), (8, None)]
    stays = lambda extra: Counter((r.doc_id, r.text) for r in neardup.drop_near_duplicates(
        spark.createDataFrame(rows + extra, "doc_id long, text string")).collect())
    want = Counter([(10 * i, t) for i, t in enumerate(prose)] + [(7, ""), (8, None)])
    assert stays([]) == want
    for extra in [(None, "another text without an id")], [(20, "another text that shares an id")], [(20, prose[2])]:
        assert stays(extra) == want + Counter(e for e in extra if e[1] not in prose)


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).filter("a != 20")
    assert {(r.id, r.component) for r in components(links).collect()} == {(i, 0 if i <= 20 else 21) for i in range(41)}


@pytest.mark.parametrize("window", [2, 35])
def test_repeated_passages_equal_brute_force(spark, odd_docs, window):
    texts = [r.text for r in odd_docs.collect()]
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    want = Counter()
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        want[(len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))] += 1
    left = passages.remove_repeats(odd_docs, window)
    assert Counter((r._n_words, r._n_removed, " ".join(WORD.findall(r.text or ""))) for r in left.collect()) == want
    assert passages.cut_repeats(odd_docs, window).columns == odd_docs.columns


def test_a_common_line_does_not_fill_one_index(spark, monkeypatch):
    rng = random.Random(6)
    line, prose = [f"e{i}" for i in range(20)], lambda: [f"w{rng.randrange(10**6)}" for _ in range(40)]
    texts = [" ".join(prose() + line + prose()) for _ in range(300)]
    texts += [texts[0], "x " + texts[1], " ".join(texts[2].split()[30:70])]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.filter("doc_id = 5"))
    search, limit = passages.repeated_windows, 2000

    def bounded(words, heads, copies, window):
        assert heads[-1] <= 2 * limit
        return search(words, heads, copies, window)

    monkeypatch.setattr(passages, "SHARD_WORDS", limit)
    monkeypatch.setattr(passages, "repeated_windows", bounded)
    left = Counter((r.doc_id, r._n_removed) for r in passages.remove_repeats(docs).collect() if r._n_removed)
    assert left == Counter({(0, 100): 1, (300, 100): 1, (1, 100): 1, (301, 100): 1, (2, 40): 1, (302, 40): 1, (5, 100): 2})


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"])
def test_bpe_equals_the_libraries_and_decodes(spark, odd_docs, name):
    path = bpe.tokenizer_file(name)
    if name.endswith("json"):
        library = Tokenizer.from_file(path)
        library.encode_special_tokens = True
        encode = lambda t: library.encode(t, add_special_tokens=False).ids
    else:
        encode = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={}).encode_ordinary
    for r in bpe.decode_ids(bpe.encode_texts(odd_docs, path), path).collect():
        text = odd_texts()[r.doc_id] or ""
        assert (r.ids, bytes(r.decoded).decode()) == (encode(text), text)
    rng = random.Random(1)
    parts = ["'s", "'re", "'", "S", " ", "  ", "\n", "a", "é", "1", "²", "!", "\u3000", "\x1c", "<|endoftext|>", "字", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    found = bpe.load(path)[0](pa.array(texts))
    assert all(found.ids[a:b].tolist() == encode(t) for t, a, b in zip(texts, found.bounds, found.bounds[1:]))


def test_chunks_are_stitched():
    rng = random.Random(3)
    for _ in range(50):
        text = "".join(rng.choices("ab '\n1!s", k=300)) + "a" * 80
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        edge = np.zeros(len(points), bool)
        assert (bpe.pretoken_starts(points, edge, 37, 16) == bpe.pretoken_starts(points, edge)).all()


def test_packing_fills_sequences_without_gaps(spark, odd_docs):
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    pieces = packing.token_pieces(odd_docs.dropDuplicates(["doc_id"]), path, 64)
    placed = packing.pack(pieces.select("doc_id", "piece", "start", "length"), ["doc_id", "piece"], 64)
    rows, ends = placed.collect(), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.1 * sum(ends.values()) / 64 + 1
    assert all(r.length == 64 for r in rows if r.piece)
    assert {r.sequence_id: len(r.ids) // 4 for r in packing.training_rows(pieces, placed).collect()} == ends


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    counts = Counter(min(2048, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(5000))
    runs, n = packing.plan(dict(counts))
    filled = Counter()
    for run, after in zip(runs, [*runs[1:], None]):
        end = after.rank if after and after.length == run.length else counts[run.length]
        for i in range(end - run.rank):
            filled[run.sequence + i] += run.length
    assert sum(filled.values()) == sum(k * c for k, c in counts.items())
    assert max(filled.values()) <= 2048 and len(filled) == n <= 1.02 * sum(filled.values()) / 2048 + 1


def test_exact_duplicates(spark, small, odd_docs):
    assert_same(exact.exact_duplicates(spark, small), small, exact.EXACT_DUPLICATES_SQL)
    texts = [r.text or "" for r in odd_docs.collect()]
    rows = exact.duplicate_groups(odd_docs, frequent=0.05).collect()
    assert Counter((r.text_sha256, r.group_size) for r in rows) == Counter(
        (hashlib.sha256(t.encode()).hexdigest(), texts.count(t)) for t in texts)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_shards_are_stable_and_gapless(spark, odd_docs):
    rows = sharding.shard_documents(spark.range(4000).selectExpr("id AS doc_id", "'x' AS text")).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) and 400 < len(s) < 600 for s in slots.values()) and len(slots) == 8
    assert sharding.shard_documents(odd_docs).count() == odd_docs.count()


def test_a_heavier_shard_only_moves_rows_towards_its_subtrees(spark):
    heavier = tuple(s._replace(weight=3.0) if s.shard == 5 else s for s in sharding.LAYOUT)
    moved = spark.range(4000).select(sharding.place(sharding.LAYOUT, F.col("id")).alias("a"),
                                     sharding.place(heavier, F.col("id")).alias("b")).filter("a != b").collect()
    assert moved and all(r.b >= 4 for r in moved)


def test_language_accuracy_on_held_out_documents(spark, small):
    found = language.document_languages(spark, small).join(
        spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.9 * len(found)


def test_language_of_odd_texts(spark, odd_docs):
    rows = language.identify(odd_docs, language.learn(odd_docs)).collect()
    for r in rows:
        has_letter = any(map(str.isalpha, r.text or ""))
        assert (r.language.lang == "und") != has_letter and 0 <= r.language.score <= 1


def test_quality_measures_equal_brute_force(spark, odd_docs):
    docs = odd_docs.dropDuplicates(["doc_id"]).unionByName(documents(spark, ["# a|b\nx y\n \nx y\n# a|b x y x y"]).withColumn("doc_id", F.lit(99).cast("long")))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality.judge_quality(docs).collect():
        text, words = texts[r.doc_id], WORD.findall(texts[r.doc_id])
        lines = [x for x in text.split("\n") if WORD.search(x)]
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for j in range(i, i + 3)}
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(repeated),
                                 len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_url_rules(spark):
    cases = {"http://A.example.com/en/x": ("example.com/en/", "block"), "https://www.Example.com/en/1?q": ("www.example.com/en/", "allow"),
             "http://b.net/es/": ("net/es/", "block"), "http://b.com": (None, "allow"), "http://b.com/x#y": ("com/", "allow"),
             "b.com/x": (None, "allow"), None: (None, "allow"), "http://notexample.com/en/": ("com/", "allow"), "x://h.org": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    labels = spark.createDataFrame([], "page_id long, good int")
    assert {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, labels).collect()} == dict(enumerate(cases.values()))


def test_url_templates_reject_bad_branches(spark):
    rows = [(i, f"http://h.org/{('ads', 'news')[i % 2]}/{i}", i % 2) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, good int")
    got = urls.judge_urls(pages, pages.select("page_id", "good").filter("page_id < 100")).collect()
    assert all(r.verdict == ("allow" if r.page_id % 2 else "block") for r in got)


def test_chats_keep_maximal_conversations(spark):
    turns = [("user", "hi"), ("bot", "hello <|end|>"), ("user", None), ("bot", "bye")]
    logs = {1: turns[:2], 2: turns, 3: turns[:3], 4: turns, 5: turns[1:], 6: [("user", "hi"), ("bot", "other")]}
    rows = [(c, t, *turn) for c, log in logs.items() for t, turn in enumerate(log)]
    table = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.render_chats(table).collect()}
    assert {c: (r.n_turns, r.n_copies) for c, r in got.items()} == {2: (4, 2), 5: (3, 1), 6: (2, 1)}
    assert got[6].text == "<|user|>\nhi<|end|>\n<|bot|>\nother<|end|>\n" and "hello < |end|>" in got[2].text


def test_pipeline_on_odd_and_empty_tables(spark, odd_docs, tmp_path):
    for name, docs in (("odd", odd_docs), ("empty", odd_docs.limit(0))):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        packed = corpus_pipeline.run(spark, str(tmp_path / name))
        assert packed.filter("length > 2048").isEmpty() and packed.isEmpty() == (name == "empty")


def test_pipeline_keeps_one_whole_text_of_repeated_and_nameless_rows(spark, tmp_path):
    rng = random.Random(8)
    prose = [" ".join(rng.choices([f"the{i} word{i}" for i in range(300)], k=60)) for _ in range(4)]
    near = prose[2] + " end"
    # Made up: a repeated row, a copy without doc_id, a doc_id that two texts share, a near copy without doc_id.
    rows = [(1, prose[0]), (1, prose[0]), (None, prose[0]), (2, prose[1]), (3, prose[1]), (2, prose[3]), (4, prose[2]), (None, near)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    single = exact.drop_duplicates(docs)
    assert Counter((r.doc_id, r.text) for r in single.collect()) == Counter([(1, prose[0]), (3, prose[1]), (2, prose[3]), (4, prose[2]), (None, near)])
    left = sorted(r.text for r in passages.cut_repeats(neardup.drop_near_duplicates(single)).collect())
    assert left == sorted(prose)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    whole = [len(Tokenizer.from_file(bpe.tokenizer_file("byte_bpe_50k.json")).encode(t, add_special_tokens=False).ids) for t in left]
    packed = corpus_pipeline.run(spark, str(tmp_path)).agg(F.sum("length")).first()[0]
    assert abs(packed - sum(whole)) <= 2 * len(whole)


def test_operators_on_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    for result in (sharding.shard_documents(none), quality.judge_quality(none), exact.duplicate_groups(none),
                   chat.render_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
                   urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "page_id long, good int"))):
        assert result.isEmpty()


def test_long_lists_pair_the_same_rows_as_short_ones(monkeypatch):
    # Made-up sketches: the second is like the first and the last, which are unlike each other.
    prints = np.ones((4, 64), np.uint64)
    prints[1, :12] = 2
    prints[3, :24] = 2
    sketch = (prints.reshape(4, 4, 16) << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=2, dtype=np.uint64).view(np.int64)
    batch = pa.RecordBatch.from_arrays([pa.array([7] * 4), pa.array(range(4)), pa.array([64] * 4), *(pa.array(sketch[:, i].copy()) for i in range(4))],
                                       ["key", "id", "n_shingles", *neardup.SKETCH])

    def paired(block):
        monkeypatch.setattr(neardup, "BLOCK", block)
        return [i for part in neardup._first_partners(iter([batch])) for i in part.column("id").to_pylist()]

    assert paired(3) == paired(1024) == [0, 1, 2, 3]
