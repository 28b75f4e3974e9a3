"""Corpus operators against plain Python versions on a few documents."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackframe.llm import components, mixing, neardup, packing, repeats, sharding, token_counts, winnowing

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_near_duplicates_equal_all_pairs(docs, clashing, rows):
    def shingles(text):
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    for table in (docs, clashing):
        found = neardup.near_duplicates(table, percent=85, shingle=3).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_frequent_table_keys_are_split_without_losing_links(spark, monkeypatch):
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(base[:i] + ["edit"] + base[i + 1 :]) for i in range(0, 300, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(neardup, "CELL", 16)
    assert {r.component_id for r in neardup.near_duplicates(docs).collect()} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components.connected_components(links).collect()} == {(i, 0) for i in range(201)}


@pytest.mark.parametrize("window", [35, 5])
def test_repeated_passages_equal_a_count_of_all_runs(docs, rows, window):
    words = {i: WORDS.findall(t or "") for i, t, *_ in rows}
    seen = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    for r in repeats.remove_repeats(docs, window).collect():
        w = words[r.doc_id]
        bad = {k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(i, i + window)}
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(bad), " ".join(x for i, x in enumerate(w) if i not in bad))


def test_mix_reaches_its_targets(docs, clashing, rows):
    size = {i: len(WORDS.findall(t or "")) for i, t, *_ in rows}
    source = {i: s for i, _, _, s, _ in rows}
    total = Counter()
    for i, n in size.items():
        total[source[i]] += n
    names = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    # Reshare what full sources can't take, step by step.
    target, full = {}, set()
    while True:
        left = 1.5 * sum(total.values()) - sum(2 * total[s] for s in full)
        target = {s: 2 * total[s] if s in full else left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names}
        over = {s for s in names if target[s] > 2 * total[s] + 1e-9}
        if not over:
            break
        full |= over
    found = mixing.mix(docs).collect()
    taken = Counter()
    for r in found:
        assert r.size == size[r.doc_id] and 0 <= r.copies <= 2
        assert r.target == pytest.approx(target[r.source]) and r.source_size == total[r.source]
        taken[r.source] += r.size * r.copies
    for s in names:
        assert abs(taken[s] - target[s]) <= 0.05 * target[s] + 5
    again = {(r.doc_id, r.copies) for r in mixing.mix(clashing.repartition(5)).collect()}
    assert again == {(r.doc_id, r.copies) for r in found}


def test_mix_takes_documents_as_often_as_their_chance_says(spark):
    # Sources that take a third, all and twice their words; lengths of 3 to 400 words.
    sizes = (3, 12, 50, 400)
    text = F.repeat(F.lit("w "), F.element_at(F.array(*map(F.lit, sizes)), (F.col("id") % 4 + 1).cast("int")))
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.when(F.col("id") < 20_000, "b").otherwise("a").alias("source"))
    found = mixing.mix(docs, weights=(2, 1), share=0.9)
    by_size = found.groupBy("source", "size").agg(F.count("*").alias("n"), F.avg("copies").alias("copies"), F.min("expected").alias("low"), F.max("expected").alias("high")).collect()
    assert len(by_size) == 8
    for r in by_size:
        assert r.low == r.high and abs(r.copies - r.high) <= 4 * (0.25 / r.n) ** 0.5
    unequal = {r.size: r.high for r in by_size if r.source == "b"}
    assert unequal[3] / unequal[400] == pytest.approx(38 / 31)
    for r in found.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.001)


def test_mix_goes_on_past_documents_that_do_not_fit(spark):
    rows = [(i, "w " * (900 if i % 2 else 1 + i % 7), "a") for i in range(60)] + [(100, None, "a"), (101, " ", "b"), (102, "x", None)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.37).collect()
    taken = sum(r.size * r.copies for r in found if r.source == "a")
    assert len(found) == 63 and abs(taken - found[0].target) <= 450


def test_mix_ends_where_some_lengths_are_taken_twice_for_certain(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.repeat(F.lit("w "), F.when(F.col("id") % 2 == 0, 3).otherwise(700)).alias("text"))
    found = mixing.mix(docs, share=1.8).collect()
    assert {r.copies for r in found if r.size == 3} == {2} and {r.copies for r in found if r.size == 700} == {1, 2}
    assert abs(sum(r.size * r.copies for r in found) - found[0].target) <= 350


def test_shards_are_even_and_moves_are_few(spark, docs, clashing, rows):
    found = sharding.shard_documents(clashing, n_shards=5).collect()
    loads, places = Counter(), defaultdict(list)
    for r in found:
        loads[r.shard] += r.size
        places[r.shard].append(r.position)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    assert {(r.doc_id, r.size, r.text_crc32) for r in found} == {(i, len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    small = spark.range(5000).select((F.col("id") % 700).cast("int").alias("slot"), (F.col("id") % 90 + 1).alias("size"))
    sizes = sharding.slot_bytes(small)
    first = sharding.build_map(sizes, 8)
    grown = sharding.rebalance(first, sizes, 9)
    old = {slot: shard for _, slot, shard, _ in first}
    moved = sum(old[slot] != shard for _, slot, shard, _ in grown)
    load = Counter()
    for _, _, shard, size in grown:
        load[shard] += size
    assert grown[0][0] == 2 and moved < 0.2 * len(old) and max(load.values()) < 1.1 * min(load.values())


def test_a_second_run_edits_the_stored_map(spark, tmp_path):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), (F.col("id") % 50).cast("int")).alias("text"))
    folder = str(tmp_path / "map")

    def run(docs, n_shards):
        found = {r.doc_id: (r.shard, r.size) for r in sharding.shard_documents(docs, n_shards, 1000, folder).collect()}
        loads = Counter()
        for shard, size in found.values():
            loads[shard] += size
        assert set(loads) == set(range(n_shards)) and max(loads.values()) <= 1.05 * min(loads.values())
        return found

    first = run(docs, 8)
    assert run(docs, 8) == first and {s[0] for s in sharding.load_map(spark, folder)} == {1}
    more = docs.union(docs.where("doc_id < 600").select(F.col("doc_id") + 6000, "text"))
    grown = run(more, 9)
    assert {s[0] for s in sharding.load_map(spark, folder)} == {2}
    assert sum(grown[i][0] != shard for i, (shard, _) in first.items()) < 0.2 * len(first)


def test_stored_maps_keep_their_versions(spark, tmp_path):
    one, two = [(1, 0, 3, 10), (1, 1, 2, 9)], [(2, 0, 1, 10), (2, 1, 2, 9)]
    sharding.save_map(spark, one, str(tmp_path / "map"))
    sharding.save_map(spark, two, str(tmp_path / "map"))
    assert sorted(sharding.load_map(spark, str(tmp_path / "map"))) == two
    assert sorted(sharding.load_map(spark, str(tmp_path / "map"), 1)) == one


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_use_the_cache(docs, rows, tmp_path, name):
    exact = Tokenizer.from_file(token_counts.tokenizer_path(name))
    want = {i: (len((t or "").encode()), len(exact.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows}
    cache = str(tmp_path / "counts")
    for _ in range(2):
        found = token_counts.count_tokens(docs, token_counts.tokenizer_path(name), cache).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == want
    # The second call encoded nothing: one row for each distinct text.
    assert docs.sparkSession.read.parquet(cache).count() == len({t or "" for _, t, *_ in rows})


def test_token_counts_of_odd_texts():
    path = token_counts.tokenizer_path("byte_bpe_50k.json")
    with open(path, "rb") as f:
        count = token_counts.load_counter(f.read())
    texts = ["", "a<|endoftext|> b", "  x\n\n y ", "日本語 ١٢٣ ²", "\x00\x1f", "don't I'LL", " " * 1_200_000]
    exact = Tokenizer.from_file(path)
    assert count(texts) == [len(exact.encode(t, add_special_tokens=False).ids) for t in texts]


def test_packing_keeps_every_token_once(docs, rows):
    path = token_counts.tokenizer_path("word_bpe_49k.json")
    exact = Tokenizer.from_file(path)
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path, length=256).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows:
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(x for _, x in sorted(pieces[i])) == ids
    for own in windows.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
    # Only the last window of a partition may be short.
    assert sum(sum(n for _, n in own) < 256 for own in windows.values()) <= 3


def codes(words):
    """Codes of words as the packing gets them."""
    return np.array([zlib.crc32(w) for w in words], np.uint64)


def test_packing_places_related_documents_together():
    shard = packing.Shard()
    for i in range(12):
        words = [f"topic{i % 3}-{k}".encode() for k in range(20)] + [f"own{i}".encode()]
        shard.add(i, np.zeros(25, np.uint32), codes(words))
    by_window = defaultdict(set)
    for doc, _, _, window, _ in shard.pack(100):
        by_window[window].add(doc % 3)
    assert all(len(topics) == 1 for topics in by_window.values())


def test_packing_finds_related_documents_anywhere_in_the_input(spark):
    # Documents on one subject stand 40 rows apart, and a shard holds about 20 documents.
    texts = [" ".join(f"subject{i % 40}x{k} the of and word{(i * 7 + k) % 90}" for k in range(12)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    pieces = packing.pack_documents(docs, token_counts.tokenizer_path("word_bpe_49k.json"), length=512, shard_tokens=4000).collect()
    by_window = defaultdict(set)
    for r in pieces:
        by_window[r.sequence_id].add(r.doc_id)
    pairs = [(a, b) for own in by_window.values() for a in own for b in own if a < b]
    assert sum(a % 40 == b % 40 for a, b in pairs) > len(pairs) / 2


def test_marking_words_are_counted_in_every_document():
    """A word of the last of 30,000 documents counts as much as one of the first."""
    texts = ["common first first"] + ["common"] * 29_998 + ["common last\tlast", None]
    batches = pa.table({"text": pa.array(texts, pa.string()).cast(pa.binary())}).to_batches(max_chunksize=7_000)
    counts = Counter()
    for part in packing._count_words(iter(batches)):
        counts.update(dict(zip(part["word"].to_pylist(), part["count"].to_pylist(), strict=True)))
    assert counts == {b"common": 30_000, b"first": 1, b"last": 1}


def test_packing_scores_all_words_of_a_seed():
    shard = packing.Shard()
    rare, others = [b"rare%d" % k for k in range(40)], [b"other%d" % k for k in range(100)]
    for words in (rare + others, rare[:35], others, others):
        shard.add(len(shard.keys), np.zeros(1, np.uint32), codes(words))
    shard.index()
    shard.used[0] = True
    assert list(shard.neighbours(0)) == [2, 3, 1]


def test_plain_words_encode_as_the_library_does():
    with open(token_counts.tokenizer_path("word_bpe_49k.json"), "rb") as f:
        file = f.read()
    words = ["it's", "DON'T", "a1B22", "é²½", "<|endoftext|>", "x<|endoftext|>y", "ΑΣ", "İx", "..!!", "日本語", "\x1fq", "\x00a", "º1", "Éá"]
    fast, exact = packing.WordEncoder(file), Tokenizer.from_str(file.decode())
    assert fast.plain
    want = [exact.encode(w, add_special_tokens=False).ids for w in words]
    for _ in range(2):
        assert [(ids & ~packing.LAST).tolist() for ids in fast.encode([[w.encode()] for w in words])] == want
    none, all_words, _ = fast.encode([[], [w.encode() for w in words], []])
    assert not len(none) and (all_words & ~packing.LAST).tolist() == sum(want, [])
    assert np.flatnonzero(all_words & packing.LAST).tolist() == sorted({int(end) - 1 for end in np.cumsum([len(w) for w in want])})


def test_encoder_keeps_common_words_when_it_forgets(monkeypatch):
    """Ranked words stay known, so memory for rare ones can be small; ids and ranks stay right."""
    monkeypatch.setattr(packing, "CACHED_WORDS", 5)
    with open(token_counts.tokenizer_path("word_bpe_49k.json"), "rb") as f:
        encoder = packing.WordEncoder(f.read())
    encoder.rank_by({b"the": 0, b"of": 1})
    want = [i.tolist() for i in encoder.encode([[b"the"], [b"of"]])]
    for part in range(4):
        numbers = encoder.numbers([[b"rare%d-%d" % (part, k) for k in range(9)] + [b"of", b"the"]])
        assert encoder.ranks_of(numbers).tolist() == [-1] * 9 + [1, 0]
    numbers = encoder.numbers([[b"of"]])
    assert {b"the", b"of"} == set(encoder.known) and [i.tolist() for i in encoder.encode([[b"the"], [b"of"]])] == want


def test_packed_ids_come_back_and_take_half_the_room():
    for ids in ([], [0], [5, 0xFFFF], [70_000, 3], list(range(900))):
        marked = np.array(ids, np.uint32)
        marked[::3] |= packing.LAST
        assert packing.unpacked_ids(packing.packed_ids(marked)).tolist() == marked.tolist()
    assert len(packing.packed_ids(marked)) < 0.55 * marked.nbytes


def test_word_codes_tell_words_apart():
    with open(token_counts.tokenizer_path("word_bpe_49k.json"), "rb") as f:
        encoder = packing.WordEncoder(f.read())
    texts = [[b"antidisestablishmentarianism", b"xqzt"], [], [b"xqzt", b"a", b"b", b"ab", b"xqzt"]]
    one, none, two = packing.word_codes(encoder.encode(texts))
    assert len(one) == 2 and not len(none) and len(two) == 5
    assert one[1] == two[0] == two[4] and len({*one.tolist(), *two.tolist()}) == 5


def test_winnowing_marks_every_shared_passage(spark):
    shared = "one two three four five six seven eight"  # gram + window - 1 words
    pairs = [(f"{'x y z ' * i}{shared} p q", f"{'k l ' * i}{shared}") for i in range(8)] + [("a", "a"), ("", None), ("a b", "c d")]
    df = spark.createDataFrame(pairs, "a string, b string")
    made = df.select(winnowing.winnowed(F.col("a")).alias("a"), winnowing.winnowed(F.col("b")).alias("b"))
    found = made.select(winnowing.likeness(F.col("a"), F.col("b")).alias("near"), winnowing.positions(F.col("a")).alias("at")).collect()
    assert all(r.near > 0 for r in found[:8])
    assert [r.near for r in found[8:]] == [1.0, 1.0, 0.0]
    repeated = spark.createDataFrame([("x " * 11,)], "t string").select(winnowing.positions(winnowing.winnowed(F.col("t")))).first()[0]
    assert repeated == [5, 6, 7, 8]  # the rightmost of equal hashes


def test_edited_texts_take_from_the_next_document(docs, rows):
    texts = [(i, t or "") for i, t, *_ in rows]
    found = {r.doc_id: r for r in winnowing.fingerprints(docs).collect()}
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        assert found[i].edited == text[: len(text) - half] + after[:half]
        assert found[i].n_chars == len(text) and 0 <= found[i].near_edited <= 1


def test_empty_tables_give_empty_results(none, tmp_path):
    word, byte = (token_counts.tokenizer_path(n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    for found in (neardup.near_duplicates(none), repeats.remove_repeats(none), mixing.mix(none), sharding.shard_documents(none),
                  token_counts.count_tokens(none, byte, str(tmp_path / "c")), packing.pack_documents(none, word), winnowing.fingerprints(none)):
        assert found.count() == 0


def test_repeated_rows_and_null_ids_are_kept(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(60))
    odd = spark.createDataFrame([(1, text, "s"), (1, text, "s"), (None, text, None), (2, None, None), (None, None, "s")], "doc_id long, text string, source string")
    word = token_counts.tokenizer_path("word_bpe_49k.json")
    assert neardup.near_duplicates(odd).count() == 5
    assert {r.n_removed for r in repeats.remove_repeats(odd).collect()} == {60, 0}
    assert mixing.mix(odd).count() == 5 and sharding.shard_documents(odd).count() == 5
    assert token_counts.count_tokens(odd, word, str(tmp_path / "c")).count() == 5
    assert packing.pack_documents(odd, word).where("start = 0").count() == 5
    assert winnowing.fingerprints(odd).count() == 5


def test_digests_are_of_whole_texts(spark, rows, tmp_path):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    found = repeats.documents_without_repeats(spark, str(tmp_path)).where("n_words = 0").collect()
    assert {r.kept_sha256 for r in found} == {hashlib.sha256(b"").hexdigest()}
    assert os.path.isdir(tmp_path / "documents.parquet")
