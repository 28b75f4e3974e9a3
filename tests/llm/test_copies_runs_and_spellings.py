"""Exact duplicates, periodic runs and spelling groups against plain Python versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from trackframe.llm import copies, periods, spelling


def test_exact_duplicates_equal_a_count_of_digests(spark, rows, clashing):
    texts = {i: (t or "").encode().lower() for i, t, *_ in rows}
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    want = {(i, max(groups[t]), len(groups[t]), i == max(groups[t])) for i, t in texts.items()}
    all_digests = copies.exact_duplicates(clashing, digest_all=True).collect()
    assert {tuple(r)[:4] for r in all_digests} == want
    assert {r.doc_id: r.text_sha256 for r in all_digests} == {i: hashlib.sha256(t).hexdigest() for i, t in texts.items()}
    few_digests = copies.exact_duplicates(clashing).collect()
    assert {tuple(r)[:4] for r in few_digests} == want
    hashed = {r.doc_id for r in few_digests if r.text_sha256}
    assert {i for own in groups.values() if len(own) > 1 for i in own} <= hashed < set(texts)


def test_only_ascii_letters_are_folded(spark):
    odd = spark.createDataFrame([(1, "éCOLE A"), (2, "École A"), (3, "École a"), (4, "K"), (5, "k")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id) for r in copies.exact_duplicates(odd).collect()} == {(1, 1), (2, 3), (3, 3), (4, 4), (5, 5)}


def test_one_of_equal_rows_is_kept(spark):
    odd = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None), (None, ""), (2, "b")], "doc_id long, text string")
    found = copies.exact_duplicates(odd).collect()
    assert len(found) == 6 and sorted((r.keep_id or 0, r.group_size) for r in found if r.kept) == [(0, 2), (1, 3), (2, 1)]


def runs_by_trial(words, min_words, min_periods):
    """Every period at every place, then those that a smaller period explains taken out."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            run = words[i : i + length]
            if j > i and length >= max(min_words, min_periods * period) and not any(run[k:] == run[:-k] for k in range(1, period)):
                found.append((i, length, period))
            i = j + 1
    return sorted(found)


@pytest.mark.parametrize(("min_words", "min_periods"), [(6, 4), (2, 2), (5, 3), (1, 2), (9, 2)])
def test_runs_equal_a_trial_of_all_periods(min_words, min_periods):
    rng = random.Random(min_words)
    for _ in range(400):
        letters = [b"a", b"b", b"c", b"d"][: rng.randrange(1, 5)]
        words = [rng.choice(letters) for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            words += [rng.choice(letters) for _ in range(rng.randrange(1, 9))] * rng.randrange(1, 7) + words[:2]
        assert periods.find_runs(words, min_words, min_periods) == runs_by_trial(words, min_words, min_periods)


def test_runs_of_very_long_texts():
    assert periods.find_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    line = [b"%d" % i for i in range(30_000)]
    assert periods.find_runs([b"x", *line * 5, b"y"]) == [(1, 150_000, 30_000)]


def test_collapsed_texts_keep_one_period(docs, clashing, rows):
    texts = {i: (t or "").encode().split() for i, t, *_ in rows}
    for r in periods.collapse_runs(clashing).collect():
        words = texts[r.doc_id]
        runs = runs_by_trial(words, 6, 4)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == runs
        assert r.kept == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def test_longest_run_settles_ties(spark):
    made = spark.createDataFrame([([(5, 8, 2), (1, 8, 1), (9, 7, 1)],), ([],)], f"runs {periods.RUNS}")
    assert [tuple(r[0]) for r in made.select(periods.longest_run("runs")).collect()] == [(1, 8, 1), (None, None, None)]


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_groups_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abeé") for _ in range(rng.randrange(7, 11))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "z" * 5000, "z" * 5001]
    texts = [" ".join([w] * rng.choice([1, 2, 3, 25, 400])) for w in words for w in (w, w[:3] + rng.choice("abx") + w[4:], w[:-1], w + "e")]
    docs = spark.createDataFrame([(i, t.upper() if i % 5 == 0 and t.isascii() else t, "x") for i, t in enumerate(texts)] + [(None, None, "x"), (1, "", "x")], "doc_id long, text string, word string")
    n = Counter(w for t in texts for w in re.findall("[a-zé]{7,}", t))
    n = {w: k for w, k in n.items() if k >= 2}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {w: min(own, key=lambda v: (-n[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in form.items() if n[v] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    found = {tuple(r) for r in spelling.spelling_groups(docs.repartition(3)).collect()}
    assert found == {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_shards_are_searched_whole_in_small_chunks(spark, monkeypatch):
    words = spark.createDataFrame([(f"{'abcdefg'[:k]}q{'abcdefg'[k:]}", 5) for k in range(8)] + [("abcdefg", 9)], "word string, n long")
    monkeypatch.setattr(spelling, "CHUNK", 3)
    shards = words.select("word", "n", *[spelling.shard_keys(words.word).alias("at")]).selectExpr("inline(at)", "word", "n").orderBy("key").toArrow()
    small = [shards.slice(i, 1).to_batches()[0] for i in range(len(shards))]
    found = [r for batch in spelling._search_shards(iter(small)) for r in batch.to_pylist()]
    assert sorted(r["near"] for r in found if r["word"] == "abcdefg") == sorted(w for w, n in words.collect() if n == 5)


def test_tables_without_rows(none):
    assert copies.exact_duplicates(none).count() == periods.collapse_runs(none).count() == spelling.spelling_groups(none).count() == 0
