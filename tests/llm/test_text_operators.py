"""Operators on documents against plain Python versions, on small invented texts."""

import collections
import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from loadwright.llm import decontamination, line_dedup, near_duplicates, passages, toxicity
from loadwright.llm.components import connected_components
from loadwright.llm.line_dedup import CuckooTables, LineIndex


def words(seed, n, vocabulary=500):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is not None, x) for x in r))


# --- benchmark passages

def test_leaks_are_found_with_substitutions_and_clean_texts_left_alone(spark, make_docs):
    item = words(1, 30)
    changed = item.copy()
    changed[7] = changed[19] = "other"
    docs = make_docs([(1, " ".join(words(2, 60) + item + words(3, 60))), (2, " ".join(words(4, 33) + changed)),
                      (3, " ".join(words(5, 200))), (4, None), (5, ""), (None, " ".join(item)), (6, " ".join(item[:9]))])
    benchmark = spark.createDataFrame([(10, " ".join(item).upper()), (11, None), (12, "too short"), (10, " ".join(item).upper())],
                                      "item_id long, text string")
    found = decontamination.benchmark_leaks(docs, benchmark).select("doc_id", "item_id", "matched_words")
    assert rows(found)[0][:2] == (None, 10)
    assert [r[:2] for r in rows(found)] == [(None, 10), (1, 10), (2, 10)]


@pytest.mark.parametrize("n", range(8, 21))
def test_seeds_tolerate_all_allowed_substitutions_anywhere(n):
    block, distances = decontamination.seed_shape(n, 0.8, 20)
    seeds = [{*range(at, at + block), *range(at + apart, at + apart + block)}
             for apart in range(block, block * distances + 1, block) for at in range(n - apart - block + 1)]
    most = next(k for k in range(n, -1, -1) if n - k >= 0.8 * n)
    assert all(any(seed.isdisjoint(changed) for seed in seeds) for changed in itertools.combinations(range(n), most))


def test_leaks_are_found_at_the_limit_wherever_they_start(spark, make_docs):
    rng, docs, items, leaked = random.Random(9), [], [], set()
    for n in range(8, 21):
        item = words(n, n)
        items.append((n, " ".join(item)))
        most = next(k for k in range(n, -1, -1) if n - k >= 0.8 * n)
        for before in range(8):
            for changes in (0, most, most + 1):
                text = item.copy()
                for place in rng.sample(range(n), changes):
                    text[place] = "other"
                docs.append((len(docs), " ".join(words(1000 + len(docs), before) + text + words(5000 + len(docs), 9))))
                if changes <= most:
                    leaked.add((len(docs) - 1, n))
    found = decontamination.benchmark_leaks(make_docs(docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == leaked


def test_leaks_of_empty_tables(spark, make_docs):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_leaks(make_docs([]), benchmark).count() == 0
    assert decontamination.benchmark_leaks(make_docs([(1, "a b c")]), benchmark).count() == 0


# --- shared lines

def kept_lines(docs, min_docs=5):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    held = collections.defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 40:
                held[key(line)].add(i)
    return [(i, "\n".join(line for line in (text or "").split("\n")
                          if i is None or len(held[key(line)]) < min_docs or max(held[key(line)]) == i)) for i, text in docs]


def line_docs():
    shared = ["Ä shared line of FORTY characters or rather more %d" % i for i in range(4)]
    docs = [(i, "\n".join([" \t" + shared[i % 3].replace("S", "s"), f"own {i}", shared[3].upper() if i == 3 else shared[3], "", shared[i % 3]]))
            for i in range(20)]
    return [*docs, (None, shared[0]), (30, None), (31, ""), (32, "\n\n"), (4, docs[4][1])]


def test_shared_lines_go_from_all_but_the_last_document(make_docs):
    docs = line_docs()
    got = LineIndex.build(make_docs(docs)).clean(make_docs(docs))
    assert rows(got.select("doc_id", "kept_text")) == sorted(kept_lines(docs), key=lambda r: tuple((x is not None, x) for x in r))
    assert got.filter("drops = 'x'").count() == len(docs)


def test_line_index_forgets_deleted_documents(spark, make_docs):
    docs = line_docs()
    index = LineIndex.build(make_docs(docs[:12])).insert(make_docs(docs[12:])).insert(make_docs(docs[:3]))
    whole = LineIndex.build(make_docs(docs))
    assert rows(index.frequent()) == rows(whole.frequent())
    gone = spark.createDataFrame([(i,) for i in range(16)], "doc_id long")
    index = index.delete(gone)
    rest = [d for d in docs if d[0] is None or d[0] >= 16]
    assert rows(index.frequent()) == rows(LineIndex.build(make_docs(rest)).frequent())
    assert rows(index.clean(make_docs(rest)).select("doc_id", "kept_text")) == sorted(
        kept_lines(rest), key=lambda r: tuple((x is not None, x) for x in r))


def test_cuckoo_tables_find_all_and_forget():
    rng = np.random.default_rng(0)
    keys = rng.integers(-2**63, 2**63 - 1, 40_000)
    tables = CuckooTables()
    tables.insert(keys)
    assert len(tables.tables) > 1 and tables.contains(keys).all()
    tables.remove(keys[:20_000])
    assert tables.contains(keys[20_000:]).all()
    assert tables.contains(keys[:20_000]).mean() < 0.01


def test_line_dedup_of_an_empty_table(make_docs):
    assert LineIndex.build(make_docs([])).clean(make_docs([])).count() == 0
    assert line_dedup.references(make_docs([(1, None)])).count() == 0


# --- near copies

def test_near_copies_share_a_class(make_docs):
    text = words(1, 300, 5000)
    edited, shuffled = text.copy(), text.copy()
    edited[50] = edited[150] = "changed"
    del edited[220]
    random.Random(2).shuffle(shuffled)
    docs = [(5, " ".join(text)), (3, " ".join(edited)), (9, " ".join(text)), (7, " ".join(shuffled)), (1, " ".join(words(8, 300, 5000))),
            (11, None), (12, ""), (13, "hi"), (14, "hi"), (15, "hi there"), (None, "hi"), (16, " ".join(text[:150]))]
    got = dict(map(tuple, near_duplicates.near_duplicate_classes(make_docs(docs)).collect()))
    assert got == {5: 3, 3: 3, 9: 3, 7: 7, 1: 1, 11: 11, 12: 12, 13: 13, 14: 13, 15: 15, None: None, 16: 16}


def test_near_copies_in_one_large_group(make_docs):
    text = words(1, 120, 5000)
    docs = [(i, " ".join(text[:i % 100] + [f"new{i}"] + text[i % 100 + 1:])) for i in range(300)]
    got = near_duplicates.near_duplicate_classes(make_docs(docs))
    assert [tuple(r) for r in got.select("class_id").distinct().collect()] == [(0,)]


def test_copies_of_a_linked_text_are_found_in_the_same_bucket(spark, make_docs):
    """Each text is similar to the one before it only, and all share one band."""
    text = words(1, 200, 5000)
    chain = [text[8 * i:8 * i + 104] for i in range(12)]
    docs = make_docs([(i, " ".join(t)) for i, t in enumerate(chain)] + [(20, " ".join(words(2, 100, 5000)))])
    texts = docs.selectExpr("doc_id", "xxhash64(1, text) text_a", "array(7L) bands")
    links = near_duplicates.similar_links(docs, texts, 0.8)
    classes = near_duplicates.connected_components(links.selectExpr("doc a", "centre b"))
    assert rows(classes) == [(i, 0) for i in range(12)]


def test_near_copies_of_an_empty_table(make_docs):
    assert near_duplicates.near_duplicate_classes(make_docs([])).count() == 0


def test_alignment_keeps_to_order():
    a = np.arange(100, dtype=np.uint64)
    assert near_duplicates.aligned_share(a, a) == 1
    assert near_duplicates.aligned_share(a, a[::-1].copy()) < 0.05
    assert near_duplicates.aligned_share(a, np.concatenate([a[:90], a[90:] + np.uint64(1000)])) == pytest.approx(90 / 110)


# --- repeated passages

def kept_words(docs, window=50):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in docs]
    first = {}
    for i, w in split:
        for at in range(len(w) - window + 1 if i is not None else 0):
            key = tuple(w[at:at + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in split:
        gone = set()
        for at in range(len(w) - window + 1 if i is not None else 0):
            if first[tuple(w[at:at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(w), len(gone), " ".join(x for at, x in enumerate(w) if at not in gone)))
    return out


def test_repeated_passages_equal_a_direct_search(make_docs):
    shared, rng = [words(s, 50 + 13 * s) for s in range(6)], random.Random(3)
    docs = [(i, "\t ".join(words(100 + i, rng.randrange(80)) + rng.choice(shared)[rng.randrange(20):] + words(200 + i, rng.randrange(60))
                           + rng.choice(shared) + shared[0][:rng.randrange(60)])) for i in range(40)]
    docs += [(50, docs[3][1]), (51, " ".join(["same"] * 300)), (52, " ".join(["same"] * 120)), (None, docs[3][1]), (53, None), (54, ""),
             (55, " ".join(words(1, 49))), (7, docs[9][1]), (7, docs[7][1])]
    got = rows(passages.drop_repeated_passages(make_docs(docs)))
    assert got == sorted(kept_words(docs), key=lambda r: tuple((x is not None, x) for x in r))
    assert sum(r[2] for r in got) > 1000


def test_repeated_passages_of_an_empty_table(make_docs):
    assert passages.drop_repeated_passages(make_docs([])).count() == 0


# --- toxicity; the insults are made up for the test

def invented(n, seed):
    rng = random.Random(seed)
    insults = ["grumblefoot", "snivelwort", "muckraker"]
    docs, labels = [], []
    for i in range(n):
        text, bad = words(seed * 10_000 + i, rng.randrange(20, 200), 300), i % 4 == 0
        if bad:
            for _ in range(1 + len(text) // 40):
                word = rng.choice(insults)
                text[rng.randrange(len(text))] = word + rng.choice(["", "s", "ish"])
        docs.append((i, " ".join(text)))
        labels.append((i, int(bad)))
    return docs, labels


def test_toxicity_holds_on_texts_not_learnt_from(spark, make_docs):
    docs, labels = invented(600, 1)
    model = toxicity.train(make_docs(docs), spark.createDataFrame([*labels, (None, 1), (7, None)], "doc_id long, toxic int"))
    fresh, truth = invented(200, 2)
    odd = [(1000, None), (1001, ""), (1002, "you gruumblefoot"), (None, "w1")]
    scored = toxicity.score_documents(make_docs(fresh + odd), model).select("doc_id", "score", "predicted").collect()
    predicted = {r["doc_id"]: r["predicted"] for r in scored}
    assert all(0 <= r["score"] <= 1 for r in scored) and len(scored) == 204
    assert np.mean([predicted[i] == bad for i, bad in truth]) > 0.95
    assert predicted[1000] == predicted[1001] == 0
    score = {r["doc_id"]: r["score"] for r in scored}
    assert score[1002] > score[1001]


def test_toxicity_learns_from_few_labels(spark, make_docs):
    docs, labels = invented(80, 3)
    model = toxicity.train(make_docs(docs), spark.createDataFrame(labels, "doc_id long, toxic int"))
    fresh, truth = invented(200, 4)
    score = {r["doc_id"]: r["score"] for r in toxicity.score_documents(make_docs(fresh), model).collect()}
    pairs = [score[i] > score[j] for i, a in truth for j, b in truth if a > b]
    assert np.mean(pairs) > 0.9


def test_toxicity_without_labels(spark, make_docs):
    model = toxicity.train(make_docs([(1, "a")]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["predicted"] for r in toxicity.score_documents(make_docs([(1, "a")]), model).collect()] == [0]


def test_classes_equal_those_of_all_pairs_where_many_texts_share_a_passage(spark, make_docs):
    rng, passage = random.Random(12), words(70, 60)
    texts = [words(100 + i, rng.randint(5, 90), 5000) + passage for i in range(120)]  # alike to different degrees
    original = words(71, 120, 5000)
    for i in range(150):  # edited copies, many of which miss the same words
        copy = original.copy()
        for place in rng.sample(range(0, 120, 6), rng.randint(0, 6)):
            copy[place] = "" if rng.random() < 0.5 else f"new{i}"
        texts.append([w for w in copy if w][rng.choice([0, 0, 12]):])
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found, at = near_duplicates.shingles(pa.array([t for _, t in docs]))
    parts = [found[at[i]:at[i + 1]] for i in range(len(docs))]
    label = list(range(len(docs)))
    linked = [(i, j) for i, j in itertools.combinations(label, 2) if near_duplicates.aligned_share(parts[i], parts[j]) >= 0.8]
    for _ in range(len(docs)):
        for i, j in linked:
            label[i] = label[j] = min(label[i], label[j])
    got = dict(rows(near_duplicates.near_duplicate_classes(make_docs(docs))))
    assert all(label[i] == label[j] for i, j in got.items())  # nothing is joined that isn't alike
    apart = [(i, j) for i, j in linked if got[i] != got[j]]
    assert len(apart) <= 0.01 * len(linked)  # bands miss few links, and other links make up for most of them


# --- long texts

def test_long_documents_of_shared_lines(make_docs):
    lines = [f"line number {i} is long enough to be looked at twice" for i in range(20_000)]
    docs = [(i, "\n".join([*lines[i:], f"own {i}", lines[-1]])) for i in range(6)]
    kept = {r["doc_id"]: (r["n_dropped"], r["kept_text"]) for r in line_dedup.LineIndex.build(make_docs(docs)).clean(make_docs(docs)).collect()}

    def stays(i, line):
        if not line.startswith("line"):
            return True
        last = min(int(line.split()[2]), 5)  # documents 0 to this one hold the line
        return last < 4 or i == last
    for i, text in docs:
        rest = [x for x in text.split("\n") if stays(i, x)]
        assert kept[i] == (len(text.split("\n")) - len(rest), "\n".join(rest))


def test_leaks_of_a_long_item_are_found_anywhere_in_a_long_document(spark, make_docs):
    item, own = words(90, 40_000, 10**6), words(91, 50_000, 10**6)
    docs = [(at, " ".join(own[:45_000 - at] + item[at:at + 20] + own[45_000 - at:])) for at in (0, 31, 20_017, 39_980)]
    docs += [(50_000, " ".join(own)), (50_001, " ".join(item))]
    found = decontamination.benchmark_leaks(make_docs(docs), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {(r["doc_id"], r["matched_words"]) for r in found.collect()} == {(i, 20) for i in (0, 31, 20_017, 39_980, 50_001)}


# --- number of jobs

def test_near_copies_take_few_jobs_however_long_their_chains_are(spark, make_docs):
    """Each text is similar to the next one only; Spark's driver keeps a record of every job."""
    text = words(1, 600, 5000)
    docs = make_docs([(i, " ".join(text[8 * i:8 * i + 104])) for i in range(60)])
    spark.sparkContext.setJobGroup("near-copies", "near copies")
    try:
        got = near_duplicates.near_duplicate_classes(docs).collect()
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("near-copies")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {r["class_id"] for r in got} == {0}
    assert len(jobs) < 150


def test_components_in_one_task_and_in_passes(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + [(7, 7), (9, 3), (3, 9)]
    label = {i: i for link in links for i in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    frame = spark.createDataFrame(links, "a long, b long")
    assert dict(rows(connected_components(frame))) == label
    assert dict(rows(connected_components(frame, links_per_task=10))) == label


def test_fitting_weighs_one_column_at_a_time():
    n, dimensions = 200_000, 16
    rows = np.arange(n) % 1000
    mean = toxicity._Mean(rows, np.full(1000, n // 1000), np.full(n, 0.5), 1000)
    matrix = np.ones((1000, dimensions), np.float32)
    tracemalloc.start()
    try:
        forth, back = mean.forward(matrix), mean.backward(matrix)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (forth == n // 2000).all() and (back == n // 2000).all()
    assert peak < n * dimensions * 4  # all weighted rows at once take as much, and their sums twice that
