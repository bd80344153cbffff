"""Periodic runs, licence notices and the conversation trie against direct versions, on small invented rows."""

import collections
import math
import random
import re

import numpy as np

from loadwright.llm import conversation_trie, licenses, periodic_runs
from loadwright.llm.licenses import NOTICES


# --- periodic runs

def direct_runs(w):
    found = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            stretch = w[i:j + q]
            shortest = not any(all(a == b for a, b in zip(stretch, stretch[r:])) for r in range(1, q))
            if j > i and len(stretch) >= max(6, 4 * q) and shortest:
                found.append((i, len(stretch), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    out = []
    for _ in range(rng.randint(0, 5)):
        unit = [f"w{rng.randrange(rng.randint(1, 4))}" for _ in range(rng.randint(1, 12))]
        out += (unit * 7)[:rng.randint(1, 60)]
    return out


def test_runs_equal_those_of_a_direct_search():
    rng = random.Random(1)
    for _ in range(300):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 5))]
        starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        coded = np.array([int(w[1:]) for t in texts for w in t], np.int64)
        got = periodic_runs.find_runs(coded, starts)
        assert [tuple(r) for r in got.tolist()] == [(i, *r) for i, t in enumerate(texts) for r in direct_runs(t)]


def test_texts_keep_the_first_period_of_each_run(spark, make_docs):
    long = " ".join(f"w{i % 700}" for i in range(60_000))
    docs = make_docs([(1, "say\tthis now \n" * 5 + "end"), (2, None), (3, ""), (4, "no run here"), (4, "no run here"), (None, "ha " * 6), (5, long)])
    got = sorted(((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed_text"])
                  for r in periodic_runs.periodic_runs(docs).collect()), key=str)
    assert got == sorted([
        (1, 16, [(0, 15, 3)], "say this now end"), (2, 0, [], ""), (3, 0, [], ""), (4, 3, [], "no run here"), (4, 3, [], "no run here"),
        (None, 6, [(0, 6, 1)], "ha"), (5, 60_000, [(0, 60_000, 700)], " ".join(f"w{i}" for i in range(700)))], key=str)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


# --- licences

def file_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_licences_are_found_wherever_they_stand(spark, make_docs):
    mit = next(n.text for n in NOTICES if n.label == "mit" and not n.base)
    changed = mit.replace("charge", "cost").replace("hereby", "herewith")  # breaks a key phrase
    reworded = mit.replace("obtaining", "getting")
    texts = [None, "", "MIT License. The mit-license, MIT\nLICENSE!", "omit licenses", "Licensed under CC BY-NC 4.0.", "cc", "license",
             "Under the Apache License, Version 2.0 (the \"License\")", "é gnu general public license version 3", "x " * 3000 + mit.upper(),
             changed, reworded, "GNU general general public license", "cc by", "license mit license mit"]
    docs = make_docs([*enumerate(texts), (3, texts[3])])
    got = licenses.scan_licenses(docs).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        words = file_words(texts[row["doc_id"]])
        places = sorted((n.label, i) for n in NOTICES if n.base for i in range(len(words)) if words[i:i + len(n.words)] == n.words)
        assert (row["n_words"], sorted(map(tuple, row["places"]))) == (len(words), places)
        assert 0 <= row["score"] <= 1 and (row["score"] == 1 or not places)
    found = {r["doc_id"]: r["notices_found"] for r in got}
    assert {k: v for k, v in found.items() if v} == {4: ["cc-by-nc"], 7: ["apache-2.0"], 8: ["gpl-3.0"], 9: ["mit"], 11: ["mit"]}
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_every_reworded_notice_with_enough_weight_is_looked_up(spark, make_docs):
    rng, notice = random.Random(3), next(n for n in NOTICES if n.label == "bsd")
    texts = [notice.text] + [" ".join(w if rng.random() > 0.15 else "other" for w in notice.words) for _ in range(60)]
    docs = make_docs(list(enumerate(texts)))
    idf = licenses.rarity(docs, [notice])
    assert idf == {w: math.log(62 / sum(w in t.split() for t in texts)) for w in set(notice.words)}
    total = sum(idf[w] for w in notice.words)
    for row in licenses.scan_licenses(docs, [notice]).collect():
        words = texts[row["doc_id"]].split()
        share = sum(idf[w] for w, said in zip(notice.words, words) if w == said) / total
        if share >= 0.8:
            assert abs(row["score"] - share) < 1e-9
        phrase = "redistribution and use in source and binary forms" in texts[row["doc_id"]]
        assert row["notices_found"] == (["bsd"] if share >= 0.8 and phrase else [])


# --- conversations

def direct_trie(conversations):
    members = collections.defaultdict(list)
    for c, said in conversations.items():
        for k in range(len(said) + 1):
            members[tuple(said[:k])].append(c)
    children = collections.Counter(k[:-1] for k in members if k)
    leaves, saved = collections.Counter(), collections.Counter()
    for k, m in members.items():
        for j in range(len(k) + 1):
            saved[k[:j]] += (len(m) - 1) * len(k[-1][1].encode()) if k else 0
            leaves[k[:j]] += not children[k]
    return sorted((min(m), len(k), min(members[k[:-1]]) if k else -1, len(m), children[k], leaves[k], saved[k],
                   sorted(c for c in m if len(conversations[c]) == len(k))) for k, m in members.items())


def test_trie_equals_a_direct_one(spark):
    rng = random.Random(5)
    # made-up chat turns from a tiny vocabulary, so that conversations share beginnings of all lengths
    said = {c: [(rng.choice(["user", ""]), rng.choice(["a", "é", ""])) for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 17]))] for c in range(120)}
    said |= {1000 + c: said[c] + [("user", "more")] for c in range(40)}
    said |= {2000 + c: [("user", "same")] * 21 for c in range(30)}
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*said, None, 0]], "conv_id long")
    got = conversation_trie.conversation_trie(turns, ids).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(tuple(r) for r in got) == direct_trie(said)
    spoken = conversation_trie.conversation_trie(turns).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(tuple(r) for r in spoken) == direct_trie({c: t for c, t in said.items() if t})
    assert conversation_trie.conversation_trie(turns.limit(0)).count() == 0
