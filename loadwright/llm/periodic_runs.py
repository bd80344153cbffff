"""Find words that repeat with a period, such as a sentence that a page holds fifty times over.

Dyadic square catching. For each power of two b, a catcher starts every b / 2 words. It is complete once b
words have been appended to its block; each word appended after that completes a window of b words, which
is compared with the two catchers within reach. The first window that equals a catcher's block, p words
after it, shows a square: two equal stretches of p words. Squares of the same period that touch merge into a
run, which is then followed to both of its ends. A run of period p holds at least one catcher with b / 2 < p <= b, so
no period is missed, and n words cost in the order of n log n comparisons.

The words of many documents are appended side by side, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadwright.llm.arrow_text import bounded, mixed, split_words

MIN_WORDS, MIN_PERIODS = 6, 4
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _caught(blocks: np.ndarray, size: int, left: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Catchers whose block occurs again, and after how many words (more than size / 2, `size` at most).

    blocks: hash of the `size` words from each place on; left: words from there to the document's end;
    until: the place where the document ends.
    """
    place = np.arange(len(blocks))
    half = size // 2
    step = max(half, 1)
    nearest = (place - 1) // step * step
    complete = left >= size

    def equal(catcher: np.ndarray) -> np.ndarray:
        inside = complete & (catcher >= 0)
        hit = inside & (blocks[place] == blocks[catcher]) & (until[place] == until[catcher])
        return np.flatnonzero(hit)

    found = equal(nearest - half)
    catcher, first = np.unique((nearest - half)[found], return_index=True)
    if half:
        # a block that recurs sooner has a shorter period, which a smaller catcher finds
        sooner = nearest[equal(nearest)]
        keep = ~np.isin(catcher, sooner)
        catcher, first = catcher[keep], first[keep]
    return catcher, found[first] - catcher


def _first_difference(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements a and b begin with in common; looks ahead twice as far each time."""
    at, ahead = 0, 64
    while at < len(a):
        unequal = a[at:at + ahead] != b[at:at + ahead]
        if unequal.any():
            return at + int(unequal.argmax())
        at, ahead = at + ahead, ahead * 2
    return len(a)


def find_runs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Runs (text, start, length, period) of texts whose words are given as whole numbers, equal for equal words.

    starts: where each text begins, and the end of the last. A run is as long as its smallest period allows, and holds
    at least 6 words and 4 periods. Rows are ordered by text, start and period.
    """
    sizes = np.diff(starts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    until, left = starts[1:][text], starts[1:][text] - np.arange(len(words))
    place, hashes, size, runs = np.arange(len(words)), mixed(words.astype(np.uint64), 1), 1, []
    while True:
        # texts too short for a period of more than size / 2 leave
        long_enough = sizes[text[place]] >= max(MIN_WORDS, MIN_PERIODS * (size // 2 + 1))
        place, hashes = place[long_enough], hashes[long_enough]
        if not len(place):
            break
        catcher, period = _caught(hashes, size, left[place], until[place])
        at = place[catcher]
        # catchers side by side with the same period lie in the same run
        fresh = np.ones(len(at), bool)
        fresh[1:] = (np.diff(period) != 0) | (np.diff(at) > period[1:]) | (text[at[1:]] != text[at[:-1]])
        for i, p in zip(at[fresh].tolist(), period[fresh].tolist()):
            begin, end = int(starts[text[i]]), int(until[i])
            after = _first_difference(words[i:end - p], words[i + p:end])
            before = _first_difference(words[begin:i][::-1], words[begin + p:i + p][::-1])
            if after + before + p >= max(MIN_WORDS, MIN_PERIODS * p):
                runs.append((int(text[i]), i - before - begin, after + before + p, p))
        further = np.zeros_like(hashes)
        further[:max(0, len(hashes) - size)] = hashes[size:]
        hashes = mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + further, 2)
        size *= 2
    found = np.array(sorted(set(runs), key=lambda r: (r[0], r[1], r[3])), np.int64)
    return found.reshape(-1, 4)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs and collapsed_text for each row of docs: doc_id, text.

    `runs` holds start (a word number from 0), length and period of every run, by start and period. In
    `collapsed_text` each run is cut to its first period, and the words left are joined by one space. Words stand between
    ASCII white space. A NULL or empty text has no words and no runs. Other columns are ignored,
    and repeated rows each give their own row.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            words, starts = split_words(batch.column("text"))
            runs = find_runs(words.dictionary_encode().indices.to_numpy(), starts)
            first = starts[runs[:, 0]] + runs[:, 1]
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, first + runs[:, 3], 1)
            np.add.at(change, first + runs[:, 2], -1)
            kept = np.cumsum(change[:-1]) == 0
            kept_before = np.concatenate([[0], np.cumsum(kept)])[starts].astype(np.int32)
            texts = pc.binary_join(pa.ListArray.from_arrays(kept_before, words.filter(pa.array(kept))), " ")
            of_text = np.searchsorted(runs[:, 0], np.arange(len(starts))).astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(starts).astype(np.int64)), pa.ListArray.from_arrays(of_text, spans), texts],
                names=["doc_id", "n_words", "runs", "collapsed_text"])

    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(
        find, f"doc_id bigint, n_words bigint, runs {RUNS}, collapsed_text string")
