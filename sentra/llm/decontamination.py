"""Benchmark items inside training documents, by BM25 search and overlap checks.

Test items are cut into short segments and put into an inverted index of their
word pairs, which are rare enough to rule out most passages at once. The BM25
weights are scaled so that a segment's weights sum to one. Every passage of
every document is a query; its score for a segment is the share of the
segment's BM25 mass that the passage covers. Block-max WAND finds all segments
above the threshold without scoring the rest. An item counts as leaked where
both its question and its answer overlap the text around the passage.
"""

from __future__ import annotations

import functools
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentra.llm.store import free_name, saved
from sentra.llm.words import NOT_ALPHANUMERIC, sequence_hashes, word_hashes

#: Word pairs of an index segment, and steps between passages of twice that length:
#: every segment that occurs in a document lies whole in some passage.
SEGMENT_WORDS = 64
#: Postings in a block with a stored maximum.
BLOCK = 64
#: BM25's term saturation and length normalisation.
K1, B = 1.2, 0.75
#: Words whose order is compared when texts are checked for overlap.
OVERLAP_WORDS = 5
#: Words of test items in one index. Larger test sets use several indexes, each
#: small enough to send to every executor, and one pass over the documents each.
INDEX_WORDS = 2_000_000

#: What separates words, and what they are made of, as `_words` has it.
_GAP, _WORD = r"[\x00-\x7F&&[^0-9A-Za-z]]", r"[0-9A-Za-z\x{80}-\x{10FFFF}]"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def _segments(words: np.ndarray) -> Iterator[np.ndarray]:
    pairs = sequence_hashes(words, 2)
    return (pairs[k:k + SEGMENT_WORDS] for k in range(0, len(pairs), SEGMENT_WORDS))


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of questions and answers."""
    for batch in batches:
        (asked, asked_at), (told, told_at) = (_words(batch.column(c)) for c in ("question", "answer"))
        rows = []
        for i in range(batch.num_rows):
            question, answer = asked[asked_at[i]:asked_at[i + 1]], told[told_at[i]:told_at[i + 1]]
            rows.append((question.tobytes(), answer.tobytes(), len(question) + len(answer)))
        questions, answers, sizes = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), pa.array(questions, pa.binary()), pa.array(answers, pa.binary()), pa.array(sizes, pa.int64())],
            names=["item_id", "question", "answer", "n_words"])


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct word pairs of every segment."""
    for batch in batches:
        terms = [np.zeros(0, np.uint64)]
        for question, answer in zip(batch.column("question").to_pylist(), batch.column("answer").to_pylist()):
            words = np.frombuffer(question + answer, dtype=np.uint64)
            terms += [np.unique(part) for part in _segments(words)]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(terms).view(np.int64))], names=["term"])


class ItemIndex:
    """A BM25 index of test items, searched by block-max WAND."""

    def __init__(self, items: list, frequency: dict[int, int], segments: int, mean_length: float):
        self.questions = [np.frombuffer(i.question, dtype=np.uint64) for i in items]
        self.answers = [np.frombuffer(i.answer, dtype=np.uint64) for i in items]
        self.ids = [i.item_id for i in items]
        entries, self.item_of = [], []
        for item, (question, answer) in enumerate(zip(self.questions, self.answers)):
            for pairs in _segments(np.concatenate([question, answer])):
                part, counts = np.unique(pairs, return_counts=True)
                known = np.array([frequency[t] for t in part.view(np.int64).tolist()])
                idf = np.log1p((segments - known + 0.5) / (known + 0.5))
                length = K1 * (1 - B + B * counts.sum() / mean_length)
                weight = idf * counts * (K1 + 1) / (counts + length)
                entries.append((part, np.full(len(part), len(self.item_of)), weight / weight.sum()))
                self.item_of.append(item)
        terms, segment, weight = (np.concatenate(x) for x in zip(*entries))
        order = np.lexsort([segment, terms])
        self.segment, self.weight = segment[order], weight[order]
        self.terms, begin = np.unique(terms[order], return_index=True)
        self.begin = np.append(begin, len(order))
        self.term_max = np.maximum.reduceat(self.weight, begin)
        self.block_max = np.maximum.reduceat(self.weight, np.arange(0, len(order), BLOCK))

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """Numbers of the indexed terms, and the number of terms for other words."""
        at = np.searchsorted(self.terms, words)
        return np.where(self.terms[np.minimum(at, len(self.terms) - 1)] == words, at, len(self.terms))

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All segments that score ``threshold`` or more for distinct ``terms``."""
        segment, weight = self.segment, self.weight
        at, end = self.begin[terms].tolist(), self.begin[terms + 1].tolist()
        top = self.term_max[terms].tolist()
        lists = [[int(segment[a]), k] for k, a in enumerate(at)]
        found = []

        def advance(front: list, target: int) -> None:
            for entry in front:
                k = entry[1]
                at[k] = bisect_left(segment, target, at[k], end[k])
                entry[0] = int(segment[at[k]]) if at[k] < end[k] else -1
            lists[:] = [entry for entry in lists if entry[0] >= 0]

        while lists:
            lists.sort()
            total, last = 0.0, -1
            for last, (_, k) in enumerate(lists):
                total += top[k]
                if total >= threshold:
                    break
            else:
                break
            pivot = lists[last][0]
            while last + 1 < len(lists) and lists[last + 1][0] == pivot:
                last += 1
            front = lists[:last + 1]
            bound, beyond = 0.0, lists[last + 1][0] if last + 1 < len(lists) else math.inf
            for _, k in front:
                place = bisect_left(segment, pivot, at[k], end[k])
                if place < end[k]:
                    block = place // BLOCK
                    bound += float(self.block_max[block])
                    beyond = min(beyond, int(segment[min((block + 1) * BLOCK, end[k]) - 1]) + 1)
            if bound < threshold:
                advance(front, max(pivot + 1, beyond) if beyond < math.inf else len(self.item_of))
            elif front[0][0] < pivot:
                advance([entry for entry in front if entry[0] < pivot], pivot)
            else:
                score = sum(float(weight[at[k]]) for _, k in front)
                if score >= threshold:
                    found.append((pivot, score))
                advance(front, pivot + 1)
        return found


def _overlap(part: np.ndarray, around: np.ndarray) -> float:
    """The share of ``part``'s shingles that occur around the passage; 1 if it has no words.

    Of parts of three to ten words it is the share of words that one place has in
    the same order, since one changed word would spoil most of their shingles.
    """
    if not len(part):
        return 1.0
    if 2 < len(part) <= 2 * OVERLAP_WORDS:
        places = np.lib.stride_tricks.sliding_window_view(np.pad(around, len(part)), len(part))
        return float((places == part).mean(axis=1).max())
    width = min(OVERLAP_WORDS, len(part))
    if len(around) < width:
        return 0.0
    return float(np.isin(np.unique(sequence_hashes(part, width)), sequence_hashes(around, width)).mean())


def _matches(index: ItemIndex, texts: pa.Array, coverage: float, overlap: float) -> Iterator[tuple]:
    """Leaked items of every text: row, item, coverage, both overlaps, word position."""
    words, splits = _words(texts)
    if len(words) < 2:
        return
    terms = np.append(index.lookup(sequence_hashes(words, 2)), len(index.terms))
    terms[splits[1:][splits[1:] > 0] - 1] = len(index.terms)  # no pair spans two texts
    bound = np.concatenate([[0.0], np.cumsum(np.append(index.term_max, 0.0)[terms])])
    # Rounding in the running sum must not hide a passage at the threshold.
    least = coverage - 1e-6
    for row, (begin, end) in enumerate(zip(splits[:-1], splits[1:])):
        starts = np.arange(begin, max(end - SEGMENT_WORDS, begin + 1), SEGMENT_WORDS)
        stops = np.minimum(starts + 2 * SEGMENT_WORDS, end)
        best: dict[int, tuple] = {}
        for start, stop in zip(*(x[bound[stops] - bound[starts] >= least] for x in (starts, stops))):
            present = np.unique(terms[start:stop])
            present = present[present < len(index.terms)]
            if index.term_max[present].sum() < least:
                continue
            for segment, score in index.search(present, coverage):
                item = index.item_of[segment]
                if item in best and best[item][0] >= score:
                    continue
                question, answer = index.questions[item], index.answers[item]
                reach = len(question) + len(answer)
                around = words[max(begin, start - reach):min(end, stop + reach)]
                shares = _overlap(question, around), _overlap(answer, around)
                if min(shares) >= overlap:
                    best[item] = (score, *shares, int(start - begin))
        for item, match in best.items():
            yield row, item, *match


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all test items of five words or more, one after the other.

    Document frequencies are those of the whole set.
    """
    rows = saved(items.select("item_id", F.col("question").cast("string"), F.col("answer").cast("string")).mapInArrow(
        _sequences, "item_id long, question binary, answer binary, n_words long").where(F.col("n_words") >= OVERLAP_WORDS), "test-items")
    total = rows.agg(F.sum("n_words").alias("words"),
                     F.sum(F.ceil((F.col("n_words") - 1) / SEGMENT_WORDS)).alias("segments")).first()
    if not total.words:
        return
    frequency = saved(rows.mapInArrow(_postings, "term long").groupBy("term").count(), "term-frequencies")
    parts = math.ceil(total.words / INDEX_WORDS)
    for part in range(parts):
        here = rows.where(F.pmod(F.xxhash64("question", "answer"), F.lit(parts)) == part)
        held = here.orderBy("n_words", "item_id", "question").collect()
        if held:
            known = frequency.join(here.mapInArrow(_postings, "term long").distinct(), "term").collect()
            yield ItemIndex(held, {r.term: r["count"] for r in known}, total.segments, total.words / total.segments)


def _short_text(text: Column) -> Column:
    """The words of a text of one to four words, null for any other; reads no text beyond its fifth word."""
    short = F.lower(text).rlike(rf"^{_GAP}*+(?:{_WORD}++{_GAP}*+){{1,{OVERLAP_WORDS - 1}}}\z")
    return F.when(short, F.trim(F.regexp_replace(F.lower(text), f"{_GAP}+", " ")))


def _short_items(items: DataFrame) -> DataFrame:
    """Items of one to four words, with their whole text as ``words``."""
    text = F.concat_ws(" ", F.col("question").cast("string"), F.col("answer").cast("string"))
    return saved(items.select("item_id", _short_text(text).alias("words")).where("words is not null"), "short-items")


def find_leaks(docs: DataFrame, items: DataFrame, coverage: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """Every pair of a document and a test item that it contains.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` has ``item_id``,
    ``question`` and ``answer``. Returns doc_id, item_id, the covered share of
    the item's BM25 mass, the shares of question and answer found around the
    passage (five-word shingles, or words in parts of up to ten), and the
    passage's first word. Case and punctuation do not matter. Null or empty texts match nothing; a null or
    empty question or answer counts as present. Items of fewer than five words
    cannot be told from ordinary prose, so only documents that are nothing but
    such an item hold it. Repeated rows are reported each.
    """
    spark = docs.sparkSession
    shape = "doc_id long, item_id long, coverage double, question_overlap double, answer_overlap double, word_position long"
    found = []
    for index in _indexes(items):
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = list(_matches(shared.value, batch.column("text"), coverage, overlap))
                ids = batch.column("doc_id").take(pa.array([m[0] for m in matches], pa.int64()))
                columns = list(zip(*matches)) or [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([shared.value.ids[i] for i in columns[1]], pa.int64()),
                     *(pa.array(c, pa.float64()) for c in columns[2:5]), pa.array(columns[5], pa.int64())],
                    names=["doc_id", "item_id", "coverage", "question_overlap", "answer_overlap", "word_position"])

        found.append(docs.select("doc_id", "text").mapInArrow(run, shape))
    short = _short_items(items)
    if not short.isEmpty():
        whole = docs.select("doc_id", _short_text(F.col("text")).alias("words")).where("words is not null").join(short, "words")
        found.append(whole.select(F.col("doc_id").cast("long"), F.col("item_id").cast("long"), *[F.lit(1.0)] * 3, F.lit(0).cast("long")).toDF(
            "doc_id", "item_id", "coverage", "question_overlap", "answer_overlap", "word_position"))
    return functools.reduce(DataFrame.union, found) if found else spark.createDataFrame([], shape)


def drop_leaks(docs: DataFrame, items: DataFrame, coverage: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """``docs`` without the documents that ``find_leaks`` reports, columns unchanged."""
    for index in _indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[m[0] for m in _matches(shared.value, batch.column("text"), coverage, overlap)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    short = _short_items(items)
    if not short.isEmpty():
        words, item = _short_text(F.col("text")), free_name(docs, "item")
        clean = docs.where(words.isNotNull()).join(short.select(F.col("words").alias(item)), words == F.col(item), "left_anti")
        docs = docs.where(words.isNull()).union(clean)
    return docs


def as_questions(benchmark: DataFrame) -> DataFrame:
    """Test items kept as one text: all of it is the question, as nothing tells where an answer begins."""
    return benchmark.select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Leaked benchmark items of all documents."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      as_questions(spark.read.parquet(f"{data_dir}/benchmark.parquet")))
