"""Licences of files, from notices in their text or from a directory above them.

Lines, windows of lines and whole texts are compared with licence templates by the
cosine of their TF-IDF vectors. A file without a notice of its own takes the licence of
the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentra.llm.license_texts import LICENSE_TEXTS
from sentra.llm.store import saved
from sentra.llm.words import NOT_ALPHANUMERIC, word_hashes

#: A notice may be wrapped: windows have so many lines, and hold the line that caught the eye among the first three.
WINDOW_LINES = (1, 2, 3, 5, 8, 12, 18, 26, 36)
#: A window as near as this to a template ends the search in a file.
SURE = 0.98
#: Names of files that speak for their directory.
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|copyright|notice)([._-][^/]*)?$"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


class Templates:
    """TF-IDF vectors of the templates over the words that they use."""

    def __init__(self, notices: list[tuple[str, str]], documents: int, frequency: dict[int, int]):
        self.names = [name for name, _ in notices]
        words, splits = _words(pa.array([text for _, text in notices]))
        #: No window of more words than this comes near a template.
        self.longest = 2 * int(np.diff(splits).max())
        self.terms = np.unique(words)
        known = np.array([frequency.get(t, 0) for t in self.terms.view(np.int64).tolist()])
        self.idf = np.log((documents + 1) / (known + 1)) + 1
        #: Words of no template weigh as much as words that one document has.
        self.rest = np.log((documents + 1) / 2) + 1
        rows = []
        for begin, end in zip(splits[:-1], splits[1:]):
            counts = np.bincount(np.searchsorted(self.terms, words[begin:end]), minlength=len(self.terms))
            rows.append(counts * self.idf)
        self.vectors = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]

    def anchors(self, least: float) -> np.ndarray:
        """Terms of which a text needs one: all others together cannot reach ``least``."""
        needed = np.zeros(len(self.terms), dtype=bool)
        for vector in self.vectors:
            order = np.argsort(vector)
            order = order[vector[order] > 0]
            needed[order[np.sqrt(np.cumsum(vector[order] ** 2)) >= least]] = True
        return self.terms[needed]

    def best(self, words: np.ndarray) -> tuple[float, str]:
        """The nearest template of a text and its cosine."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        inside = self.terms[at] == words
        vector = np.bincount(at[inside], minlength=len(self.terms)) * self.idf
        _, others = np.unique(words[~inside], return_counts=True)
        norm = np.sqrt((vector ** 2).sum() + ((others * self.rest) ** 2).sum())
        cosines = self.vectors @ vector / max(norm, 1e-12)
        return float(cosines.max()), self.names[int(cosines.argmax())]


def _frequencies(files: DataFrame, notices: list[tuple[str, str]]) -> tuple[int, dict[int, int]]:
    """The number of files, and in how many each template word occurs."""
    terms = np.unique(_words(pa.array([text for _, text in notices]))[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(len(terms), dtype=np.int64), 0
        for batch in batches:
            words, splits = _words(batch.column("text"))
            at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
            hit = np.flatnonzero(terms[at] == words)
            row = np.searchsorted(splits, hit, side="right") - 1
            counts += np.bincount(np.unique(row * len(terms) + at[hit]) % len(terms), minlength=len(terms))
            rows += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([0, *terms.view(np.int64)]), pa.array([rows, *counts])], names=["term", "files"])

    found = files.select("text").mapInArrow(run, "term long, files long").groupBy("term").agg(F.sum("files").alias("files")).collect()
    counts = {r.term: r.files for r in found}
    return counts.pop(0, 0), counts


def _own_licenses(files: DataFrame, templates: Templates, least: float) -> DataFrame:
    anchors = templates.anchors(least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = pc.split_pattern(pc.fill_null(batch.column("text"), ""), "\n")
            texts, of = lines.flatten(), np.repeat(np.arange(len(lines)), np.diff(lines.offsets.to_numpy()))
            words, splits = _words(texts)
            at = np.minimum(np.searchsorted(anchors, words), len(anchors) - 1)
            notices = np.unique(np.searchsorted(splits, np.flatnonzero(anchors[at] == words), side="right") - 1)
            best: dict[int, tuple[float, str]] = {}
            first = np.searchsorted(of, np.arange(len(lines) + 1))
            tried = set()
            for line in notices.tolist():
                row = int(of[line])
                for size in WINDOW_LINES:
                    for start in range(max(int(first[row]), line - min(2, size - 1)), line + 1):
                        window = int(splits[start]), int(splits[min(start + size, int(first[row + 1]))])
                        if best.get(row, (0.0, ""))[0] < SURE and window not in tried and window[1] - window[0] <= templates.longest:
                            tried.add(window)
                            best[row] = max(best.get(row, (0.0, "")), templates.best(words[slice(*window)]))
            for row in best:  # a licence file may spread its text over several lines
                best[row] = max(best[row], templates.best(words[splits[first[row]]:splits[first[row + 1]]]))
            found = [best.get(row, (0.0, "")) for row in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("path"), pa.array([n if c >= least else None for c, n in found], pa.string()),
                 pa.array([c if c >= least else None for c, _ in found], pa.float64())], names=["doc_id", "path", "license", "cosine"])

    return files.select("doc_id", "path", "text").mapInArrow(run, "doc_id long, path string, license string, cosine double")


def _directory(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def scan_licenses(files: DataFrame, notices: list[tuple[str, str]] = LICENSE_TEXTS, least: float = 0.8) -> DataFrame:
    """The licence of every file.

    ``files`` needs ``doc_id``, ``path`` and ``text``. Returns doc_id, path,
    ``license`` (null if none is known), ``cosine`` of the file's own notice, and
    ``inherited_from``, the directory whose licence file it takes the licence
    from. Of several notices the nearest to a template counts, of several licence files
    in a directory the first by name. Null texts have no notice, files
    without a path inherit nothing, and repeated rows are reported each.
    """
    own = saved(_own_licenses(files, Templates(notices, *_frequencies(files, notices)), least), "own-licenses")
    directories = own.select(_directory(F.col("path")).alias("directory")).where("directory is not null").distinct()
    granted = own.where(F.col("path").rlike(LICENSE_FILE) & F.col("license").isNotNull()).groupBy(
        _directory(F.col("path")).alias("above")).agg(F.min(F.struct("path", "license")).alias("grant"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = directories.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(granted, "above").groupBy(
        "directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "grant.license")).alias("nearest"))
    placed = own.withColumn("directory", _directory(F.col("path"))).join(nearest, "directory", "left")
    inherits = F.col("license").isNull()
    return placed.select("doc_id", "path", F.coalesce("license", "nearest.license").alias("license"), "cosine",
                         F.when(inherits, F.col("nearest.above")).alias("inherited_from"))
