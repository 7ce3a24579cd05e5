"""Secrets in documents, by known forms and by how badly a tokenizer packs them.

Passwords in assignments, access keys and long hexadecimal strings are found by
their form. Other random strings show in a byte-pair vocabulary: text packs
into long tokens, random characters into short ones. So a long string with few
characters per token counts as a secret, unless it is a digest, a UUID or a number.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Base forms in the order in which spans at one place are listed.
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

#: Strings worth a look for the token test, and those that are digests, UUIDs or numbers.
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_KNOWN = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"  # digests
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    r"|[0-9_/=+-]+")  # numbers
#: What joins the words of a name; it counts as a space, as in the text that the vocabulary packs well.
_JOINTS = re.compile(r"[_/=+-]+")
#: Characters per token at or below which a string is random. English has four
#: to five, base64 of random bytes about one and a half.
CHARACTERS_PER_TOKEN = 2.0

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def _encoding(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def secret_spans(text: str, ranks_file: str) -> list[tuple[int, int, int]]:
    """Start, kind (a place in ``KINDS``) and end of every secret, in order."""
    found = []
    folded = text.lower()
    if any(word in folded for word in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    base, place, reach = sorted(found), 0, 0
    for m in _LONG.finditer(text):
        while place < len(base) and base[place][0] < m.end():  # long strings and spans both come in order
            reach, place = max(reach, base[place][2]), place + 1
        if reach > m.start() or _KNOWN.fullmatch(m[0]):
            continue
        parts = _JOINTS.sub(" ", m[0]).strip()
        if len(parts) - parts.count(" ") <= CHARACTERS_PER_TOKEN * len(_encoding(ranks_file).encode_ordinary(parts)):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Counts and places of secrets in every document.

    ``docs`` needs ``doc_id`` and ``text``; ``ranks_file`` is a tiktoken
    vocabulary present on every machine. Spans read ``kind:start:end`` in code
    points, end exclusive. ``base_sha256`` covers the spans found by form.
    Null and empty texts have no spans. Repeated rows are reported each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                spans = secret_spans(text.as_py() or "", ranks_file)
                base = [span for span in spans if span[1] < 3]
                rows.append([*(sum(kind == k for _, kind, _ in spans) for k in range(4)),
                             hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)])
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]),
                 *(pa.array(c, pa.string()) for c in columns[4:])],
                names=["doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in all documents; the vocabulary is the byte-level one in ``TOKENIZER_DIR``."""
    return find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
