"""Paraphrasing through a hosted language model, with bounded retries.

A client is a picklable object with ``rewrite(sentences, prompts, attempt)``
returning one paraphrase or ``None`` (failure) per sentence. Calls run inside
``mapInPandas`` tasks, so the number of partitions bounds the concurrency
against the service. A call that raises or answers with the wrong number of
texts is repeated sentence by sentence, so that one bad sentence fails alone; the
exception's text is kept in ``error``. Spark may rerun a task, so calls are at-least-once:
jobs persist results before reusing them.
"""

from __future__ import annotations

from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentra.functions.templates import PROMPT_MARKER, PROMPT_TEMPLATE
from sentra.operators.rewrite_log import ERROR_TEXT, MAX_ATTEMPTS


class RewriteClient(Protocol):
    def rewrite(self, sentences: list[str], prompts: list[str], attempt: int) -> list:
        ...


# Sentences of one request to the service.
CALL_SENTENCES = 16
_OUT = "sentence string, rewrited_sentence string, attempts int, ok boolean, error string"


def _usable(text) -> bool:
    return isinstance(text, str) and text != "" and text != ERROR_TEXT


def _call(client, sentences, prompts, attempt):
    """An answer and an error (or None) for every sentence."""
    try:
        got = list(client.rewrite(sentences, prompts, attempt))
        if len(got) == len(sentences):
            return got, [None if _usable(t) else "no usable answer" for t in got]
        error = f"{len(got)} answers for {len(sentences)} sentences"
    except Exception as exc:  # a failed call fails its rows, it does not fail the task
        error = f"{type(exc).__name__}: {exc}"
    if len(sentences) == 1:
        return [None], [error]
    alone = [_call(client, [s], [p], attempt) for s, p in zip(sentences, prompts)]
    return [got[0] for got, _ in alone], [errors[0] for _, errors in alone]


def _with_retries(client, max_attempts: int, template: str, marker: str):
    def run(batches):
        for pdf in batches:
            sentences = pdf["sentence"].tolist()
            if not sentences:
                continue
            n = len(sentences)
            text, attempts, errors = [None] * n, [0] * n, [None] * n
            pending = list(range(n))
            for attempt in range(1, max_attempts + 1):
                if not pending:
                    break
                got, errs = [], []
                for start in range(0, len(pending), CALL_SENTENCES):
                    part = [sentences[i] for i in pending[start:start + CALL_SENTENCES]]
                    answers = _call(client, part, [template.replace(marker, s) for s in part], attempt)
                    got += answers[0]
                    errs += answers[1]
                still = []
                for i, t, e in zip(pending, got, errs):
                    attempts[i] = attempt
                    if e is None:
                        text[i], errors[i] = t, None
                    else:
                        errors[i] = e
                        still.append(i)
                pending = still
            yield pd.DataFrame({"sentence": sentences, "rewrited_sentence": text,
                                "attempts": attempts, "ok": [e is None for e in errors],
                                "error": errors})
    return run


def rewrite_with_retries(sentences: DataFrame, client, max_attempts: int = MAX_ATTEMPTS,
                         template: str = PROMPT_TEMPLATE, marker: str = PROMPT_MARKER,
                         tasks: int | None = None) -> DataFrame:
    """One row per input sentence: its paraphrase (null when every attempt failed),
    ``attempts`` (the successful attempt, or the attempts spent), ``ok`` and ``error``.

    Only failed sentences are resubmitted, up to ``max_attempts`` calls in all.
    ``tasks`` is the number of tasks that call the service at a time.
    """
    if tasks:
        sentences = sentences.repartition(tasks, "sentence")
    return sentences.select("sentence").mapInPandas(
        _with_retries(client, max_attempts, template, marker), _OUT)


def rewrite_text(sentences: DataFrame, client, template: str = PROMPT_TEMPLATE,
                 marker: str = PROMPT_MARKER) -> DataFrame:
    """A single attempt per sentence; failures are recorded, not raised."""
    return rewrite_with_retries(sentences, client, 1, template, marker)


def split_outcomes(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(successes, rejects) of a rewrite result."""
    return results.filter(F.col("ok")), results.filter(~F.col("ok"))
