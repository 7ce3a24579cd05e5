"""Text templates rendered with built-in Column expressions.

Everything here stays inside Spark's generated code: ``concat`` propagates nulls,
which is exactly the rule the corpus jobs need (a record with a missing part
renders to null and is then dropped).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Template of the sentence embedded for a multiple-choice record.
QA_SENTENCE_TEMPLATE = (
    "The questions is: {question}, Given the options: {options}, The answer is: {answer}"
)
# Option letters of a multiple-choice record, in rendering order.
OPTION_KEYS = ("A", "B", "C", "D", "E")
# Provenance text stored with every corpus row.
PROVENANCE_PREFIX = "Raw file name is: "
PROVENANCE_MIDDLE = ", Were read at: "
# Instruction sent to the paraphrasing model; the marker is replaced literally.
PROMPT_MARKER = "<original_sentence>"
PROMPT_TEMPLATE = (
    'Rewrite the following sentence, without change the overall meaning and semantic: '
    '"""<original_sentence>""". Print just the text rewrited.'
)

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def fill_template(template: str, **parts: Column) -> Column:
    """Fill ``{name}`` placeholders of ``template`` with columns; null if any part is null."""
    pieces: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos:m.start()]))
        pieces.append(parts[m.group(1)])
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces)


def render_options(options: Column, keys=OPTION_KEYS) -> Column:
    """'A, B, C, D or E' from an options struct; null when the struct or any option is null."""
    fields = [options.getField(k) for k in keys]
    if len(fields) == 1:
        return fields[0]
    pieces: list[Column] = []
    for i, field in enumerate(fields):
        if i == len(fields) - 1:
            pieces.append(F.lit(" or "))
        elif i > 0:
            pieces.append(F.lit(", "))
        pieces.append(field)
    return F.concat(*pieces)


def render_qa_sentence(question: Column, options_sentence: Column, answer: Column,
                       template: str = QA_SENTENCE_TEMPLATE) -> Column:
    """The sentence embedded for a record; parts verbatim, null if any part is null."""
    return fill_template(template, question=question, options=options_sentence, answer=answer)


def utc_timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fraction]`` of a timestamp in UTC, trailing zeros dropped.

    The wall-clock value is rebuilt from epoch microseconds, so the text does not
    depend on the session time zone.
    """
    secs = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(18,6)")
    ntz = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), secs)
    return ntz.cast("string")


def render_provenance(file_name: Column, modification_time: Column) -> Column:
    """'Raw file name is: NAME, Were read at: TIME' with TIME in UTC."""
    return F.concat(F.lit(PROVENANCE_PREFIX), file_name, F.lit(PROVENANCE_MIDDLE),
                    utc_timestamp_text(modification_time))


def file_name_from_metadata(metadata: Column) -> Column:
    """The file name inside a provenance text; null when the text lacks either marker.

    It is the text after the first 'Raw file name is: ' and before the first
    following ', Were read at: '.
    """
    start = F.instr(metadata, PROVENANCE_PREFIX)
    after = F.when(start > 0, metadata.substr(start + len(PROVENANCE_PREFIX), F.lit(1 << 30)))
    return F.when(F.instr(after, PROVENANCE_MIDDLE) > 0,
                  F.substring_index(after, PROVENANCE_MIDDLE, 1))


def render_prompt(sentence: Column, template: str = PROMPT_TEMPLATE,
                  marker: str = PROMPT_MARKER) -> Column:
    """Put ``sentence`` in place of every marker of ``template``, literally (no regex)."""
    return F.replace(F.lit(template), F.lit(marker), sentence)
