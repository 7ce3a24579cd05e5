"""Reference SQL (DuckDB dialect) for parsing saved vectors and pairwise measures.

Measures are left folds in index order, the same arithmetic as the library.
"""

NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
WRAPPED = r"^\(\s*\[\s*(\[[^\[\]]*\])\s*\]\s*,\s*(-?[0-9]+)\s*\)$"
FLAT = r"^\[[^\[\]]*\]$"


def trimmed(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def list_text(col: str) -> str:
    t = trimmed(col)
    return (f"(CASE WHEN regexp_matches({t}, '{FLAT}') THEN {t} "
            f"WHEN regexp_matches({t}, '{WRAPPED}') THEN regexp_extract({t}, '{WRAPPED}', 1) END)")


def vector(col: str) -> str:
    lst = list_text(col)
    parts = f"string_split({lst}[2:-2], ',')"
    valid = (f"list_bool_and(list_transform({parts}, "
             f"lambda x: regexp_matches({trimmed('x')}, '^{NUMBER}$')))")
    return (f"(CASE WHEN {lst} IS NOT NULL AND {valid} THEN "
            f"list_transform({parts}, lambda x: CAST({trimmed('x')} AS DOUBLE)) END)")


def wrapped_count(col: str) -> str:
    t = trimmed(col)
    return (f"(CASE WHEN regexp_matches({t}, '{WRAPPED}') AND {vector(col)} IS NOT NULL "
            f"THEN CAST(regexp_extract({t}, '{WRAPPED}', 2) AS INTEGER) END)")


def fold(expr: str) -> str:
    return f"list_reduce({expr}, lambda acc, y: acc + y)"


def inner(a: str, b: str) -> str:
    return fold(f"list_transform({a}, lambda x, i: x * {b}[i])")


def cosine(a: str, b: str) -> str:
    sa = fold(f"list_transform({a}, lambda x: x * x)")
    sb = fold(f"list_transform({b}, lambda x: x * x)")
    return (f"(CASE WHEN {sa} = 0 OR {sb} = 0 THEN 0.0 ELSE "
            f"{inner(a, b)} / (sqrt({sa}) * sqrt({sb})) END)")


def euclidean(a: str, b: str) -> str:
    return f"sqrt({fold(f'list_transform({a}, lambda x, i: (x - {b}[i]) * (x - {b}[i]))')})"


def manhattan(a: str, b: str) -> str:
    return fold(f"list_transform({a}, lambda x, i: abs(x - {b}[i]))")


PARSE_VECTOR_TEXT_SQL = f"""
SELECT row_index, sentence, {vector('embedding_sentence')} AS embedding,
       {vector('rewrited_sentence_embedding')} AS rewrited_embedding,
       {wrapped_count('rewrited_sentence_embedding')} AS rewrited_tokens
FROM eval_pairs
"""

PAIR_MEASURES_SQL = f"""
WITH v AS (SELECT row_index, sentence, {vector('embedding_sentence')} AS a,
                  {vector('rewrited_sentence_embedding')} AS b FROM eval_pairs)
SELECT row_index, sentence, {cosine('a', 'b')} AS cosine, {inner('a', 'b')} AS inner_product,
       {euclidean('a', 'b')} AS euclidean, {manhattan('a', 'b')} AS manhattan
FROM v WHERE a IS NOT NULL AND b IS NOT NULL AND len(a) = len(b)
"""

TRUTH = "(CASE WHEN ends_with(sentence, chr(13)) THEN sentence[1:-2] ELSE sentence END)"

VALIDATE_EVAL_SET_SQL = f"""
SELECT row_index, sentence, {vector('embedding_sentence')} IS NOT NULL AS original_ok,
  {vector('rewrited_sentence_embedding')} IS NOT NULL AS probe_ok,
  (SELECT count(*) FROM corpus_vectors c WHERE c.sentence = {TRUTH.replace('sentence', 'e.sentence')}) AS truth_rows,
  count(*) OVER (PARTITION BY row_index) AS index_repeats
FROM eval_pairs e
"""

EVAL_SET_CSV_ROUNDTRIP_SQL = f"""
SELECT row_index, sentence, rewrited_sentence, {vector('embedding_sentence')} AS embedding_sentence,
       {vector('rewrited_sentence_embedding')} AS rewrited_sentence_embedding
FROM eval_pairs
"""
