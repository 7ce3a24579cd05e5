"""Reference SQL (DuckDB dialect) for exact retrieval: every probe against every row.

Ranks use ``rank()`` over nearness, which is 1 + rows strictly nearer, ties sharing.
"""

from sentra.operators.evalset_sql import TRUTH, cosine, euclidean, inner, manhattan, vector

PROBE = "row_index, sentence, rewrited_sentence"

RANKED = f"""
WITH p AS (
  SELECT row_index, sentence, rewrited_sentence, {TRUTH} AS truth, v FROM (
    SELECT *, {vector('rewrited_sentence_embedding')} AS v FROM (SELECT DISTINCT * FROM eval_pairs))
  WHERE v IS NOT NULL),
pairs AS (
  SELECT p.row_index, p.sentence, p.rewrited_sentence, c.sentence AS corpus_sentence,
         c.metadata AS corpus_metadata, c.sentence = p.truth AS relevant,
         {cosine('p.v', 'c.embedding_sentence')} AS cosine,
         {inner('p.v', 'c.embedding_sentence')} AS inner_product,
         {euclidean('p.v', 'c.embedding_sentence')} AS euclidean,
         {manhattan('p.v', 'c.embedding_sentence')} AS manhattan
  FROM p JOIN corpus_vectors c ON len(c.embedding_sentence) = len(p.v)),
long AS (
  SELECT {PROBE}, corpus_sentence, corpus_metadata, relevant, 'cosine' AS metric, cosine AS score, cosine AS g FROM pairs
  UNION ALL SELECT {PROBE}, corpus_sentence, corpus_metadata, relevant, 'inner_product', inner_product, inner_product FROM pairs
  UNION ALL SELECT {PROBE}, corpus_sentence, corpus_metadata, relevant, 'euclidean', euclidean, -euclidean FROM pairs
  UNION ALL SELECT {PROBE}, corpus_sentence, corpus_metadata, relevant, 'manhattan', manhattan, -manhattan FROM pairs),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY {PROBE}, metric ORDER BY g DESC) AS rank FROM long),
grid AS (
  SELECT {PROBE}, metric FROM p, (VALUES ('cosine'), ('inner_product'), ('euclidean'), ('manhattan')) m(metric)),
truth AS (
  SELECT {PROBE}, metric, min(rank) AS truth_rank, count(*) AS relevant,
         arg_min(score, rank) AS score
  FROM ranked WHERE relevant GROUP BY ALL)
"""

TOP_K_SEARCH_SQL = RANKED + f"""
SELECT {PROBE}, metric, rank, corpus_sentence, corpus_metadata, score, relevant AS is_truth
FROM ranked WHERE rank <= 10
"""

HIT_AT_K_SQL = RANKED + f"""
SELECT g.row_index, g.sentence, g.rewrited_sentence, g.metric, k.k,
       coalesce(t.truth_rank <= k.k, false) AS hit
FROM grid g CROSS JOIN (VALUES (1), (5), (10)) k(k)
LEFT JOIN truth t ON t.row_index = g.row_index AND t.sentence = g.sentence
  AND t.rewrited_sentence IS NOT DISTINCT FROM g.rewrited_sentence AND t.metric = g.metric
"""

RANK_OF_TRUTH_SQL = RANKED + """
SELECT g.row_index, g.sentence, g.rewrited_sentence, g.metric, t.truth_rank,
       coalesce(t.relevant, 0) AS relevant, t.score
FROM grid g LEFT JOIN truth t ON t.row_index = g.row_index AND t.sentence = g.sentence
  AND t.rewrited_sentence IS NOT DISTINCT FROM g.rewrited_sentence AND t.metric = g.metric
"""

EVALUATE_RETRIEVAL_SQL = RANKED + f""",
r AS (SELECT {PROBE}, count(*) AS R FROM ranked WHERE relevant AND metric = 'cosine' GROUP BY ALL),
h AS (SELECT {PROBE}, metric, k.k, count(*) FILTER (WHERE relevant AND rank <= k.k) AS h
      FROM ranked CROSS JOIN (VALUES (1), (5), (10)) k(k) GROUP BY ALL),
per AS (
  SELECT g.metric, k.k, coalesce(r.R, 0) AS R, least(k.k, coalesce(h.h, 0)) AS h
  FROM grid g CROSS JOIN (VALUES (1), (5), (10)) k(k)
  LEFT JOIN r ON r.row_index = g.row_index AND r.sentence = g.sentence
    AND r.rewrited_sentence IS NOT DISTINCT FROM g.rewrited_sentence
  LEFT JOIN h ON h.row_index = g.row_index AND h.sentence = g.sentence
    AND h.rewrited_sentence IS NOT DISTINCT FROM g.rewrited_sentence AND h.metric = g.metric AND h.k = k.k)
SELECT metric, CAST(k AS INTEGER) AS k, count(*) AS queries,
  avg(CASE WHEN R = 0 THEN 0.0 ELSE CAST(h > 0 AS DOUBLE) END) AS accuracy,
  avg(CASE WHEN R = 0 THEN 0.0 ELSE h / k END) AS precision,
  avg(CASE WHEN R = 0 THEN 0.0 ELSE h / R END) AS recall,
  avg(CASE WHEN R = 0 THEN 0.0 ELSE 2.0 * h / (k + R) END) AS f1
FROM per GROUP BY metric, k
"""

RETRIEVAL_MISSES_SQL = RANKED + f"""
SELECT t.row_index, t.sentence, t.rewrited_sentence, t.metric, t.truth_rank, t.score AS truth_score,
       top.b[1] AS top_sentence, top.b[2] AS top_metadata, top.b[3] AS top_score
FROM truth t JOIN (
  SELECT {PROBE}, metric, min((corpus_sentence, corpus_metadata, score)) AS b
  FROM ranked WHERE rank = 1 AND NOT relevant GROUP BY ALL) top
  ON top.row_index = t.row_index AND top.sentence = t.sentence
  AND top.rewrited_sentence IS NOT DISTINCT FROM t.rewrited_sentence AND top.metric = t.metric
WHERE t.truth_rank > 1
"""

BEST_MATCH_PER_PROBE_SQL = RANKED + f"""
SELECT {PROBE}, b[2] AS best_sentence, b[3] AS best_metadata, b[4] AS best_cosine,
       abs(b[4] - 1) AS gap, b[5] AS is_truth
FROM (SELECT {PROBE}, min((abs(score - 1), corpus_sentence, corpus_metadata, score, relevant)) AS b
      FROM ranked WHERE metric = 'cosine' GROUP BY ALL)
"""

MATCH_GROUND_TRUTH_SQL = f"""
WITH p AS (
  SELECT row_index, sentence, rewrited_sentence, {TRUTH} AS truth, v FROM (
    SELECT *, {vector('rewrited_sentence_embedding')} AS v FROM (SELECT DISTINCT * FROM eval_pairs))
  WHERE v IS NOT NULL)
SELECT p.row_index, p.sentence, p.rewrited_sentence, c.metadata AS corpus_metadata,
       {euclidean('p.v', 'c.embedding_sentence')} AS euclidean,
       {cosine('p.v', 'c.embedding_sentence')} AS cosine
FROM p LEFT JOIN corpus_vectors c ON c.sentence = p.truth AND len(c.embedding_sentence) = len(p.v)
"""

SCORE_PROBE_ROWS_SQL = f"""
WITH p AS (
  SELECT row_index, sentence, rewrited_sentence, v FROM (
    SELECT *, {vector('rewrited_sentence_embedding')} AS v FROM (SELECT DISTINCT * FROM eval_pairs))
  WHERE v IS NOT NULL AND row_index IN (7))
SELECT p.row_index, p.sentence, p.rewrited_sentence, c.sentence AS corpus_sentence,
       c.metadata AS corpus_metadata,
       {cosine('p.v', 'c.embedding_sentence')} AS cosine,
       {inner('p.v', 'c.embedding_sentence')} AS inner_product,
       {euclidean('p.v', 'c.embedding_sentence')} AS euclidean,
       {manhattan('p.v', 'c.embedding_sentence')} AS manhattan
FROM p JOIN corpus_vectors c ON len(c.embedding_sentence) = len(p.v)
"""
