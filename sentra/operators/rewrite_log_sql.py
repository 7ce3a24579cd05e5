"""Reference SQL (DuckDB dialect) for the paraphrase-log operators."""

USABLE = ("(status = 'ok' AND rewrited_sentence IS NOT NULL AND rewrited_sentence <> '' "
          "AND rewrited_sentence <> 'Error text')")

REQUESTS = f"""
SELECT DISTINCT ON (request_id) request_id, lower(sentence_key) AS sentence_key, attempt,
  requested_at, logged_at, status, rewrited_sentence, model, latency_ms, {USABLE} AS usable
FROM rewrite_attempts
"""

FILL_EMPTY_TEXT_SQL = """
SELECT DISTINCT request_id,
       CASE WHEN rewrited_sentence = '' THEN 'mock value' ELSE rewrited_sentence END AS text
FROM rewrite_attempts
"""

SPLIT_REWRITE_STATUS_SQL = f"""
SELECT request_id, sentence_key, attempt, CASE WHEN usable THEN 'ok' ELSE 'failed' END AS outcome
FROM ({REQUESTS})
"""

ASSEMBLE_EVAL_SET_SQL = f"""
WITH best AS (
  SELECT sentence_key, arg_min((rewrited_sentence, attempt, model), (attempt, requested_at, request_id)) AS b
  FROM ({REQUESTS}) WHERE usable AND attempt BETWEEN 1 AND 3 GROUP BY sentence_key),
s AS (SELECT DISTINCT sentence, md5(sentence) AS sentence_key FROM corpus_vectors)
SELECT best.sentence_key, s.sentence, b[1] AS rewrited_sentence, b[2] AS attempt, b[3] AS model
FROM best JOIN s USING (sentence_key)
"""

REWRITE_REJECTS_SQL = f"""
SELECT sentence_key, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
  arg_max(status, (attempt, requested_at, request_id)) AS last_status
FROM ({REQUESTS}) WHERE attempt BETWEEN 1 AND 3
GROUP BY sentence_key HAVING NOT bool_or(usable)
"""

REWRITE_MODEL_SUMMARY_SQL = f"""
WITH r AS ({REQUESTS}),
ranked AS (SELECT model, latency_ms, cume_dist() OVER (PARTITION BY model ORDER BY latency_ms) AS cd
           FROM r WHERE latency_ms IS NOT NULL)
SELECT model, count(*) AS requests, avg(CAST(usable AS DOUBLE)) AS ok_rate,
  (SELECT min(latency_ms) FROM ranked x WHERE x.model = r.model AND x.cd >= 0.5) AS p50_ms,
  (SELECT min(latency_ms) FROM ranked x WHERE x.model = r.model AND x.cd >= 0.95) AS p95_ms,
  count(*) FILTER (WHERE logged_at > requested_at + INTERVAL 1 HOUR) AS late
FROM r GROUP BY model
"""
