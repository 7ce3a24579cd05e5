"""Reference SQL (DuckDB) for keyword search, used by the tests."""

from sentra.operators.lines_sql import CURRENT_BOOK_LINES_SQL

WORDS = r"list_transform(regexp_extract_all({}, '[\p{{L}}\p{{M}}\p{{Nd}}]+'), lambda w: lower(w))"

QUESTION_EVIDENCE_SEARCH_SQL = f"""
WITH passages AS (
  SELECT value AS passage, {WORDS.format('value')} AS words
  FROM (SELECT DISTINCT value FROM ({CURRENT_BOOK_LINES_SQL})) WHERE len({WORDS.format('value')}) > 0),
totals AS (SELECT count(*) AS n_all, avg(len(words)) AS mean FROM passages),
counts AS (
  SELECT passage, len(words) AS length, word, count(*) AS f
  FROM (SELECT passage, words, unnest(words) AS word FROM passages) GROUP BY ALL),
rarity AS (
  SELECT word, ln(1 + (n_all - count(*) + 0.5) / (count(*) + 0.5)) AS rarity
  FROM counts, totals GROUP BY word, n_all),
asked AS (
  SELECT DISTINCT question, unnest({WORDS.format('question')}) AS word
  FROM (SELECT DISTINCT question FROM qa_records WHERE question IS NOT NULL)),
scored AS (
  SELECT question, passage, sum(rarity * 2.2 * f / (f + 0.3 + 0.9 * length / mean)) AS score
  FROM asked JOIN counts USING (word) JOIN rarity USING (word), totals GROUP BY question, passage),
ranked AS (
  SELECT question, passage, score, 1 + count(*) OVER (
    PARTITION BY question ORDER BY -ln(score) * 1e9 RANGE BETWEEN UNBOUNDED PRECEDING AND 1.0 PRECEDING) AS rank
  FROM scored)
SELECT question, rank, passage, score FROM ranked WHERE rank <= 10
"""
