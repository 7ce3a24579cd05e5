"""Reference SQL (DuckDB dialect) for the corpus operators."""

FILE_NAME = ("CASE WHEN strpos(metadata, 'Raw file name is: ') > 0 "
             "AND strpos(substr(metadata, strpos(metadata, 'Raw file name is: ') + 18), ', Were read at: ') > 0 "
             "THEN split_part(substr(metadata, strpos(metadata, 'Raw file name is: ') + 18), ', Were read at: ', 1) END")

FILTER_TOKEN_BAND_SQL = """
SELECT sentence, embedding_sentence, token_sentence, metadata
FROM corpus_vectors WHERE token_sentence > 200 AND token_sentence < 512
"""

ENGLISH_FILES = """
SELECT file_name FROM book_catalog
WHERE lower(trim(language)) IN ('en', 'english') OR starts_with(lower(trim(language)), 'en-')
"""

FILTER_SOURCES_BY_CATALOG_SQL = f"""
SELECT sentence, embedding_sentence, token_sentence, metadata FROM corpus_vectors
WHERE {FILE_NAME} IN ({ENGLISH_FILES})
"""

CORPUS_COUNTS_BY_FILE_SQL = f"""
SELECT {FILE_NAME} AS file_name, count(*) AS rows, count(DISTINCT sentence) AS sentences,
  count(*) FILTER (WHERE token_sentence > 200 AND token_sentence < 512) AS in_band,
  count(*) FILTER (WHERE token_sentence = 512) AS at_limit
FROM corpus_vectors GROUP BY 1
"""

REPEATED_SENTENCES_SQL = f"""
SELECT sentence, count(*) AS rows, count(DISTINCT {FILE_NAME}) AS files,
       count(DISTINCT embedding_sentence) AS vectors
FROM corpus_vectors GROUP BY sentence HAVING count(*) >= 2
"""

RENDER_PROMPT_SQL = (
    "SELECT sentence, replace('Rewrite the following sentence, without change the overall "
    "meaning and semantic: \"\"\"<original_sentence>\"\"\". Print just the text rewrited.', "
    "'<original_sentence>', sentence) AS prompt FROM (SELECT DISTINCT sentence FROM corpus_vectors)"
)

VALIDATE_CORPUS_VECTORS_SQL = """
SELECT sentence, metadata, CAST(len(embedding_sentence) AS INTEGER) AS width, reason FROM (
  SELECT *, CASE WHEN len(embedding_sentence) <> 64 THEN 'width'
    WHEN list_bool_or(list_transform(embedding_sentence, lambda x: x IS NULL OR isnan(x))) THEN 'element'
    WHEN token_sentence < 2 OR token_sentence > 512 THEN 'tokens' END AS reason
  FROM corpus_vectors) WHERE reason IS NOT NULL
"""

SIMILAR_CORPUS_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT sentence, embedding_sentence AS e FROM corpus_vectors
           WHERE len(embedding_sentence) = 64),
p AS (SELECT a.sentence AS left_sentence, b.sentence AS right_sentence,
        list_reduce(list_transform(a.e, lambda x, i: x * b.e[i]), lambda acc, y: acc + y) AS ip,
        list_reduce(list_transform(a.e, lambda x: x * x), lambda acc, y: acc + y) AS sa,
        list_reduce(list_transform(b.e, lambda x: x * x), lambda acc, y: acc + y) AS sb
      FROM s a JOIN s b ON a.sentence <> b.sentence)
SELECT left_sentence, right_sentence,
       CASE WHEN sa = 0 OR sb = 0 THEN 0.0 ELSE ip / (sqrt(sa) * sqrt(sb)) END AS cosine
FROM p WHERE (CASE WHEN sa = 0 OR sb = 0 THEN 0.0 ELSE ip / (sqrt(sa) * sqrt(sb)) END) >= 0.97
"""

CORPUS_ROWS_SQL = """
SELECT sentence, embedding_sentence, token_sentence, metadata FROM corpus_vectors
"""
