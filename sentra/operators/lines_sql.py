"""Reference SQL (DuckDB dialect) for the line operators, used to test them.

Each constant states a query's result over tables registered under their names.
"""

UTC_TEXT = "CAST(timezone('UTC', {ts}) AS VARCHAR)"

CURRENT_BOOK_LINES_SQL = """
SELECT DISTINCT l.file_path, l.file_name, l.file_modification_time, l.line_no, l.value
FROM book_lines l
JOIN (SELECT file_path, max(file_modification_time) AS t FROM book_lines GROUP BY file_path) v
  ON l.file_path = v.file_path AND l.file_modification_time = v.t
"""

DROP_EMPTY_LINES_SQL = """
SELECT file_path, file_name, file_size, file_modification_time, line_no, value
FROM book_lines WHERE value IS NOT NULL AND value <> ''
"""

RENDER_PROVENANCE_SQL = f"""
SELECT DISTINCT file_path, file_modification_time, line_no,
  'Raw file name is: ' || file_name || ', Were read at: ' || {UTC_TEXT.format(ts='file_modification_time')} AS metadata
FROM book_lines
"""

BOOK_FILE_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_BOOK_LINES_SQL}),
d AS (
  SELECT file_name, count(DISTINCT file_path) AS paths,
         count(DISTINCT (file_path, file_modification_time)) AS versions, count(*) AS rows
  FROM book_lines GROUP BY file_name),
c AS (
  SELECT file_name, count(*) AS current_lines, count(*) FILTER (WHERE value <> '') AS nonempty_lines
  FROM cur GROUP BY file_name)
SELECT d.file_name, d.paths, d.versions, d.rows,
       coalesce(c.current_lines, 0) AS current_lines, coalesce(c.nonempty_lines, 0) AS nonempty_lines,
       d.file_name IN (SELECT file_name FROM book_catalog) AS in_catalog
FROM d LEFT JOIN c USING (file_name)
"""

DISTINCT_LINES_BY_FILE_SQL = """
SELECT file_name, CAST(count(DISTINCT CASE WHEN value <> '' THEN value END) AS DOUBLE) AS distinct_lines
FROM book_lines GROUP BY file_name
"""

UPSERT_TEXTBOOK_CORPUS_SQL = f"""
SELECT file_path, line_no, file_modification_time, value AS sentence,
  'Raw file name is: ' || file_name || ', Were read at: ' || {UTC_TEXT.format(ts='file_modification_time')} AS metadata
FROM ({CURRENT_BOOK_LINES_SQL}) WHERE value <> ''
"""

FILE_VERSION_CHANGES_SQL = """
WITH versions AS (
    SELECT file_path, any_value(file_name) AS file_name, file_modification_time AS new_time,
           lag(file_modification_time) OVER (PARTITION BY file_path ORDER BY file_modification_time) AS old_time,
           coalesce(list(DISTINCT value) FILTER (value <> ''), []) AS texts
    FROM book_lines GROUP BY file_path, file_modification_time
)
SELECT n.file_path, n.file_name, n.old_time, n.new_time,
       len(list_intersect(n.texts, o.texts)) AS kept,
       len(n.texts) - len(list_intersect(n.texts, o.texts)) AS added,
       len(o.texts) - len(list_intersect(n.texts, o.texts)) AS removed
FROM versions n JOIN versions o ON o.file_path = n.file_path AND o.new_time = n.old_time
"""

SPLIT_LONG_LINES_SQL = f"""
WITH RECURSIVE cut AS (
  SELECT file_path, file_name, line_no, 0 AS passage_no, CAST(NULL AS VARCHAR) AS passage, value AS rest
  FROM ({CURRENT_BOOK_LINES_SQL}) WHERE value <> ''
  UNION ALL
  SELECT file_path, file_name, line_no, passage_no + 1, rest[:n], rest[n + 1:]
  FROM (SELECT *, CASE WHEN length(rest) <= 510 THEN 510
                       ELSE coalesce(nullif(length(regexp_extract(rest[:510], '(?s)^.*[ \\t]')), 0), 510) END AS n
        FROM cut WHERE rest <> ''))
SELECT file_path, file_name, line_no, passage_no, passage FROM cut WHERE passage_no > 0
"""
