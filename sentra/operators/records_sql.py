"""Reference SQL (DuckDB dialect) for the multiple-choice record operators."""

OPTIONS_TEXT = ("options.A || ', ' || options.B || ', ' || options.C || ', ' || options.D"
                " || ' or ' || options.E")

RENDER_OPTIONS_SQL = f"""
SELECT file_path, file_modification_time, line_no, {OPTIONS_TEXT} AS options_sentence
FROM qa_records
"""

RENDER_QA_SENTENCE_SQL = f"""
SELECT file_path, file_modification_time, line_no,
  'The questions is: ' || question || ', Given the options: ' || {OPTIONS_TEXT}
  || ', The answer is: ' || answer AS sentence
FROM qa_records
"""

DEDUP_QA_RECORDS_SQL = """
SELECT file_path, file_modification_time, question, options, answer, answer_idx, meta_info,
       count(*) AS copies
FROM qa_records
GROUP BY file_path, file_modification_time, question, options, answer, answer_idx, meta_info
"""

VALIDATE_QA_RECORDS_SQL = """
SELECT file_path, file_modification_time, line_no, reason IS NULL AS accepted, reason
FROM (SELECT *, CASE WHEN question IS NULL THEN 'question' WHEN options IS NULL THEN 'options'
  WHEN options.A IS NULL THEN 'options.A' WHEN options.B IS NULL THEN 'options.B'
  WHEN options.C IS NULL THEN 'options.C' WHEN options.D IS NULL THEN 'options.D'
  WHEN options.E IS NULL THEN 'options.E' WHEN answer IS NULL THEN 'answer' END AS reason
  FROM qa_records)
"""
