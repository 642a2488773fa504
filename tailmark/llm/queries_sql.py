"""DuckDB SQL reference implementations of corpus jobs, written for readability rather than scale."""

from tailmark.llm.text_counts import NON_WHITESPACE_PATTERN, SYMBOL_PATTERN
from tailmark.llm.words import WORD_PATTERN

_LOWERCASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = f"regexp_extract_all({_LOWERCASE_SQL}, '{WORD_PATTERN}') AS words"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} FROM documents),
items AS (FROM (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} FROM benchmark) WHERE len(words) > 0),
windows AS (
  SELECT item, least(len(words), 10) AS size,
         unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
  FROM items),
passages AS (
  SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
         unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
  FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts)),
hits AS (SELECT doc_id, item, unnest(range(start, start + size)) AS place FROM passages JOIN windows USING (passage))
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

LEXICAL_SEARCH = f"""
WITH texts AS (FROM (SELECT doc_id, {_WORDS_SQL} FROM documents) WHERE len(words) > 0),
corpus AS (SELECT count(*) AS n_docs, sum(len(words))::BIGINT AS n_terms FROM texts),
postings AS (
  SELECT doc_id, m, term, count(*) AS tf
  FROM (SELECT doc_id, 25 + 75 * len(words) * (SELECT n_docs FROM corpus) // (SELECT n_terms FROM corpus) AS m,
               unnest(words) AS term
        FROM texts)
  GROUP BY ALL),
weights AS (
  SELECT term, floor(1000 * ln((2 * (SELECT n_docs FROM corpus) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM postings GROUP BY term),
asked AS (SELECT item_id, unnest(words) AS term FROM (SELECT DISTINCT item_id, text, {_WORDS_SQL} FROM benchmark)),
scores AS (
  SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
  FROM asked JOIN weights USING (term) JOIN postings USING (term) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""

# The columns of the quality rules that do not depend on compression.
TEXT_COUNTS = f"""
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{NON_WHITESPACE_PATTERN}') AS words,
         [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{NON_WHITESPACE_PATTERN}')] AS lines
  FROM documents),
repeated AS (
  FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
               unnest(words[:-3]) AS a, unnest(words[2:-2]) AS b, unnest(words[3:]) AS c
        FROM texts WHERE len(words) > 2)
  QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1),
covered AS (
  SELECT doc_id, count(DISTINCT place) AS n FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeated)
  GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '{SYMBOL_PATTERN}')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""
