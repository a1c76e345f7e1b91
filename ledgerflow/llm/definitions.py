"""Brute-force reference implementations of three queries in DuckDB SQL.

These are intended for small tables with unique IDs. The other queries depend on a trained model, a
vocabulary or a hash function that DuckDB lacks.
"""

import string
from collections.abc import Iterable

from ledgerflow.llm.licenses import PHRASES, TEMPLATES


def _build_values_sql(pairs: Iterable[tuple[str, str]]) -> str:
    return "VALUES " + ", ".join(
        f"($${first}$$, $${second}$$)" for first, second in pairs
    )


def _build_license_words_sql(text_expr: str) -> str:
    lowercase_expr = f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return rf"regexp_extract_all({lowercase_expr}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


# Approximates full case folding: only the sharp s is handled explicitly.
_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
    replace(lower(text), 'ß', 'ss'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F\xA0-\xBF\x{2000}-\x{206F}\x{3000}-\x{3003}]+'
)"""

BENCHMARK_DECONTAMINATION_SQL = f"""
WITH items AS (SELECT DISTINCT item_id, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark),
wanted AS (
    SELECT DISTINCT item_id, len(words) AS n_words, unnest(
        [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM items WHERE len(words) > 0
),
texts AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
held AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]
    ) AS shingle
    FROM (SELECT *, least(unnest([3, 4, 5]), len(words)) AS size FROM texts)
)
SELECT doc_id, item_id::BIGINT AS item_id, n_shingles::INT AS n_shingles,
    count(*)::INT AS n_shared, count(*) / n_shingles AS containment
FROM (SELECT *, count(*) OVER (PARTITION BY item_id) AS n_shingles FROM wanted)
JOIN held USING (shingle)
GROUP BY doc_id, item_id, n_shingles HAVING 5 * count(*) >= 4 * n_shingles
"""

LICENSE_SCAN_SQL = rf"""
WITH texts AS (SELECT doc_id, {_build_license_words_sql("coalesce(text, '')")} AS words FROM documents),
openings AS (
    SELECT doc_id, unnest(range(len(words))) AS word,
        unnest([array_to_string(words[n + 1:n + 3], ' ') FOR n IN range(len(words))]) AS opening
    FROM texts
),
mentions AS (
    SELECT doc_id, list(word) AS places, list(label) AS mentioned
    FROM openings JOIN ({_build_values_sql(PHRASES.items())}) AS phrases(phrase, label)
        ON starts_with(opening || ' ', phrase || ' ')
    GROUP BY doc_id
),
blocks AS (
    SELECT doc_id, number, unnest(list_distinct({_build_license_words_sql("block")})) AS word
    FROM (
        SELECT doc_id, unnest(parts) AS block, unnest(range(len(parts))) AS number
        FROM (SELECT *, regexp_split_to_array(text, '[.!?\n][ \t\r]*\n') AS parts FROM documents)
    )
),
templates AS (
    SELECT label, template, len(words) AS size, unnest(words) AS word
    FROM (
        SELECT *, list_distinct({_build_license_words_sql("template")}) AS words
        FROM ({_build_values_sql(TEMPLATES)}) AS given(label, template)
    )
),
notices AS (
    SELECT doc_id, list(label) AS noticed, max(containment) AS best
    FROM (
        SELECT doc_id, label, count(*) / size AS containment FROM blocks JOIN templates USING (word)
        GROUP BY doc_id, number, label, template, size HAVING 5 * count(*) >= 4 * size
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(len(places), 0) AS n_base,
    list_min(places) AS first_word, list_max(places) AS last_word,
    coalesce(array_to_string(list_sort(list_distinct(mentioned)), ','), '') AS base_labels,
    coalesce(array_to_string(list_sort(list_distinct(list_concat(mentioned, noticed))), ','), '')
        AS labels,
    greatest(best, (places IS NOT NULL)::DOUBLE) AS score
FROM texts LEFT JOIN mentions USING (doc_id) LEFT JOIN notices USING (doc_id)
"""

SUFFIX_ARRAY_DEDUP_SQL = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
places AS (
    SELECT doc_id, place, bytes[place:place + 199] AS ahead
    FROM (SELECT *, unnest(range(1, octet_length(bytes) + 1)) AS place FROM texts)
),
starts AS (
    SELECT doc_id, place, hex(ahead[1:1]) AS byte,
        octet_length(ahead) = 200 AND count(*) OVER (PARTITION BY ahead) > 1 AS repeats
    FROM places
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS goes
    FROM starts
),
runs AS (
    SELECT *, goes > lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (goes) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), '')))
        AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""
