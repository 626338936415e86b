-- Entries are taken off the front of the response one at a time.
WITH RECURSIVE entries AS (
    SELECT call_id, id, 0 AS entry_no, {'quoted': '', 'score': '', 'rest': ', ' || response} AS entry
    FROM extractor_calls WHERE response IS NOT NULL
    UNION ALL
    SELECT call_id, id, entry_no + 1, regexp_extract(
        entry.rest,
        $$(?s)^, \{'entity': ('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"), $$
            || $$'score': (nan|[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\}(.*)$$,
        ['quoted', 'score', 'rest']
    ) AS taken
    FROM entries WHERE taken['score'] <> ''
)
SELECT
    call_id, id, entry_no,
    regexp_replace(nullif(entry.quoted, '')[2:-2], '(?s)\\(.)', '\1', 'g') AS entity,
    try_cast(nullif(entry.score, 'nan') AS FLOAT) AS score
FROM entries QUALIFY entry_no > 0 OR count(*) OVER (PARTITION BY call_id) = 1
