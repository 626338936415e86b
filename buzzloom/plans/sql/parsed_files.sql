-- Each landed file with its elements, which are null unless it is one whole array of objects.
SELECT
    file_id, query_name, landed_at,
    CASE WHEN json_type(parsed) = 'ARRAY'
        AND len(list_filter(json_type(parsed, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
        THEN json_extract(parsed, '$[*]') END AS elements
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS parsed FROM landed_files)
