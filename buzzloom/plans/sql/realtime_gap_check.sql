SELECT
    query_name, id,
    min(snapshot_date) OVER (PARTITION BY query_name, id) AS first_snapshot,
    snapshot_date AS last_snapshot, created_at, text,
    EXISTS (FROM raw_posts AS raw WHERE raw.query_name = seen.query_name AND raw.id::BIGINT > seen.id::BIGINT)
        AS below_mark
FROM snapshot_posts AS seen ANTI JOIN raw_posts USING (query_name, id)
QUALIFY row_number() OVER (PARTITION BY query_name, id ORDER BY snapshot_date DESC) = 1
