-- Each snapshot with the elements of its JSON array, and its age among its series' snapshots.
SELECT series_id, snapshot_date, modified_at,
    try_cast(payload AS JSON) AS document,
    CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS elements,
    len(elements) AS records,
    len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = records AS is_record_array,
    row_number() OVER (PARTITION BY series_id ORDER BY modified_at DESC, snapshot_date) AS age
FROM bronze_snapshots
