WITH used AS (
    SELECT series_id, snapshot_date, records, elements,
        row_number() OVER (PARTITION BY series_id ORDER BY snapshot_date) AS number
    FROM ${snapshot_documents}
    WHERE is_record_array AND records > 0
),
objects AS (
    SELECT series_id, number, unnest(elements) AS record,
        generate_subscripts(elements, 1) AS ordinal
    FROM used
),
fields AS (
    SELECT series_id, number, ordinal, unnest(json_keys(record)) AS field_name,
        unnest(json_type(record, '$.*')) AS raw_type,
        generate_subscripts(json_keys(record), 1) AS place
    FROM objects
),
last_values AS (
    SELECT series_id, number, ordinal, field_name, arg_max(raw_type, place) AS raw_type
    FROM fields
    GROUP BY ALL
),
shapes AS (
    SELECT series_id, number, field_name,
        CASE WHEN raw_type = 'VARCHAR' THEN 'string'
            WHEN raw_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(raw_type) END AS json_type,
        count(*) AS occurrences
    FROM last_values
    GROUP BY ALL
),
previous AS (
    SELECT series_id, number + 1 AS number, field_name, json_type, true AS was_there FROM shapes
)
SELECT series_id, snapshot_date, field_name, json_type, records,
    coalesce(shapes.occurrences, 0) AS occurrences,
    CASE WHEN number = 1 THEN 'first' WHEN was_there IS NULL THEN 'appeared'
        WHEN shapes.occurrences IS NULL THEN 'vanished' ELSE 'stable' END AS drift
FROM shapes
FULL JOIN previous USING (series_id, number, field_name, json_type)
JOIN used USING (series_id, number)
