-- Every record of every snapshot that is an array of objects, typed.
WITH texts AS (
    SELECT * EXCLUDE (element), element ->> 'data' AS raw_date, element ->> 'valor' AS raw_value
    FROM (
        SELECT series_id, snapshot_date, age, records, unnest(range(records)) AS ordinal,
            unnest(elements) AS element
        FROM ${snapshot_documents}
        WHERE is_record_array
    )
)
SELECT * FROM ${typed_texts}
