SELECT series_id, snapshot_date, object_key, modified_at, origin,
    CASE WHEN json_type(try_cast(payload AS JSON)) = 'ARRAY'
        THEN json_array_length(try_cast(payload AS JSON))::BIGINT END AS records
FROM ${landed_snapshots}
