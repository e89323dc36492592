WITH counted (table_name, row_count, names, types, counts) AS (
    SELECT 'observation_feed', count(*),
        ['record_id', 'series_id', 'fetched_at', 'raw_date', 'raw_value'],
        ['bigint', 'bigint', 'timestamp_ntz', 'string', 'string'],
        [count(record_id), count(series_id), count(fetched_at), count(raw_date), count(raw_value)]
    FROM observation_feed
    UNION ALL
    SELECT 'fx_ticks', count(*), ['tick_id', 'market_id', 'quoted_at', 'price'],
        ['bigint', 'bigint', 'timestamp_ntz', 'double'],
        [count(tick_id), count(market_id), count(quoted_at), count(*) FILTER (NOT isnan(price))]
    FROM fx_ticks
    UNION ALL
    SELECT 'silver_' || kind, count(series_kind), ['market_id', 'obs_date', value_column],
        ['bigint', 'date', 'double'],
        [count(market_id), count(obs_date), count(*) FILTER (NOT isnan(value))]
    FROM (
        VALUES ('fx', 'fx_quote'), ('rate', 'daily_rate'), ('inflation', 'inflation_pct'),
            ('activity', 'activity_index')
    ) kinds (kind, value_column)
    LEFT JOIN ${long_silver} ON series_kind = kind
    GROUP BY kind, value_column
)
SELECT table_name, unnest(names) AS column_name, unnest(range(len(names))) + 1 AS position,
    unnest(types) AS type_name, len(names) AS column_count, row_count, unnest(counts) AS non_null
FROM counted
