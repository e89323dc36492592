SELECT series_id,
    strftime(DATE '2025-01-13' - 365 * lookback_years, '%d/%m/%Y') AS date_from,
    '13/01/2025' AS date_to,
    source_url || if(contains(source_url, '?'), '&', '?')
        || replace('dataInicial=' || date_from || '&dataFinal=' || date_to, '/', '%2F')
        AS request_url,
    'bronze/' || series_code || '/' || series_code || '_2025-01-13.json' AS object_key
FROM series_registry
