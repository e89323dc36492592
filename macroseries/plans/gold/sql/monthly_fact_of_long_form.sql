-- The monthly fact of the rows in `long_form`, which the including query defines.
WITH silver_fx AS (SELECT *, value AS fx_quote FROM long_form WHERE series_kind = 'fx'),
silver_rate AS (SELECT *, value AS daily_rate FROM long_form WHERE series_kind = 'rate'),
silver_inflation AS (
    SELECT *, value AS inflation_pct FROM long_form WHERE series_kind = 'inflation'
),
silver_activity AS (SELECT *, value AS activity_index FROM long_form WHERE series_kind = 'activity')
SELECT * FROM ${monthly_macro_fact}
