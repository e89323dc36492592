WITH numbered AS (
    SELECT market_id, row_number() OVER (ORDER BY market_id) - 1 AS number FROM markets
),
size AS (SELECT nullif(count(*), 0) AS n FROM markets),
payments AS (
    SELECT o_orderkey, market_id, o_totalprice AS amount,
        DATE '2022-01-01' + (((o_orderdate::DATE - DATE '1970-01-01') % 1096 + 1096) % 1096)::INT
            AS paid_on
    FROM orders, size JOIN numbered ON true
    WHERE number = (o_custkey % n + n) % n AND isfinite(o_totalprice) AND o_orderdate IS NOT NULL
),
months AS (
    SELECT market_id, min(obs_date) AS obs_date, arg_min(inflation_pct, obs_date) AS inflation_pct
    FROM silver_inflation
    GROUP BY market_id, date_trunc('month', silver_inflation.obs_date)
)
SELECT o_orderkey, p.market_id, paid_on, amount, q.obs_date AS quote_date,
    amount / fx_quote AS foreign_amount,
    (
        SELECT amount * product(if(obs_date >= paid_on, 1 + daily_rate / 100, 1))
        FROM silver_rate r WHERE r.market_id = p.market_id HAVING min(obs_date) <= paid_on
    ) AS accrued_amount,
    (
        SELECT amount
            * product(if(obs_date >= date_trunc('month', paid_on), 1 + inflation_pct / 100, 1))
        FROM months m WHERE m.market_id = p.market_id HAVING min(obs_date) <= paid_on
    ) AS indexed_amount
FROM payments p
ASOF LEFT JOIN (FROM silver_fx WHERE fx_quote > 0) q
    ON q.market_id = p.market_id AND paid_on >= q.obs_date
