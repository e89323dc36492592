WITH long_form AS ${refreshed_silver}
SELECT * FROM ${monthly_fact_of_long_form}
