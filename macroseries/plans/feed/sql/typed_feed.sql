-- Each distinct feed record, typed, with its number of copies.
WITH texts AS (SELECT *, count(*) AS copies FROM observation_feed GROUP BY ALL)
SELECT * FROM ${typed_texts}
