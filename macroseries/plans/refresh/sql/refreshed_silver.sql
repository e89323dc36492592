-- Silver after landing and cleaning. The inner name hides the input table from the cleaning step.
WITH landed AS ${landed_snapshots},
bronze_snapshots AS (SELECT * FROM landed)
SELECT * FROM ${bronze_to_silver}
