WITH patterns AS (
    SELECT (curb_weight IS NULL)::INTEGER + 2 * (power IS NULL)::INTEGER + 4 * (engine_cap IS NULL)::INTEGER
           + 8 * (dereg_value IS NULL)::INTEGER + 16 * (omv IS NULL)::INTEGER + 32 * (arf IS NULL)::INTEGER AS pattern
    FROM labelled)
SELECT array_to_string([['curb_weight', 'power', 'engine_cap', 'dereg_value', 'omv', 'arf'][place + 1]
                        FOR place IN range(6) IF subset & (1 << place) > 0], ',') AS column_set,
       (SELECT count(*) FROM patterns WHERE pattern & subset = subset) AS all_null,
       (SELECT count(*) FROM patterns WHERE pattern = subset) AS only_these
FROM range(1, 64) AS subsets(subset)
