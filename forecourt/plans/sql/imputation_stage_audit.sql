SELECT split, feature, stage, stage_no, count(*) AS n, count(*) - count(x) AS null_count,
       null_count - lag(null_count, 1, null_count) OVER (PARTITION BY split, feature ORDER BY stage_no) AS null_change
FROM (SELECT split, feature, unnest(['raw', 'outliers', 'lookup', 'group', 'overall']) AS stage,
             unnest([0, 1, 2, 3, 4]) AS stage_no, unnest([raw, outliers, lookup, by_group, overall]) AS x
      FROM spec_stages)
GROUP BY split, feature, stage, stage_no
