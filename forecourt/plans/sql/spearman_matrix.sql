SELECT * FROM rank_correlations
