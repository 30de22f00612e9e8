-- Features ranked by the strength of their correlation with establishments.
-- uses: pairwise_correlations
SELECT feature_a AS feature, pairs, correlation,
       if(correlation IS NULL, NULL, row_number() OVER ranking)::INT AS strength_rank
FROM pairwise_correlations
WHERE feature_b = 'est' AND feature_a != 'est'
WINDOW ranking AS (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature_a)
