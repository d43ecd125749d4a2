-- Each new applicant's values, filled, clipped and scaled with the training statistics.
SELECT
    sk_id_curr,
    feature,
    if(low = high, 0, (least(greatest(coalesce(x, fill), -1e11), 1e11) - low) / (high - low))
        AS scaled
FROM @profiling/scoring_values JOIN @models/fitted_feature_statistics USING (feature)
