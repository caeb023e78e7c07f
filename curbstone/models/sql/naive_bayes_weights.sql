SELECT county, feature, log_prior, log_weight
FROM bayes
