"""Networks trained data-parallel on Spark: outcome classifiers, stay regressors, gated multitask."""
