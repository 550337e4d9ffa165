"""Model training on Spark: data-parallel gradient sums over the cluster, small parameter state
updated between steps."""
