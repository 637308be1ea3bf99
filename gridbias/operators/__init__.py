"""DataFrame-in, DataFrame-out operators of the sampling-bias workload."""
