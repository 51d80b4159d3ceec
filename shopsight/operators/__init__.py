"""Reusable table operators: quantiles and bins, scaling, k-means, densities,
reshaping, sampling and profiling."""
