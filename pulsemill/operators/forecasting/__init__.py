"""Forecast many daily time series in parallel.

Each series is keyed by `metric` and `segment` and has one row per day, without gaps. Spark builds
the series, splits them into folds, distributes the series x fold x model combinations across the
cluster, and scores and ranks the results. Each fit processes a single series, so its input size is
bounded by the number of days.
"""
