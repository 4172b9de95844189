"""DataFrame operators of the detection jobs: series windows, features, labels, models, metrics."""
