"""Models trained on the collected data: forecasts, classifiers, clusters and service plans."""
