"""Training, inference and persistence for anomaly detectors, offtake forecasters and the fraud classifier."""
