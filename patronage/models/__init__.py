"""Models trained in distributed passes over the data, with predictions returned as DataFrame columns."""
