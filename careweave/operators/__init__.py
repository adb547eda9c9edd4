"""DataFrame -> DataFrame operators of the preparation, profiling, feature,
sampling, recommendation and evaluation steps."""
