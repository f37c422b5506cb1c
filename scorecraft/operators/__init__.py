"""DataFrame operators: preparation, sampling, binning, evidence, scoring, metrics and fitting."""
