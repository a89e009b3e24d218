"""Generic table operators: keys, checkpoints, top-k, deduplication, histograms, profiles."""
