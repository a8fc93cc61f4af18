"""DataFrame-to-DataFrame operators: cleaning, scaling, profiling, folds and models."""
