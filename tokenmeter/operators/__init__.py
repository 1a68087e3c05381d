"""DataFrame-to-DataFrame transformations. None of them depends on wall-clock time."""
