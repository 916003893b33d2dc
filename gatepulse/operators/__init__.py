"""DataFrame transformations parameterized by keys, ordering, thresholds and durations."""
