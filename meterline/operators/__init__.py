"""DataFrame-to-DataFrame operators of the trip-demand analysis."""
