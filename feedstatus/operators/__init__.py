"""DataFrame-to-DataFrame operators: classification, reporting, routing, profiling."""
