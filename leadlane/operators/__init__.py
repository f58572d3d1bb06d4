"""DataFrame-in, DataFrame-out jobs of the lead-time engine."""
