"""DataFrame-to-DataFrame operators, grouped by the step of the segment workflow they serve."""
