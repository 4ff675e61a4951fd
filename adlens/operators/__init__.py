"""DataFrame-to-DataFrame operators: reports, lookups, tags, geo, graph and profiles."""
