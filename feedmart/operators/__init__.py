"""DataFrame-to-DataFrame operators: rules, cleaning, keys, marts, reports and analytics."""
