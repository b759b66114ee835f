"""DataFrame-to-DataFrame operators, declared for Catalyst to plan."""
