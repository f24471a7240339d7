"""DataFrame-to-DataFrame operators: the logic of every job."""
