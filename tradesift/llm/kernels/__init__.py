"""Array code that runs inside tasks, each time on a bounded piece of the data."""
