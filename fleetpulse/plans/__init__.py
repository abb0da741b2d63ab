"""Complete jobs: each reads stored tables, runs operators and returns or writes results."""
