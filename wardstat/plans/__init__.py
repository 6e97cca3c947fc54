"""Report plans (pure DataFrame -> DataFrame) and the jobs that load them."""
