"""End-to-end jobs that read inputs and store results. Each can be rerun, or resumed if interrupted."""
