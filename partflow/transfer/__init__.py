"""Transfer data: write ranges in parallel, concatenate them, and commit or abort each request."""
