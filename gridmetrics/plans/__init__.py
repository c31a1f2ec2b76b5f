"""The models and jobs: staging views, dimensions, facts, marts, reports, validation and the pipeline."""
