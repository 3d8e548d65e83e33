"""The merge pipeline: stages, output writers and jobs."""
