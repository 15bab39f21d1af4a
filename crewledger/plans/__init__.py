"""Pipelines that orchestrate several jobs, and the job registry for the command line."""
