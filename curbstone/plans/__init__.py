"""Multi-step pipelines that read and write stored tables."""
