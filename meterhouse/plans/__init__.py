"""Load jobs: load window planning and pipelines from sources to the store and star schema."""
