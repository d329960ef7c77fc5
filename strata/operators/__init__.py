"""DataFrame -> DataFrame operators of the pipeline, with no I/O."""
