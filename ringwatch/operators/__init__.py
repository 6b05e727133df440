"""DataFrame -> DataFrame operators; each works on batch and streaming frames
unless its docstring says it needs an ordered (batch) input."""
