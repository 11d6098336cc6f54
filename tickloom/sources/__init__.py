"""Storage layer: input directories, topics, lakes, tables and the warehouse."""
