"""DataFrame transformations from raw messages to the marts. None reads or writes a table."""
