"""DataFrame -> DataFrame building blocks.  None collects data to the driver."""
