"""DataFrame -> DataFrame building blocks.  No operator collects data to the driver."""
