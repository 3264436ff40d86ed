"""DataFrame-to-DataFrame operators.  None collects data to the driver."""
