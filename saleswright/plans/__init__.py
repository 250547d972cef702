"""Jobs that compose the operators: the warehouse build and the full refresh."""
