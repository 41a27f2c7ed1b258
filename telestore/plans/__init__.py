"""Jobs and queries: compositions of operators over input tables and stores."""
