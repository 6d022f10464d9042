"""Jobs: read the stored tables under a folder, run the operators, write results."""
