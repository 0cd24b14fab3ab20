"""Jobs and composite reports built from the operators."""
