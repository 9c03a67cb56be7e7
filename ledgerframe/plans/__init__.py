"""End-to-end statement plans and the named jobs built from the operators."""
