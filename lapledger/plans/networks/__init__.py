"""Graph analyses of teammates, opponents and constructor lineage."""
