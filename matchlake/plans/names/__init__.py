"""Name map maintenance: proposed mappings, transitive closures and alias groups."""
