"""The staging layer: raw documents flattened into typed columns and deduplicated to the latest version per id."""
