"""DataFrame operators: row selections, rollups and tenant filters."""
