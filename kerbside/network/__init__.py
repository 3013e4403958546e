"""Transit network: route and stop lookups, the stop graph, structural analysis and journeys."""
