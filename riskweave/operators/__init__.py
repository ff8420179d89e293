"""DataFrame operators: events, signatures, links, neighbours, graph and reasons."""
