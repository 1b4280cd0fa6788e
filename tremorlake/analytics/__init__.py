"""Analytics on the raw feed and the event catalog, implemented as DataFrame transformations."""
