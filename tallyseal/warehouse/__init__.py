"""Star schema over the raw feeds: staging, three dimensions and two facts, fully rebuilt or merged incrementally."""
